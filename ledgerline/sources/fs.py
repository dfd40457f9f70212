"""File-system helpers through Hadoop's FileSystem API, so any storage works."""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def concat(spark: SparkSession, target: str, sources: list[str]) -> bool:
    """Append files of the same folder to ``target`` without copying; False where the file system cannot."""
    fs, p = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(s) for s in sources]
    paths = [s for s in paths if fs.getFileStatus(s).getLen() > 0]  # empty files are refused
    if not paths:
        return True
    array = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(paths))
    for i, s in enumerate(paths):
        array[i] = s
    try:
        fs.concat(p, array)
    except UnsupportedOperationException:
        return False
    return True


def copy_joined(spark: SparkSession, sources: list[str], target: str) -> None:
    """Copy files one after another into the new file ``target``."""
    fs, p = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = fs.create(p, False)
    try:
        for source in sources:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(source))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    f, p = _fs(spark, path)
    f.delete(p, True)


def source_file_name():
    """Name of the file a row was read from, as written on disk.

    Spark reports file names percent-encoded (a space is ``%20``).  The name
    is decoded with ``+`` protected first, since form decoding would turn a
    literal ``+`` into a space.
    """
    from pyspark.sql import functions as F

    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
