"""Streaming reads of landed parquet files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import fs


#: Files taken by one batch of a backlog.  Each batch has fixed costs and writes its table anew, so a
#: stream that took its files one by one would slow down with their number.
BACKLOG_BYTES = 1 << 30


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``name`` as its parquet files land.

    The table is either a folder ``<name>.parquet`` of part files or files named
    ``<name>.parquet*`` in ``folder``.  With ``files_per_trigger`` None each batch takes
    all that has landed.  ``bytes_per_trigger`` bounds batches by size instead.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    path, options = (table, {}) if fs.is_folder(spark, table) else (folder, {"pathGlobFilter": f"{name}.parquet*"})
    schema = spark.read.options(**options).parquet(path).schema
    if bytes_per_trigger is not None:
        options = options | {"maxBytesPerTrigger": str(bytes_per_trigger)}
    elif files_per_trigger is not None:
        options = options | {"maxFilesPerTrigger": str(files_per_trigger)}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no batch of another checkpoint has."""
    return f"{json.loads(fs.read_text(spark, f'{checkpoint}/metadata'))['id']}/{batch_id}"


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")
