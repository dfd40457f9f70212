"""CSV exports of a master and reading CSV export files.

Writing is parallel: Spark writes the sorted rows as ordered part files,
which are then joined into the one dated file staff download, behind a
header line.  Where the file system can join files itself (HDFS), no bytes move;
elsewhere the Hadoop client copies them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root
from ledgerline.sources import fs
from ledgerline.sources.workbooks import ship_by_value

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An empty unquoted field is NULL and a quoted empty field is ''.  The
    # reader maps NULL through this marker so that '' is not read as NULL.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}
#: Lines without a record.
BLANK = ("", "\r")
#: Records that a task hands over at once.
BATCH_RECORDS = 5_000


def _quote_header(names: list[str]) -> str:
    def q(n: str) -> str:
        needs = n == "" or any(ch in n for ch in ',"\n\r') or n != n.strip()
        return '"' + n.replace('"', '""') + '"' if needs else n

    return ",".join(q(n) for n in names) + "\n"


def csv_field(col: F.Column, dtype: str, quote_all: bool = False) -> F.Column:
    """One CSV field: NULL empty; quoted when needed (or always), quotes doubled.

    A field is quoted when it is empty or holds a comma, a quote, a line
    break or outer white space, so ``''`` and NULL stay apart and nothing is
    trimmed on the way back.
    """
    if dtype == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    elif dtype == "string":
        text = col
    else:
        text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    if quote_all:
        return F.when(text.isNull(), F.lit("")).otherwise(quoted)
    needs = (text == "") | text.rlike('[,"\\r\\n]') | text.rlike("^\\s|\\s$")
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def csv_lines(df: DataFrame, quote_all: bool = False) -> DataFrame:
    """Each row rendered as one CSV record (column ``value``)."""
    fields = [csv_field(F.col(f"`{f.name}`"), f.dataType.simpleString(), quote_all) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def export_csv(df: DataFrame, folder: str, file_name: str, quote_all: bool = False) -> str:
    """Write ``df`` (already sorted) as one CSV file with a header; return its path.

    Records are rendered by Spark in parallel and written as ordered part
    files; the header and the parts are then joined into one file.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    parts = f"{folder}/_parts-{uuid.uuid4().hex[:8]}"
    csv_lines(df, quote_all).write.option("lineSep", "\n").text(parts)
    target = f"{folder}/{file_name}"
    _join_parts(spark, parts, target, _quote_header(df.columns))
    return target


def _join_parts(spark: SparkSession, parts: str, target: str, header: str) -> None:
    """Join the header and the part files, in order, into the new file ``target``."""
    first = f"{parts}/header"
    fs.write_text(spark, first, header)
    names = [f"{parts}/{n}" for n in fs.list_names(spark, parts) if n.startswith("part-")]
    if fs.exists(spark, target):
        raise FileExistsError(target)
    if fs.concat(spark, first, names):
        if not fs.rename(spark, first, target):
            raise OSError(f"cannot rename {first} to {target}")
    else:
        fs.copy_joined(spark, [first, *names], target)
    fs.delete(spark, parts)


#: A line that ends inside a quoted field.  One that also begins inside such a field is given a quote in front.
ENDS_QUOTED = re.compile(r'(?:"(?:[^"]|"")*+"[^,]*+,|[^",][^,]*+,|,)*+"(?:[^"]|"")*+')


def ends_quoted(line: str, begins_quoted: bool) -> bool:
    if '"' not in line:
        return begins_quoted
    return ENDS_QUOTED.fullmatch('"' + line if begins_quoted else line) is not None


def _lines_by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each piece of a file, told by the file's name and where the piece starts."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    for piece, own in groupby(rows, key=itemgetter(0, 1)):
        yield piece, (r[2] for r in own)


def _piece_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece, if it begins outside and if it begins inside a quoted field: the records that end in it, and whether it ends inside one.

    ``returns`` tells whether its first line ends with a carriage return.
    """
    for (name, start), lines in _lines_by_piece(batches):
        quoted, ended, returns = [False, True], [0, 0], None
        for line in lines:
            returns = line.endswith("\r") if returns is None else returns
            for i, before in enumerate(quoted):
                quoted[i] = ends_quoted(line, before)
                ended[i] += not quoted[i] and (before or line not in BLANK)
        yield pa.RecordBatch.from_pylist([{"file_name": name, "start": start, "ended": ended, "quoted": quoted, "returns": returns}])


def _records_from(begins: dict[tuple[str, int], tuple[bool, int, bool]]):
    """Joins lines to records, given how each piece begins, the number of its first record and whether lines end with a carriage return.

    Of a record that spans pieces, each piece gives its part, not marked as ``whole``.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for piece, lines in _lines_by_piece(batches):
            quoted, number, returns = begins[piece]
            held, whole = [], not quoted
            for line in lines:
                if not held and whole and line in BLANK:
                    continue
                held.append(line.removesuffix("\r") if returns else line)
                quoted = ends_quoted(line, quoted)
                if not quoted:
                    out.append((*piece, number, whole, "\n".join(held)))
                    held, whole, number = [], True, number + 1
                if len(out) >= BATCH_RECORDS:
                    yield _batch(out)
                    out = []
            if held:
                out.append((*piece, number, False, "\n".join(held)))
        yield _batch(out)

    return join


def _batch(records: list[tuple]) -> pa.RecordBatch:
    types = {"file_name": pa.string(), "start": pa.int64(), "row_no": pa.int64(), "whole": pa.bool_(), "record": pa.string()}
    columns = zip(*records, strict=True) if records else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, numbered from 0 in each file.

    Line breaks may stand in quoted fields, so whether a line begins a record depends on
    all lines before it.  Tasks therefore first find, for each piece of a file, how it ends
    for either way that it may begin; then the pieces are read with their beginnings known.
    """
    checkpoint_root(spark)
    ship_by_value(__name__)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        fs.source_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.make_valid_utf8("value").alias("line")
    ).checkpoint()  # so that both passes see the same pieces
    ends = lines.mapInArrow(_piece_ends, "file_name string, start bigint, ended array<bigint>, quoted array<boolean>, returns boolean")
    begins, broken = {}, False
    for _, pieces in groupby(sorted(ends.collect()), key=itemgetter(0)):  # one row per piece
        quoted, number, returns = False, 0, None
        for name, start, ended, ends_in_quotes, first_returns in pieces:
            returns = first_returns if returns is None else returns
            begins[name, start] = quoted, number, returns
            quoted, number = ends_in_quotes[quoted], number + ended[quoted]
            broken |= quoted
    found = lines.mapInArrow(_records_from(begins), "file_name string, start bigint, row_no bigint, whole boolean, record string")
    records = found.where("whole").select("file_name", "row_no", "record")
    if not broken:
        return records
    parts = F.array_sort(F.collect_list(F.struct("start", "record")))
    joined = F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record")
    return records.unionByName(found.where("not whole").groupBy("file_name", "row_no").agg(joined))


def read_csv_records(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV files with a header, every value text, one row per record.

    Adds ``file_name`` and ``row_no``, the 1-based record position in its file.  Many
    tasks share a large file, also where its fields hold line breaks.
    """
    if schema is None:
        schema = ", ".join(f"`{c}` string" for c in spark.read.options(**READ_OPTIONS).csv(path).columns)
    rows = _records(spark, path)
    fields = F.from_csv("record", F.lit(schema), READ_OPTIONS | {"header": "false", "lineSep": "\n"})
    rows = rows.select("file_name", "row_no", F.inline(F.array(fields)))
    names = [c for c in rows.columns if c not in ("file_name", "row_no")]
    fits = reduce(lambda a, b: a & b, [F.lower(f"`{c}`").eqNullSafe(F.lit(c.lower())) for c in names])
    wrong = F.raise_error(F.concat(F.lit("the header does not fit the schema: "), "file_name")).cast("boolean")
    rows = rows.where(F.when(F.col("row_no") > 0, True).when(fits, False).otherwise(wrong))
    return rows.select(*[f"`{c}`" for c in names], "file_name", "row_no")
