"""Jobs on the uploads of a branch office, whose rows keep their original headers."""

from __future__ import annotations

from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.headers import export_columns
from ledgerline.operators.quality import duplicate_staged_keys
from ledgerline.operators.sync import value_text
from ledgerline.plans.history import file_steps
from ledgerline.plans.snapshots import staged_rows, write_rejects
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import replace_table
from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec
from ledgerline.streaming.snapshots import apply_files

SPECS = (INVOICES, QUOTES, TESTS)


class BranchWorkspace(Workspace):
    """A branch's inbox and sheet rows; its masters start empty."""

    def inbox(self) -> DataFrame:
        return self.table("branch_files")

    def exports(self, spec: DatasetSpec) -> DataFrame:
        return export_columns(self.table("branch_rows"), spec)

    def master(self, spec: DatasetSpec) -> DataFrame:
        return self.spark.createDataFrame([], spec.schema)

    raw_master = master


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def text_fields(rows: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """A map from column name to value as text, without NULLs."""
    fields = [
        F.struct(F.lit(name).alias("key"), value_text(F.col(name), dtype).alias("value"))
        for name, dtype in rows.dtypes
        if name not in leave_out
    ]
    return F.map_from_entries(F.filter(F.array(*fields), lambda f: f["value"].isNotNull()))


def stage_branch_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Typed staging rows of every routed branch file, with the dropped rows kept beside them."""
    ws = BranchWorkspace(spark, tables, "stage_branch_exports")
    parts = []
    for spec in SPECS:
        path = ws.path("staging", spec.name)
        replace_table(staged_rows(ws, spec).drop("snapshot_order"), path)
        rows = spark.read.parquet(path)
        staged = text_fields(rows, ("export_file", "row_no")).alias("staged")
        parts.append(rows.select(F.lit(spec.name).alias("dataset"), F.col("export_file").alias("file_name"), "row_no", staged))
    write_rejects(ws)
    return _union(parts)


def load_branch_worklists(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of the three masters that a new branch's uploads build, file by file.

    The first file without staged rows stops its dataset.  Reports beside the masters
    list the files refused or not applied and the keys staged twice.
    """
    ws = BranchWorkspace(spark, tables, "load_branch_worklists")
    parts = []
    for spec in SPECS:
        path = ws.path("staging", spec.name)
        replace_table(staged_rows(ws, spec), path)
        staged = spark.read.parquet(path)
        files = [
            {"file_name": s.file_name, "snapshot_order": s.order, "received_at": s.received_at, "staged_rows": s.staged_rows}
            for s in takewhile(lambda s: s.staged_rows, file_steps(ws, spec, staged))
        ]
        store = ws.store(spec)
        if files:
            apply_files(store, staged, files, spec, batch_id=0)
        replace_table(duplicate_staged_keys(staged, spec), ws.path("reports", f"{spec.name}_duplicate_keys"))
        rows = store.read()
        address, location = ("customer_address_line_1", "assembly_location") if spec is TESTS else (None, None)
        parts.append(
            rows.select(
                F.lit(spec.name).alias("dataset"),
                F.col("serial" if spec is TESTS else spec.key[0]).alias("record_key"),
                (F.col(address) if address else F.lit("")).alias("address"),
                (F.col(location) if location else F.lit("")).alias("location"),
                text_fields(rows).alias("fields"),
            )
        )
    replace_table(refusals(ws).where(~F.col("applied")), ws.path("reports", "files_not_applied"))
    return _union(parts)


def refusals(ws: Workspace) -> DataFrame:
    """Per routed file: its staged rows, whether a sync refuses it, and whether a stream gets to it."""
    counts = _union([staged_rows(ws, s).groupBy(F.col("export_file").alias("file_name")).count() for s in SPECS])
    files = ws.routes().where("dataset IS NOT NULL").join(counts, "file_name", "left")
    files = files.withColumn("rows_staged", F.coalesce("count", F.lit(0)))
    refused = F.col("rows_staged") == 0
    first = F.min(F.when(refused, F.struct("snapshot_order", "file_name"))).over(Window.partitionBy("dataset"))
    files = files.withColumn("refused", refused).withColumn("first", first)
    before = F.col("first").isNull() | (F.col("snapshot_order") < F.col("first.snapshot_order"))
    after = F.col("snapshot_order") > F.col("first.snapshot_order")
    return files.select(
        "file_name", "dataset", "snapshot_order", "rows_staged", "refused",
        before.alias("applied"), F.when(after, F.col("first.file_name")).alias("blocked_by"),
    )


def sync_refusals(spark: SparkSession, tables: str) -> DataFrame:
    """Files of both inboxes that a sync refuses as empty, and the later ones they hold up."""
    main, branch = Workspace(spark, tables, "sync_refusals"), BranchWorkspace(spark, tables, "sync_refusals")
    return _union(
        [refusals(ws).select(F.lit(name).alias("inbox"), "*") for name, ws in (("main", main), ("branch", branch))]
    )
