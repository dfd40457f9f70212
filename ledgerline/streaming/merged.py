"""Keep a master current while export files and staff edits arrive at the same time.

Both kinds of change apply in order of ``received_at``, however they are delivered.  Each
micro-batch is first added to a log.  Then the newest master version older than all of its
changes is taken, and all logged changes since are applied to it at once (see
``operators.lifetimes``).  As long as changes are delivered in order, that is the latest
version and only the new changes are applied.  A change that comes late goes back to the
version before it, so it never lands on a master that already holds later changes.

Every version records the batch that made it and the time up to which it holds all
changes.  A batch repeated after a restart finds its version and does nothing.  An
empty export stops the stream, and so do further rows of an export already logged.
Run one writer per master.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.lifetimes import EDITS, final_rows, lifetimes, outcomes
from ledgerline.operators.replay import FileStep
from ledgerline.operators.staging import stage
from ledgerline.sources import fs
from ledgerline.sources.inbox import dataset_of
from ledgerline.sources.store import VersionedTable
from ledgerline.specs import DatasetSpec
from ledgerline.streaming.snapshots import IncompleteUploadError
from ledgerline.streaming.sources import batch_name


class ChangeLog:
    """What has arrived for one master: staged export rows, the files they belong to, and edits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def add(self, kind: str, batch: str, rows: DataFrame) -> DataFrame:
        """Log ``rows``; a repeated batch replaces what it logged before."""
        path = f"{self.root}/{kind}/batch={batch}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, kind: str, schema, where: Column | None = None) -> DataFrame:
        """All logged rows of a kind, or those whose files ``where`` picks."""
        if not fs.exists(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{kind}/*")
        return rows if where is None else rows.where(where)


FILES = "file_name string, received_at timestamp, at bigint, snapshot_order bigint, staged_rows bigint"


def _times(rows: DataFrame) -> tuple[int | None, int | None]:
    """First and last ``received_at`` in microseconds."""
    return tuple(rows.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first())


def versions_behind(store: VersionedTable) -> list[dict]:
    """The records of the latest version and of those it was built on, newest first.

    Versions that a late change went behind are not among them; they lack that change.
    """
    found, version = [], store.latest_version()
    while version:
        found.append(dict(store.info(version), version=version))
        version = found[-1]["base"]
    return found


def merged_batch_writer(
    store: VersionedTable, routed: Callable[[], DataFrame], spec: DatasetSpec, log: ChangeLog, checkpoint: str, outcomes_path: str
):
    """The ``foreachBatch`` function for rows with an ``export`` or an ``edit``, both structs."""

    def log_files(staged: DataFrame, names: DataFrame, name: str) -> DataFrame:
        sizes = staged.groupBy(F.col("export_file").alias("file_name")).agg(F.count("*").alias("staged_rows"))
        files = names.where(dataset_of(F.col("file_name")) == spec.name).join(routed(), "file_name", "left").join(sizes, "file_name", "left")
        files = files.withColumns({"at": F.unix_micros("received_at"), "staged_rows": F.coalesce("staged_rows", F.lit(0))})
        files = files.select("file_name", "received_at", "at", "snapshot_order", "staged_rows")
        if not files.where("at is null").isEmpty():
            raise IncompleteUploadError(f"exports of {spec.name} landed that are not in the inbox yet")
        other = ~F.col("_metadata.file_path").contains(f"batch={name}")
        if not log.read("files", FILES, other).join(files, "file_name", "left_semi").isEmpty():
            raise IncompleteUploadError(f"more rows of an export of {spec.name} landed after it was applied")
        return log.add("files", name, files)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = store.spark, batch_name(store.spark, checkpoint, batch_id).replace("/", "-")
        if store.applied("batch", name):
            return
        # A batch is computed anew by every query over it, so its files are noted while their rows are written.
        seen = Observation()
        exports = batch.where("export is not null").select("export.*").observe(seen, F.collect_set("export_file").alias("names"))
        staged = log.add("staged", name, stage(exports, spec))
        files = log_files(staged, spark.createDataFrame([(n,) for n in seen.get["names"]], "file_name string"), name)
        edits = log.add("edits", name, batch.where("edit is not null").select("edit.*").where(F.col("dataset") == spec.name))
        known = log.read("edits", edits.schema, ~F.col("_metadata.file_path").contains(f"batch={name}")).select("seq")
        times = [t for t in (*_times(files), *_times(edits.join(known, "seq", "left_anti"))) if t is not None]
        if not times:
            return
        past = versions_behind(store)
        base = next((v for v in past if v["through"] < min(times)), {"version": 0, "through": None, "file_name": None})
        since = F.lit(True) if base["through"] is None else F.col("at") > base["through"]
        todo = log.read("files", FILES).where(since).orderBy("at", "file_name").collect()
        steps = [FileStep(i, f["file_name"], f["received_at"], f["staged_rows"]) for i, f in enumerate(todo, 1)]
        orders = spark.createDataFrame([(s.file_name, s.order) for s in steps], "export_file string, snapshot_order bigint")
        rows = log.read("staged", staged.schema).join(F.broadcast(orders), "export_file")  # one row per file
        changes = log.read("edits", edits.schema).withColumn("at", F.unix_micros("received_at")).where(since).drop("at")
        folder = f"{store.root}/_lifetimes-{uuid.uuid4().hex[:8]}"
        h = lifetimes(store.read(base["version"]), rows, steps, changes, spec, folder)
        results = outcomes(h).withColumn("file_name", F.coalesce("file_name", F.lit(base["file_name"]).cast("string")))
        results.write.mode("overwrite").parquet(f"{outcomes_path}/batch={name}")
        store.write(final_rows(h).select(spec.names), {
            "batch": name, "base": base["version"], "through": max(times + [v["through"] for v in past]),
            "file_name": steps[-1].file_name if steps else base["file_name"],
        })
        fs.delete(spark, folder)

    return write


def edit_results(store: VersionedTable, outcomes_path: str) -> DataFrame:
    """The outcome of every edit on the way to the latest version: ``seq, dataset, file_name, outcome, rows_matched``."""
    found = [f"{outcomes_path}/batch={v['batch']}" for v in versions_behind(store)]
    schema = "seq bigint, dataset string, file_name string, outcome string, rows_matched bigint"
    return store.spark.read.schema(schema).parquet(*found) if found else store.spark.createDataFrame([], schema)


def start_merged_stream(
    exports: DataFrame, edits: DataFrame, routed: Callable[[], DataFrame], spec: DatasetSpec, store: VersionedTable,
    checkpoint: str, folder: str, available_now: bool = True,
):
    """Start one stream of export rows and edits into ``store``; returns the query.

    ``folder`` takes the log of changes and the edits' outcomes.
    """
    names = [field.split()[0] for field in EDITS.split(", ")]
    changes = exports.select(F.struct("*").alias("export")).unionByName(
        edits.select(F.struct(*names).alias("edit")), allowMissingColumns=True
    )
    writer = merged_batch_writer(store, routed, spec, ChangeLog(store.spark, f"{folder}/log"), checkpoint, f"{folder}/outcomes")
    stream = changes.writeStream.queryName(f"changes_{spec.name}").option("checkpointLocation", checkpoint).foreachBatch(writer)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()
