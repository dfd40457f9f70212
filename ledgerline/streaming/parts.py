"""Exports that are too large for one upload and land in parts.

Every part names its export, its own number and how many parts there are.  Parts are
held under the stream's folder until their export is complete and all earlier exports
of the dataset are applied; then the export is applied whole, as one sync.  So a late
part delays its export and those after it, but stops nothing, and exports never apply
in pieces or out of order.

A repeated batch replaces what it held before, and exports that a master version names
are not applied again, so a restart loses no part and applies no file twice.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.operators.staging import stage
from ledgerline.operators.sync import COUNT_COLUMNS
from ledgerline.sources.store import VersionedTable
from ledgerline.specs import DatasetSpec
from ledgerline.streaming.merged import ChangeLog
from ledgerline.streaming.snapshots import apply_files
from ledgerline.streaming.sources import batch_name

#: What a part says beside its export rows.
PART_COLUMNS = ("part", "parts", "landed_at")
ARRIVALS = "file_name string, part int, parts int, landed_at timestamp"


def arrived_files(routed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per routed file: ``parts`` landed so far, and ``complete_at`` once none is missing."""
    files = arrivals.groupBy("file_name").agg(
        F.count_distinct("part").alias("parts"), F.max("parts").alias("wanted"), F.max("landed_at").alias("last")
    )
    files = files.select("file_name", "parts", F.when(F.col("parts") == F.col("wanted"), F.col("last")).alias("complete_at"))
    return routed.join(files, "file_name", "left")


def part_batch_writer(store: VersionedTable, routed: Callable[[], DataFrame], spec: DatasetSpec, held: ChangeLog, checkpoint: str):
    """The ``foreachBatch`` function that holds parts and applies the exports they complete."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(store.spark, checkpoint, batch_id).replace("/", "-")
        # A batch is computed anew by every query over it, so its parts are noted while its rows are written.
        seen = Observation()
        part = F.struct("export_file", F.col("part").cast("int"), F.col("parts").cast("int"), F.unix_micros("landed_at").alias("landed"))
        rows = stage(batch.observe(seen, F.collect_set(part).alias("parts")).drop(*PART_COLUMNS), spec)
        held.add("staged", name, rows)
        parts = store.spark.createDataFrame([tuple(p) for p in seen.get["parts"]], "file_name string, part int, parts int, landed bigint")
        held.add("parts", name, parts.select("file_name", "part", "parts", F.timestamp_micros("landed").alias("landed_at")))
        done = {h["file_name"] for h in store.history()}
        files = arrived_files(routed(), held.read("parts", ARRIVALS)).orderBy("snapshot_order").collect()
        waiting = [f.asDict() for f in files if f["file_name"] not in done]
        ready = list(takewhile(lambda f: f["complete_at"] is not None, waiting))
        if ready:
            staged = held.read("staged", rows.schema).where(F.col("export_file").isin([f["file_name"] for f in ready]))
            sizes = {r["export_file"]: r["count"] for r in staged.groupBy("export_file").count().collect()}
            apply_files(store, staged, [f | {"staged_rows": sizes.get(f["file_name"], 0)} for f in ready], spec, batch_id)

    return write


def start_part_stream(
    parts: DataFrame, routed: Callable[[], DataFrame], spec: DatasetSpec, store: VersionedTable, checkpoint: str, folder: str,
    available_now: bool = True,
):
    """Start the stream of export rows with ``PART_COLUMNS`` into ``store``; returns the query."""
    writer = part_batch_writer(store, routed, spec, ChangeLog(store.spark, folder), checkpoint)
    stream = parts.writeStream.queryName(f"parts_{spec.name}").option("checkpointLocation", checkpoint).foreachBatch(writer)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def part_report(routed: DataFrame, store: VersionedTable, folder: str, spec: DatasetSpec) -> DataFrame:
    """Per routed file: its parts, when it was complete and applied, and the counts of its sync.

    ``applied_at`` is when the last part landed that it or an earlier file waited for.
    """
    arrivals = ChangeLog(store.spark, folder).read("parts", ARRIVALS)
    files = arrived_files(routed, arrivals)
    counts = [tuple(h[c] for c in ("file_name", *COUNT_COLUMNS)) for h in store.history()]
    counts = store.spark.createDataFrame(counts, "file_name string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))
    so_far = Window.partitionBy(F.lit(0)).orderBy("snapshot_order").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
    waited = F.count_if(F.col("complete_at").isNull()).over(so_far) > 0
    files = files.withColumn("applied_at", F.when(~waited, F.max("complete_at").over(so_far)))
    return files.join(counts, "file_name", "left").select(
        "file_name", F.lit(spec.name).alias("dataset"), F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"), "complete_at", "applied_at",
        *[c for c in COUNT_COLUMNS],
    )
