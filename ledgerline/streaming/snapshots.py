"""Keep a master current as snapshot files land.

Each micro-batch holds the rows of whole landed files.  The files it
contains are applied in snapshot order, each as its own sync of the master
left by the one before: two snapshots are never merged into one sync, or
keys that only the earlier file dropped would survive.  The chain of syncs
is computed at once from the lives of its rows (see ``operators.lifetimes``), so
a batch of many files, such as a backlog after an outage, costs one job
rather than one job per file.  Every file still gives its own master
version recording the file name and its counts, so a replayed batch skips
files already applied and a restart from the checkpoint never applies a file
twice.  An empty snapshot stops the stream.  So does an export whose inbox row is
missing, or of which more rows land after it was applied: neither is ever skipped.
Run one writer per master.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lifetimes import file_counts, lifetimes, rows_at
from ledgerline.operators.replay import FileStep
from ledgerline.operators.staging import stage
from ledgerline.operators.sync import COUNT_COLUMNS, EmptySnapshotError
from ledgerline.sources import fs
from ledgerline.sources.inbox import dataset_of
from ledgerline.sources.store import VersionedTable
from ledgerline.specs import DatasetSpec


class IncompleteUploadError(RuntimeError):
    """An export cannot be applied as one whole snapshot yet."""


def apply_files(store: VersionedTable, staged: DataFrame, files: list, spec: DatasetSpec, batch_id: int) -> list[dict]:
    """Apply files in order to the latest master, one version per file.

    ``files`` are rows (file_name, snapshot_order, received_at, staged_rows)
    in apply order.  The chain of syncs is computed at once and every
    intermediate master is written in one partitioned job.
    Files before an empty snapshot are applied; the empty one stops the
    stream.
    """
    steps = [
        FileStep(i, f["file_name"], f["received_at"], f["staged_rows"] or 0) for i, f in enumerate(files, 1)
    ]
    local = {f["file_name"]: i for i, f in enumerate(files, 1)}
    order = F.create_map(*[x for name, i in local.items() for x in (F.lit(name), F.lit(i))])
    rows = staged.where(F.col("export_file").isin(list(local))).withColumn(
        "snapshot_order", order[F.col("export_file")]
    )
    full = list(takewhile(lambda s: s.staged_rows, steps))
    reports = []
    if full:
        folder = f"{store.root}/_lifetimes-{uuid.uuid4().hex[:8]}"
        h = lifetimes(store.read(), rows, full, None, spec, folder, digests=True)
        counts = {c["snapshot_order"]: c.asDict() for c in file_counts(h).collect()}
        for s in h.steps:
            f, c = files[s.order - 1], counts[s.order]
            reports.append(dict(file_name=f["file_name"], snapshot_order=f["snapshot_order"], batch_id=batch_id,
                                staged_rows=f["staged_rows"], **{k: c[k] for k in COUNT_COLUMNS}))
        states = rows_at(h, h.held.where("ord > 0")).select(*spec.names, "ord")
        store.write_many(states, "ord", {s.order: r for s, r in zip(h.steps, reports)})
        fs.delete(store.spark, folder)
    if len(full) < len(steps):
        empty = steps[len(full)].file_name
        raise EmptySnapshotError(f"{spec.name} snapshot {empty} has no rows; stream stopped")
    return reports


def snapshot_batch_writer(
    store: VersionedTable, routed: Callable[[], DataFrame], spec: DatasetSpec, counts_path: str
):
    """The ``foreachBatch`` function applying each file of a batch in order.

    ``routed`` reads the inbox anew, so that files received since the start are known.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, spec).persist()
        try:
            sizes = staged.groupBy(F.col("export_file").alias("file_name")).agg(F.count("*").alias("staged_rows"))
            names = batch.select(F.col("export_file").alias("file_name")).distinct()
            names = names.where(dataset_of(F.col("file_name")) == spec.name)
            files = (
                names.join(routed(), "file_name", "left")
                .join(sizes, "file_name", "left")
                .orderBy("snapshot_order", "file_name")
                .collect()
            )
            unlisted = [f["file_name"] for f in files if f["snapshot_order"] is None]
            if unlisted:
                raise IncompleteUploadError(f"not in the inbox yet: {unlisted}")
            done = {h.get("file_name"): h.get("staged_rows") for h in store.history()}
            for f in files:
                if done.get(f["file_name"]) not in (None, f["staged_rows"]):
                    raise IncompleteUploadError(f"more rows of {f['file_name']} landed after it was applied")
            todo = [f for f in files if f["file_name"] not in done]
            reports = apply_files(store, staged, todo, spec, batch_id) if todo else []
            if reports:
                batch.sparkSession.createDataFrame(reports).write.mode("append").parquet(counts_path)
        finally:
            staged.unpersist()

    return write


def start_snapshot_stream(
    exports: DataFrame, routed: Callable[[], DataFrame], spec: DatasetSpec, store: VersionedTable, checkpoint: str,
    counts_path: str, available_now: bool = True,
):
    """Start the stream of export rows into ``store``; returns the query."""
    writer = (
        exports.writeStream.queryName(f"snapshots_{spec.name}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_batch_writer(store, routed, spec, counts_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
