"""Request log streams: append records exactly once; keep per-hour failure counts.

Late rows are never dropped: no watermark is set, so a request counts in
the hour of its own timestamp whenever it arrives.  The aggregation state
holds one entry per (hour, route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.requests import client_visits, errors_by_route_hour, request_records
from ledgerline.sources.store import VersionedTable
from ledgerline.streaming.sources import batch_name

KEY = ["hour_start", "route"]


def start_record_stream(requests: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append normalised records to ``path`` (file sink: exactly once)."""
    writer = (
        request_records(requests).writeStream.queryName("request_log_records")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def counts_batch_writer(table: VersionedTable, checkpoint: str):
    def write(updates: DataFrame, batch_id: int) -> None:
        batch = batch_name(table.spark, checkpoint, batch_id)
        if table.applied("batch", batch):
            return
        updates = updates.persist()  # read twice below, and the state behind it is costly
        try:
            merged = updates
            if table.latest_version():
                merged = table.read().join(updates.select(*KEY), KEY, "left_anti").unionByName(updates)
            table.write(merged, {"batch": batch})
        finally:
            updates.unpersist()

    return write


def start_error_count_stream(requests: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True):
    """Per-hour, per-route counts, upserted into ``table`` after every batch."""
    writer = (
        errors_by_route_hour(request_records(requests)).writeStream.queryName("request_errors")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(counts_batch_writer(table, checkpoint))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_visit_stream(requests: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True):
    """Visits per client, written to ``table`` after every batch.

    A late request may join two visits, so every batch gives all visits anew.
    """

    def write(visits: DataFrame, batch_id: int) -> None:
        batch = batch_name(table.spark, checkpoint, batch_id)
        if not table.applied("batch", batch):
            table.write(visits, {"batch": batch})

    writer = (
        client_visits(request_records(requests)).writeStream.queryName("client_visits")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
