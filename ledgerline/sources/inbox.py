"""Routing of received export files to datasets.

A file belongs to a dataset when its lower-cased name starts with the
dataset's prefix and ends with its extension (``past*.xlsx``,
``quote*.csv``, ``upcoming*.xlsx``); every other file is rejected.  Accepted
files of a dataset apply in ``snapshot_order``: by ``received_at``, ties by
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.specs import INVOICES, QUOTES, TESTS, DatasetSpec


def dataset_of(name_col) -> F.Column:
    lowered = F.lower(name_col)
    out = None
    for spec in (INVOICES, QUOTES, TESTS):
        cond = lowered.startswith(spec.file_prefix) & lowered.endswith(spec.file_suffix)
        out = (F.when if out is None else out.when)(cond, F.lit(spec.name))
    return out


def route_files(inbox: DataFrame) -> DataFrame:
    """Inbox rows with ``dataset`` (NULL when rejected) and ``snapshot_order``.

    The ordering window is partitioned by dataset and holds one row per
    received file, i.e. upload metadata, never data rows.
    """
    routed = inbox.select("file_name", "received_at").withColumn(
        "dataset", dataset_of(F.col("file_name"))
    )
    order = Window.partitionBy("dataset").orderBy("received_at", "file_name")
    return routed.withColumn(
        "snapshot_order",
        F.when(F.col("dataset").isNotNull(), F.row_number().over(order)).cast("bigint"),
    )


def routed_to(inbox: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Accepted files of one dataset: file_name, received_at, snapshot_order."""
    return (
        route_files(inbox)
        .where(F.col("dataset") == spec.name)
        .select("file_name", "received_at", "snapshot_order")
    )


def latest_file(inbox: DataFrame, spec: DatasetSpec) -> str | None:
    """Name of the dataset's file with the highest snapshot order."""
    row = (
        routed_to(inbox, spec)
        .orderBy(F.col("snapshot_order").desc())
        .select("file_name")
        .limit(1)
        .collect()
    )
    return row[0][0] if row else None
