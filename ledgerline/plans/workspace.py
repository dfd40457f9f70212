"""Where a job reads its tables and writes its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.layout import conform_columns, repair_null_keys
from ledgerline.session import compile_wide_rows, run_folder
from ledgerline.sources.inbox import latest_file, route_files, routed_to
from ledgerline.sources.store import VersionedTable
from ledgerline.sources.tables import EXPORT_TABLES, MASTER_TABLES, read_table
from ledgerline.specs import DatasetSpec


class Workspace:
    """Input tables under ``tables``; outputs under a fresh run folder."""

    def __init__(self, spark: SparkSession, tables: str, job: str, work: str | None = None):
        compile_wide_rows(spark)
        self.spark = spark
        self.tables = tables.rstrip("/")
        self.work = (work or run_folder(spark, job)).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def inbox(self) -> DataFrame:
        return self.table("inbox_files")

    def routes(self) -> DataFrame:
        return route_files(self.inbox())

    def routed(self, spec: DatasetSpec) -> DataFrame:
        return routed_to(self.inbox(), spec)

    def latest_file(self, spec: DatasetSpec) -> str | None:
        return latest_file(self.inbox(), spec)

    def exports(self, spec: DatasetSpec) -> DataFrame:
        return self.table(EXPORT_TABLES[spec.name])

    def routed_exports(self, spec: DatasetSpec) -> DataFrame:
        """Export rows of files routed to the dataset, with ``snapshot_order``."""
        files = self.routed(spec).select(F.col("file_name").alias("export_file"), "snapshot_order")
        return self.exports(spec).join(files, "export_file")

    def master(self, spec: DatasetSpec) -> DataFrame:
        """The stored master in the spec's layout, test keys repaired."""
        return repair_null_keys(conform_columns(self.table(MASTER_TABLES[spec.name]), spec), spec)

    def raw_master(self, spec: DatasetSpec) -> DataFrame:
        return conform_columns(self.table(MASTER_TABLES[spec.name]), spec)

    def store(self, spec: DatasetSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.work}/masters/{spec.name}", self.master(spec))

    def path(self, *parts: str) -> str:
        return "/".join([self.work, *parts])
