"""Parquet tables by name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.specs import DatasetSpec

MASTER_TABLES = {"invoices": "invoice_master", "quotes": "quote_master", "tests": "test_master"}
EXPORT_TABLES = {"invoices": "invoice_exports", "quotes": "quote_exports", "tests": "test_exports"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_master(spark: SparkSession, folder: str, spec: DatasetSpec) -> DataFrame:
    """All rows of a stored master table, in the spec's layout.

    Columns missing from an older layout are added as NULL of their type.
    """
    from ledgerline.operators.layout import conform_columns

    return conform_columns(read_table(spark, folder, MASTER_TABLES[spec.name]), spec)


def read_exports(spark: SparkSession, folder: str, spec: DatasetSpec) -> DataFrame:
    return read_table(spark, folder, EXPORT_TABLES[spec.name])


def scan_master_jdbc(spark: SparkSession, url: str, table: str, spec: DatasetSpec, properties: dict | None = None,
                     partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                     partitions: int = 1) -> DataFrame:
    """All rows of a master kept in a relational database, in the spec's layout.

    For large tables pass a numeric ``partition_column`` with ``bounds`` so
    that Spark reads ``partitions`` ranges in parallel.
    """
    from ledgerline.operators.layout import conform_columns

    props = dict(properties or {})
    if partition_column and bounds:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform_columns(df, spec)
