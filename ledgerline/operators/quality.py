"""Checks made before a sync may write: profiles, repeated and broken keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import collated, key_text
from ledgerline.operators.ordering import with_position_in_group
from ledgerline.specs import DatasetSpec

ROW_ID = ("export_file", "row_no", "snapshot_order")


def staging_profile(exports: DataFrame, staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per file: rows received, rows staged, non-empty headers, first row number."""
    cells = [c for c in exports.columns if c not in ROW_ID]
    present = [F.max(F.col(c).isNotNull()).alias(f"_has_{i}") for i, c in enumerate(cells)]
    received = exports.groupBy("export_file").agg(
        F.count("*").alias("rows_received"), F.min("row_no").alias("sample_row_no"), *present
    )
    headers = F.filter(
        F.array(*[F.when(F.col(f"_has_{i}"), F.lit(c)) for i, c in enumerate(cells)]),
        lambda x: x.isNotNull(),
    )
    kept = staged.groupBy("export_file").agg(F.count("*").alias("rows_staged"))
    return received.join(kept, "export_file", "left").select(
        F.col("export_file").alias("file_name"),
        F.lit(spec.name).alias("dataset"),
        "rows_received",
        F.coalesce("rows_staged", F.lit(0)).alias("rows_staged"),
        headers.alias("headers"),
        "sample_row_no",
    )


def duplicate_staged_keys(staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keys occurring at least twice within one staged file.

    ``distinct_rows`` counts distinct staged rows among the copies, every
    staged column compared with NULL equal to NULL.  Rows are compared by a
    digest of all their values, so only keys and digests are shuffled.
    """
    values = [c for c in staged.columns if c not in ROW_ID]
    keys = [collated(k, spec.collation).alias(f"_k{i}") for i, k in enumerate(spec.key)]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("_digest")
    rows = staged.select("export_file", "row_no", *keys, key_text(*spec.key).alias("_shown"), digest)
    return (
        rows.groupBy("export_file", *[f"_k{i}" for i in range(len(keys))])
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("_digest").alias("distinct_rows"),
            F.min("row_no").alias("first_row_no"),
            F.min_by("_shown", "row_no").alias("key_text"),
        )
        .where("copies >= 2")
        .select(
            F.lit(spec.name).alias("dataset"),
            F.col("export_file").alias("file_name"),
            "key_text",
            "copies",
            "distinct_rows",
            "first_row_no",
        )
    )


def duplicate_master_keys(master: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keys held by two or more rows, and (with a collation) keys with a NULL part."""
    keys = [collated(k, spec.collation).alias(f"_k{i}") for i, k in enumerate(spec.key)]
    any_null = None
    for k in spec.key:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    grouped = master.groupBy(*keys).agg(
        F.count("*").alias("copies"),
        F.min(key_text(*spec.key)).alias("key_text"),
        F.max(any_null).alias("_null_part"),
    )
    check_null = spec.collation is not None
    problem = F.when(F.col("copies") >= 2, F.lit("duplicate")).when(
        F.col("_null_part") & F.lit(check_null), F.lit("null_part")
    )
    return grouped.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        F.lit(spec.name).alias("dataset"), "key_text", "problem", "copies"
    )


def rank_within_file(rows: DataFrame) -> DataFrame:
    """Preview positions: by ``order_date`` (descending where ``_desc``), blanks last, then row_no."""
    day = F.unix_date("order_date")
    key = F.when(F.col("_desc"), -day).otherwise(day)
    ranked = with_position_in_group(
        rows.withColumn("_key", key), "file_name", [F.col("_key").asc_nulls_last(), F.col("row_no").asc()]
    )
    return ranked.select("file_name", "position", "row_no", "record_key", "order_date")
