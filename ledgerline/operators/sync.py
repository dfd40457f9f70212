"""Reconcile a master table with one full snapshot.

A sync deletes master rows whose key left the snapshot, refreshes the
source-owned columns of matched rows (even with NULL or ``''``), keeps the
staff-owned note and action date, and inserts rows with unseen keys.  With
the snapshot reduced to one row per key, the three statements of a classic
delete/update/insert collapse into one full outer join on the key, planned
once and reused for the new master, the counts, the deletion list and the
changed-cell report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions.text import collated
from ledgerline.specs import DatasetSpec

DELETED, MATCHED, INSERTED = "deleted", "matched", "inserted"


class EmptySnapshotError(RuntimeError):
    """A snapshot without rows would delete every master row; refused."""


def annotation_default(col: str, dtype: str) -> F.Column:
    return F.lit("") if dtype == "string" else F.lit(None).cast(dtype)


def key_condition(spec: DatasetSpec, left: str, right: str) -> F.Column:
    return reduce(
        lambda a, b: a & b,
        [
            collated(F.col(left + k), spec.collation) == collated(F.col(right + k), spec.collation)
            for k in spec.key
        ],
    )


def sync_plan(master: DataFrame, staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Full outer join of master and snapshot with an ``action`` per row.

    ``master`` is in the spec's layout (test keys repaired); ``staged`` holds
    one row per key.  Output: ``action``, ``changed``, the spec's columns as
    they stand after the sync (for deleted rows, as they stood before), the
    old and new values of overwritten columns as ``m_*`` and ``s_*``, and the
    snapshot's ``export_file`` and ``row_no``.
    """
    staged_cols = [c for c in spec.names if c in staged.columns]
    m = master.select([F.col(c).alias("m_" + c) for c in spec.names]).withColumn("_in_m", F.lit(True))
    s = staged.select(
        [F.col(c).alias("s_" + c) for c in staged_cols]
        + [F.col("export_file").alias("s_export_file"), F.col("row_no").alias("s_row_no")]
    ).withColumn("_in_s", F.lit(True))
    j = m.join(s, key_condition(spec, "m_", "s_"), "full_outer")
    action = (
        F.when(F.col("_in_m").isNull(), F.lit(INSERTED))
        .when(F.col("_in_s").isNull(), F.lit(DELETED))
        .otherwise(F.lit(MATCHED))
    )
    j = j.withColumn("action", action)
    deleted = F.col("action") == DELETED
    matched = F.col("action") == MATCHED
    out = []
    for c in spec.columns:
        n, mc = c.name, F.col("m_" + c.name)
        sc = F.col("s_" + n) if n in staged_cols else F.lit(None).cast(c.dtype)
        if n in spec.staff:
            keep_file = spec.new_row_annotations == "staged" and n in staged_cols
            new_row = sc if keep_file else annotation_default(n, c.dtype)
            value = F.when(deleted | matched, mc).otherwise(new_row)
        elif n in spec.overwritten:
            value = F.when(deleted, mc).otherwise(sc)
        else:
            value = F.when(deleted | matched, mc).otherwise(sc)
        out.append(value.alias(n))
    differs = [~F.col("m_" + n).eqNullSafe(F.col("s_" + n)) for n in spec.overwritten]
    changed = matched & reduce(lambda a, b: a | b, differs) if differs else F.lit(False)
    return j.select(
        "action",
        changed.alias("changed"),
        *out,
        *[F.col("m_" + n) for n in spec.overwritten],
        *[F.col("s_" + n) for n in spec.overwritten],
        F.col("s_export_file").alias("export_file"),
        F.col("s_row_no").alias("row_no"),
    )


def synced_master(plan: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The new master: every row of the plan that survives the sync."""
    return plan.where(F.col("action") != DELETED).select(spec.names)


COUNT_COLUMNS = ("deleted", "matched", "changed", "inserted", "rows_after")


def count_exprs() -> list[F.Column]:
    a = F.col("action")
    return [
        F.count_if(a == DELETED).alias("deleted"),
        F.count_if(a == MATCHED).alias("matched"),
        F.count_if(F.col("changed")).alias("changed"),
        F.count_if(a == INSERTED).alias("inserted"),
        F.count_if(a != DELETED).alias("rows_after"),
    ]


def sync_counts(plan: DataFrame) -> DataFrame:
    """One row: rows deleted, matched, changed, inserted and left after."""
    return plan.agg(*count_exprs())


def observed_master(plan: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, Observation]:
    """The new master, with the sync counts collected while it is written."""
    obs = Observation("sync_counts")
    return synced_master(plan.observe(obs, *count_exprs()), spec), obs


def value_text(col: F.Column, dtype: str) -> F.Column:
    """A stored value as text: dates ISO, decimals with two places, NULL kept."""
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def changed_cells(plan: DataFrame, spec: DatasetSpec, key_text: F.Column) -> DataFrame:
    """One row per matched master row and overwritten column that changes."""
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                value_text(F.col("m_" + n), spec.dtype(n)).alias("old_value"),
                value_text(F.col("s_" + n), spec.dtype(n)).alias("new_value"),
                F.col("m_" + n).eqNullSafe(F.col("s_" + n)).alias("same"),
            )
            for n in spec.overwritten
        ]
    )
    return (
        plan.where(F.col("changed"))
        .select(key_text.alias("key_text"), F.explode(cells).alias("cell"))
        .where(~F.col("cell.same"))
        .select(
            F.lit(spec.name).alias("dataset"),
            "key_text",
            "cell.column_name",
            "cell.old_value",
            "cell.new_value",
        )
    )


def delete_missing(master: DataFrame, staged: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """Master rows whose key the snapshot keeps, and those it deletes."""
    cond = key_condition(spec, "", "_s_")
    keys = staged.select([F.col(k).alias("_s_" + k) for k in spec.key])
    return master.join(keys, cond, "left_semi"), master.join(keys, cond, "left_anti")


def new_rows(staged: DataFrame, master: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Snapshot rows whose key the master does not hold."""
    keys = master.select([F.col(k).alias("_m_" + k) for k in spec.key])
    return staged.join(keys, key_condition(spec, "", "_m_"), "left_anti")


def refresh_matched(master: DataFrame, staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Matched master rows with their overwritten columns taken from the snapshot."""
    plan = sync_plan(master, staged, spec)
    return plan.where(F.col("action") == MATCHED).select(spec.names)


def append_rows(master: DataFrame, rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """A bag union by column name; columns the rows lack take their defaults."""
    from ledgerline.operators.layout import conform_columns

    filled = conform_columns(rows, spec).fillna("", subset=[c for c in spec.staff if spec.dtype(c) == "string"])
    return master.select(spec.names).unionByName(filled)
