"""What consecutive snapshot files of a dataset have in common and where they differ.

Keys are compared by one canonical spelling each, so windows and joins over many
files compare plain strings whatever the dataset's collation.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import collated
from ledgerline.operators.sync import EmptySnapshotError
from ledgerline.specs import DatasetSpec


@dataclass
class FileStep:
    order: int
    file_name: str
    received_at: object
    staged_rows: int


def applied_steps(steps: list[FileStep]) -> list[FileStep]:
    """The files in order.  An empty snapshot is refused, as a single sync would refuse it."""
    for s in steps:
        if s.staged_rows == 0:
            raise EmptySnapshotError(f"snapshot {s.file_name} has no rows")
    return sorted(steps, key=lambda s: s.order)


def _keys(spec: DatasetSpec) -> list[str]:
    return [f"_k{i}" for i in range(len(spec.key))]


def canonical_keys(frames: list[DataFrame], spec: DatasetSpec) -> DataFrame | None:
    """Map every exact key spelling to one canonical spelling of its collated key.

    Keys equal under the dataset's collation get the same canonical parts
    (the smallest spelling by code point), so later windows, joins and
    groupings compare plain binary strings.  The collation is applied once,
    over the distinct spellings, instead of in every sort of every row.
    """
    if not spec.collation:
        return None
    exact = None
    for df in frames:
        part = df.select(*spec.key)
        exact = part if exact is None else exact.unionByName(part)
    exact = exact.distinct()
    group = Window.partitionBy(*[collated(k, spec.collation) for k in spec.key])
    canon = F.min(F.struct(*spec.key)).over(group)
    return exact.withColumn("_canon", canon).select(
        *spec.key, *[F.col(f"_canon.{k}").alias(f"_k{i}") for i, k in enumerate(spec.key)]
    )


def _with_keys(df: DataFrame, spec: DatasetSpec, mapping: DataFrame | None = None) -> DataFrame:
    if mapping is None:
        return df.withColumns({f"_k{i}": collated(F.col(k), spec.collation) for i, k in enumerate(spec.key)})
    m = mapping.select(*[F.col(k).alias(f"_x{i}") for i, k in enumerate(spec.key)], *_keys(spec))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_x{i}")) for i, k in enumerate(spec.key)])
    return df.join(m, cond).drop(*[f"_x{i}" for i in range(len(spec.key))])


def kept_columns(spec: DatasetSpec) -> list[str]:
    """Columns that stay as they are while following files list the row's key."""
    return [c for c in spec.names if c not in spec.overwritten]


def digest(columns: Iterable[str]) -> F.Column:
    """A hash of the columns' values, NULLs told from absent values."""
    parts = [value for c in columns for value in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts) if parts else F.lit(0).cast("bigint")


def change_log(staged: DataFrame, steps: list[FileStep], spec: DatasetSpec, key_text) -> DataFrame:
    """Keys added, removed or changed between consecutive staged files.

    Each file is compared with the one before it in snapshot order (the
    first with an empty set).  ``changed`` means any staged column other than
    the row position differs, NULL equal to NULL.
    """
    keys = _keys(spec)
    values = [c for c in staged.columns if c not in ("export_file", "row_no", "snapshot_order")]
    last = max((s.order for s in steps), default=0)
    files = staged.sparkSession.createDataFrame(
        [(s.order, s.file_name) for s in steps], "next_ord_ bigint, next_file string"
    )
    mapping = canonical_keys([staged], spec)
    # Only keys and a digest of the values are shuffled; of a key staged twice, the first row counts.
    rows = _with_keys(staged, spec, mapping).select(
        *keys, F.col("snapshot_order").cast("bigint").alias("ord"), F.col("export_file").alias("file_name"),
        F.struct("row_no", key_text(spec).alias("key_text"), digest(values).alias("vals")).alias("row"),
    )
    snap = rows.groupBy(*keys, "ord", "file_name").agg(F.min("row").alias("row"))
    snap = snap.select(*keys, "ord", "file_name", "row.key_text", "row.vals")
    w = Window.partitionBy(*keys).orderBy("ord")
    t = snap.select(
        "*",
        F.lag("ord").over(w).alias("prev_ord"),
        F.lag("vals").over(w).alias("prev_vals"),
        F.lead("ord").over(w).alias("next_ord"),
    )
    follows = F.col("prev_ord") == F.col("ord") - 1
    present = t.select(
        "file_name",
        "key_text",
        F.when(~follows | F.col("prev_ord").isNull(), F.lit("added"))
        .when(~F.col("vals").eqNullSafe(F.col("prev_vals")), F.lit("changed"))
        .alias("change"),
    ).where(F.col("change").isNotNull())
    removed = (
        t.where((F.col("ord") < F.lit(last)) & (F.col("next_ord").isNull() | (F.col("next_ord") != F.col("ord") + 1)))
        .join(files, (F.col("ord") + 1) == F.col("next_ord_"))
        .select(F.col("next_file").alias("file_name"), "key_text", F.lit("removed").alias("change"))
    )
    return present.unionByName(removed).select(F.lit(spec.name).alias("dataset"), "*")


def respellings(staged: DataFrame, spec: DatasetSpec, key_text) -> DataFrame:
    """Pairs of keys in consecutive files equal under the collation but not as text."""
    keys = _keys(spec)
    exact = _with_keys(staged, spec, canonical_keys([staged], spec)).select(
        *keys, F.col("snapshot_order").cast("bigint").alias("ord"), F.col("export_file").alias("file"),
        key_text(spec).alias("key"),
    ).distinct()
    a = exact.select(*[F.col(k).alias("a" + k) for k in keys], F.col("ord").alias("a_ord"),
                     F.col("file").alias("earlier_file"), F.col("key").alias("earlier_key"))
    b = exact.select(*[F.col(k).alias("b" + k) for k in keys], F.col("ord").alias("b_ord"),
                     F.col("file").alias("later_file"), F.col("key").alias("later_key"))
    cond = reduce(lambda x, y: x & y, [F.col("a" + k) == F.col("b" + k) for k in keys])
    cond = cond & (F.col("b_ord") == F.col("a_ord") + 1)
    return a.join(b, cond).where(F.col("earlier_key") != F.col("later_key")).select(
        "earlier_file", "later_file", "earlier_key", "later_key"
    )
