"""Staff edits: the latest note and action date per key wins.

Edits arrive as rows of (dataset, key parts, note, action date text, seq).
They are reduced to one winning edit per key with a partial aggregate
(map-side combine, so a key edited very often costs one row per task), then
joined once onto the master.  Edits never add or remove master rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.text import collated, key_text
from ledgerline.specs import DatasetSpec

# Edit columns holding each master key part, in the spec's key order.
EDIT_KEY_COLUMNS = {
    "invoices": ("record_key",),
    "quotes": ("record_key",),
    "tests": ("address", "record_key", "location"),
}


def edit_keys(spec: DatasetSpec) -> tuple[str, ...]:
    return EDIT_KEY_COLUMNS[spec.name]


def is_valid(spec: DatasetSpec) -> F.Column:
    """All key parts present; for tests the serial must not be ``''``."""
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in edit_keys(spec)])
    if spec.collation:
        ok = ok & (F.col("record_key") != "")
    return ok


def valid_edits(edits: DataFrame, spec: DatasetSpec) -> DataFrame:
    return edits.where((F.col("dataset") == spec.name) & is_valid(spec))


def _edit_match_keys(spec: DatasetSpec) -> list[F.Column]:
    return [collated(c, spec.collation).alias(f"_k{i}") for i, c in enumerate(edit_keys(spec))]


def latest_edits(edits: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per key: the winning (highest seq) edit and the number of edits.

    Output: key parts in the winner's spelling (``record_key``, ``address``,
    ``location``; ``''`` where the dataset has none), ``seq``, ``note``,
    ``action_date`` as received, and ``edits`` (distinct seq values).
    """
    winner = F.max_by(
        F.struct("record_key", "address", "location", "note", "action_date"), F.col("seq")
    )
    agg = valid_edits(edits, spec).groupBy(*_edit_match_keys(spec)).agg(
        winner.alias("w"), F.max("seq").alias("seq"), F.count_distinct("seq").alias("edits")
    )
    blank = F.lit("")
    tests = spec.collation is not None
    return agg.select(
        F.lit(spec.name).alias("dataset"),
        F.col("w.record_key").alias("record_key"),
        (F.col("w.address") if tests else blank).alias("address"),
        (F.col("w.location") if tests else blank).alias("location"),
        "seq",
        F.col("w.note").alias("note"),
        F.col("w.action_date").alias("action_date"),
        "edits",
    )


def _master_match(spec: DatasetSpec) -> list[F.Column]:
    return [collated(F.col(k), spec.collation) for k in spec.key]


def apply_edits(master: DataFrame, latest: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Master rows with the winning edit's note and action date where one matches.

    ``latest`` is the output of ``latest_edits``.  A NULL key part on either
    side matches nothing.
    """
    e = latest.select(
        *[F.col(c).alias(f"_e{i}") for i, c in enumerate(edit_keys(spec))],
        F.col("note").alias("_e_note"),
        F.col("action_date").alias("_e_action"),
        F.lit(True).alias("_edited"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [m == collated(F.col(f"_e{i}"), spec.collation) for i, m in enumerate(_master_match(spec))],
    )
    joined = master.join(e, cond, "left")
    edited = F.col("_edited").isNotNull()
    out = []
    for n in spec.names:
        if n == "note":
            out.append(F.when(edited, F.coalesce("_e_note", F.lit(""))).otherwise(F.col("note")).alias(n))
        elif n == "action_date":
            out.append(F.when(edited, parse_date_text("_e_action")).otherwise(F.col("action_date")).alias(n))
        else:
            out.append(F.col(n))
    return joined.select(out)


INVALID, NOT_FOUND, APPLIED, SUPERSEDED = "invalid", "not_found", "applied", "superseded"


def edit_outcomes(
    edits: DataFrame, master: DataFrame, spec: DatasetSpec, earlier: DataFrame | None = None
) -> DataFrame:
    """Per distinct seq of the dataset: outcome and the master rows it matched.

    ``earlier`` holds the winning edits of what arrived before; they too supersede.
    Invalid edits take no part in the joins, where their NULL keys would meet in one task.
    """
    distinct = edits.where(F.col("dataset") == spec.name).dropDuplicates(["seq"])
    keys = _edit_match_keys(spec)
    knames = [f"_k{i}" for i in range(len(keys))]
    rows = master.groupBy(*[m.alias(k) for m, k in zip(_master_match(spec), knames)]).agg(
        F.count("*").alias("_rows")
    )
    rivals = valid_edits(edits, spec).select("seq", *keys)
    if earlier is not None:
        rivals = rivals.unionByName(earlier.select("seq", *keys))
    winners = rivals.groupBy(*knames).agg(F.max("seq").alias("_win"))
    good = F.coalesce(is_valid(spec), F.lit(False))
    tagged = distinct.where(good).select("seq", "dataset", *keys)
    invalid = distinct.where(~good).select(
        "seq", "dataset", F.lit(INVALID).alias("outcome"), F.lit(0).cast("bigint").alias("rows_matched")
    )
    joined = tagged.join(rows, knames, "left").join(winners, knames, "left")
    outcome = (
        F.when(F.col("_rows").isNull(), F.lit(NOT_FOUND))
        .when(F.col("seq") == F.col("_win"), F.lit(APPLIED))
        .otherwise(F.lit(SUPERSEDED))
    )
    matched = F.coalesce("_rows", F.lit(0)).cast("bigint")
    found = joined.select("seq", "dataset", outcome.alias("outcome"), matched.alias("rows_matched"))
    return found.unionByName(invalid)


def edit_key_text(spec: DatasetSpec) -> F.Column:
    """Master row key as shown beside annotations: serial|address|location for tests."""
    if spec.collation:
        return key_text("serial", "customer_address_line_1", "assembly_location")
    return F.col(spec.key[0])
