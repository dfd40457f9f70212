"""Assemblies whose address or location was corrected, which a sync takes for others.

A file that spells an assembly's address anew deletes its row and inserts another.  The
two are found by their serial and by how alike their addresses and locations are.  Only
clear cases are paired: each row must be the other's single best match.

Pairs depend on keys alone, never on notes, so the pairs of all files are found at once.
A row may move several times; its note comes from the first row of the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import collated
from ledgerline.operators.lifetimes import Lifetimes, final_rows, rows_at

#: Pairs less alike than this are different assemblies with equal serials.
LEAST_LIKENESS = 0.4
PLACE = ("customer_address_line_1", "assembly_location")


def likeness(a: Column, b: Column) -> Column:
    """1 for texts equal but for letter case, 0 for texts with nothing in common, by edit distance."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(F.lower(a), F.lower(b)) / longer)


def moved_rows(h: Lifetimes, least: float = LEAST_LIKENESS) -> DataFrame:
    """Pairs of a row deleted and a row inserted by the same file ``ord``: ``old`` and ``new``, with ``score``.

    Rows are candidates where a file deleted one and inserted the other under a serial
    with a digit, equal but for case and accents.  Serials without one, such as ``N/A``, name no assembly.
    """

    def rows(moments: DataFrame) -> DataFrame:
        life = F.struct(*h.keys, "start", F.coalesce("_copy", F.lit(-1)).alias("copy"))
        found = rows_at(h, moments).where(F.col("serial").rlike("[0-9]"))
        return found.select("step", collated("serial", h.spec.collation).alias("same"), F.struct(life.alias("life"), "serial", *PLACE).alias("row"))

    gone = rows(h.held.where(F.col("ends") & (F.col("ord") < h.last)).withColumn("step", F.col("ord") + 1))
    came = rows(h.held.where((F.col("start") == F.col("ord")) & (F.col("ord") > 0)).withColumn("step", F.col("ord")))
    pairs = gone.withColumnRenamed("row", "old").join(came.withColumnRenamed("row", "new"), ["step", "same"])
    alike = [likeness(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in PLACE]
    # Rounded, so that equal scores reached by different sums stay equal.
    pairs = pairs.withColumn("score", F.round((alike[0] + alike[1]) / 2, 12))
    single = F.lit(True)
    for side in ("old", "new"):
        # Rows of equal score share their running count, so a tie at the top counts two.
        place = F.count("*").over(Window.partitionBy("step", f"{side}.life").orderBy(F.col("score").desc()))
        pairs, single = pairs.withColumn(f"{side}_place", place), single & (F.col(f"{side}_place") == 1)
    return pairs.where(single & (F.col("score") >= least)).select(F.col("step").alias("ord"), "old", "new", "score")


def with_carried_notes(h: Lifetimes, moves: DataFrame, folder: str) -> DataFrame:
    """``moves`` with the ``note`` and ``action_date`` that each old row hands on.

    Every step doubles how far a chain of moves is followed, so the number of steps
    grows with the logarithm of the number of files.
    """
    spark, step = moves.sparkSession, 0
    moves.write.parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    links = moves.select(F.col("new.life").alias("life"), F.col("old.life").alias("origin"))
    while True:
        further = links.select(F.col("life").alias("origin"), F.col("origin").alias("further"))
        links = links.join(further, "origin", "left")
        links = links.select("life", F.coalesce("further", "origin").alias("origin"), F.col("further").isNotNull().alias("went_on"))
        step += 1
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        if links.where("went_on").isEmpty():
            break
        links = links.drop("went_on")
    # Rows that came with a file start without annotations, so only the starting master has any to hand on.
    first = h.master.select(F.col("_copy").alias("copy"), "note", "action_date")
    notes = links.withColumn("copy", F.col("origin.copy")).join(first, "copy", "left")
    note = F.when(F.col("copy") < 0, "").otherwise(F.col("note"))
    notes = notes.select("life", note.alias("note"), "action_date")
    return moves.withColumn("life", F.col("new.life")).join(notes, "life").drop("life")


def master_with_notes(h: Lifetimes, moves: DataFrame) -> DataFrame:
    """The master after the last file, moved rows keeping their annotations."""
    rows = final_rows(h).withColumn("life", F.struct(*h.keys, "start", F.coalesce("_copy", F.lit(-1)).alias("copy")))
    kept = moves.select(F.col("new.life").alias("life"), F.struct("note", "action_date").alias("kept"))
    rows = rows.join(kept, "life", "left")
    moved = F.col("kept").isNotNull()
    return rows.withColumns({c: F.when(moved, F.col(f"kept.{c}")).otherwise(F.col(c)) for c in h.spec.staff}).select(h.spec.names)
