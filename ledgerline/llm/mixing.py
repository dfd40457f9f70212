"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are put in an order of hashes and cut into blocks of equal
size; a document belongs to the block in which it starts.  With target weight w, block j of a source is released at slot floor(j / w) and due at slot
ceil((j + 1) / w).  Taking the released block with the earliest deadline keeps
every source less than one block from its target at every slot.  Weights are
shares of a fixed period, so the schedule of one period, which is small, gives the
slot of every block by arithmetic.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Parts of a source, by ranges of hashes, for each of its blocks.
PARTS = 4


def shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole shares of ``period`` nearest to the weights, at least one each."""
    if not weights:
        return {}
    total = sum(weights.values())
    exact = {s: max(w / total * period, 1.0) for s, w in weights.items()}
    whole = {s: int(x) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (whole[s] - exact[s], s))
    for i in range(period - sum(whole.values())):
        whole[order[i % len(order)]] += 1
    while sum(whole.values()) > period:
        whole[max(whole, key=lambda s: (whole[s], s))] -= 1
    return whole


def schedule(share: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks within one period, earliest deadline first."""
    period, slots = sum(share.values()), {s: [] for s in share}
    releases: list[list[tuple[int, str]]] = [[] for _ in range(period)]
    for source, n in share.items():
        for j in range(n):
            releases[j * period // n].append((-(-(j + 1) * period // n), source))
    ready: list[tuple[int, str]] = []
    for slot, released in enumerate(releases):
        for block in released:
            heappush(ready, block)
        slots[heappop(ready)[1]].append(slot)
    return slots


def _cuts(rows: DataFrame, block: int) -> DataFrame:
    """Per source and part, the blocks that its rows start in, each with its first place there."""
    within = Window.partitionBy("key", "part").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("key", "part").agg(F.sum("size").alias("sum"))
    sums = sums.select("key", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    starts = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    number = F.expr(f"(before + within) div {block}")
    firsts = starts.join(sums, ["key", "part"]).groupBy("key", "part", number.alias("number"))
    cut = F.struct("place", "number")
    return firsts.agg(F.min("place").alias("place")).groupBy("key", "part").agg(F.collect_list(cut).alias("cuts"))


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: dict[str | None, float] | None = None,
    block: int = 1_000_000,
) -> DataFrame:
    """``docs`` as a column ``row``, with the slot and place that mix its sources.

    Returns ``row`` (all columns of ``docs``), ``block`` (the number within its
    source), ``slot``, and ``place`` (an order within the block).  Reading by ``slot,
    place`` gives the mixture.  ``size`` is a row's share of a block, by default its
    text's characters, at least 1; a block ends where the source's running size
    reaches a multiple of ``block``.  ``weights`` are
    by source; sources that it leaves out get its smallest weight.  By default a
    source weighs as the square root of its size.  Every row appears once: when a
    source ends, the others go on in proportion.  Rows without a source form a source
    of their own.

    Only hashes and sizes are shuffled, in parts of less than a block, to find the hash
    at which each block begins.  Whole rows stay where they are while the list of these
    hashes is small enough to broadcast, and are joined by source and part beyond that.
    No source has to fit in one task.  Rows of equal id and text start in the same block.
    """
    size = F.greatest(F.coalesce(F.length("text") if size is None else size, F.lit(1)), F.lit(1)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", size, *[c for c in docs.columns if c == "text"]), 1)
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), key.alias("key"), hashed.alias("place"))
    sizes = {r["key"]: r["size"] for r in rows.groupBy("key").agg(F.sum("size").alias("size")).collect()}

    given = {"" if s is None else f"={s}": float(w) for s, w in (weights or {}).items()}
    target = {k: given.get(k, min(given.values())) if given else n**0.5 for k, n in sizes.items()}
    share = shares(target, max(1000, 20 * len(target)))
    period = sum(share.values())
    plans = [(source, PARTS * -(-sizes[source] // block), slots) for source, slots in schedule(share).items()]
    plans = docs.sparkSession.createDataFrame(plans, "key string, parts long, slots array<int>")
    part = F.shiftright(F.shiftright("place", 32) * F.col("parts"), 31)
    rows = rows.join(F.broadcast(plans), "key").withColumn("part", part)  # one plan per source

    # As a stored table the cuts have a known size: Spark broadcasts them only while they are small.
    cuts = stored(_cuts(stored(rows.select("key", "part", "place", "size"), "mixing"), block), "mixing")
    begun = F.filter("cuts", lambda c: c["place"] <= F.col("place"))
    placed = rows.join(cuts, ["key", "part"]).withColumn("number", F.array_max(begun)["number"])
    count = F.size("slots")
    slot = F.floor(F.col("number") / count) * period + F.get("slots", (F.col("number") % count).cast("int"))
    return placed.select("row", F.col("number").alias("block"), slot.alias("slot"), "place")
