"""Exact top-k search by inner product, with a ball tree per shard.

Candidates are dealt into shards of bounded size.  A task holds one shard as a
tree of balls and streams the queries through it.  For a query q, no vector in a
ball around c with radius r scores more than q.c + |q| r; balls are opened in
falling order of that bound until it is below the query's kth score so far.  The
first shard is searched before the others, in as many copies as the queries need,
and its kth scores go with the queries to all of them, so most balls there are
never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

LOWEST = -(1 << 63)


class BallTree:
    """Balls of integer vectors; leaves hold at most ``leaf`` of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256):
        self.ids, self.vectors = ids, vectors
        self.balls: list[tuple[np.ndarray, float, np.ndarray | None, tuple[int, int]]] = []
        self._add(np.arange(len(ids)), vectors.astype(float), leaf)

    def _add(self, rows: np.ndarray, points: np.ndarray, leaf: int) -> int:
        own = points[rows]
        center = own.mean(0)
        away = np.sqrt(((own - center) ** 2).sum(1))
        at = len(self.balls)
        self.balls.append((center, away.max(), rows, (0, 0)))
        if len(rows) > leaf:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            order = (own @ (other - one)).argsort(kind="stable")
            half = len(rows) // 2
            sides = self._add(rows[order[:half]], points, leaf), self._add(rows[order[half:]], points, leaf)
            self.balls[at] = (center, away.max(), None, sides)
        return at

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int) -> list[tuple[int, int]]:
        """The k best (score, id) but for ``own_id``, leaving out what scores below ``floor``."""
        point, best = query.astype(float), []
        length = np.sqrt(point @ point)

        def bound(ball: int) -> float:
            center, radius = self.balls[ball][:2]
            top = point @ center + length * radius
            return top + 1e-9 * (abs(top) + length * radius) + 1e-6  # above any rounding

        queue = [(-bound(0), 0)]
        while queue:
            top, ball = heappop(queue)
            if -top < floor:
                break
            _, _, rows, sides = self.balls[ball]
            if rows is None:
                for side in sides:
                    heappush(queue, (-bound(side), side))
                continue
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            good = (scores >= floor) & (ids != own_id)
            best = sorted(best + [(int(s), int(i)) for s, i in zip(scores[good], ids[good])], key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def _search(dealt: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) from candidates and queries dealt by (size, shard)."""

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, tree = None, [], None
        for whole in batches:
            keys = np.stack([whole[c].to_numpy(zero_copy_only=False).astype(int) for c in ("size", "shard", "asks")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(whole)], strict=True):
                part = whole.slice(at, end - at)
                if not len(part):
                    continue
                size, shard, asks = keys[:, at]
                if (size, shard) != key:
                    key, held, tree = (size, shard), [], None
                if not asks:
                    held.append(part)
                    continue
                if tree is None and held:
                    ids = np.concatenate([h["id"].to_numpy() for h in held])
                    tree, held = BallTree(ids, np.concatenate([matrix(h) for h in held])), []
                if tree is None:
                    continue
                out = [
                    (query, i, score)
                    for query, floor, vector in zip(part["id"].to_pylist(), part["floor"].to_pylist(), matrix(part))
                    for score, i in tree.search(vector, query, k, floor)
                ]
                rows = np.array(out, np.int64).reshape(-1, 3)
                yield pa.record_batch([pa.array(c) for c in rows.T], ["query_id", "vec_id", "score"])

    ordered = dealt.repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
    return ordered.mapInArrow(found, "query_id long, vec_id long, score long")


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of every query with candidates of another id.

    Both frames have ``vec_id`` (long) and ``vector`` (array of long, without nulls).
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Only
    vectors of the query's length count.  Rows with a null id or vector take no
    part; repeated candidates count each.  Scores have to fit in 64 bits.
    """
    some = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    held, asking = candidates.where(some), queries.where(some)
    shards = max(1, -(-held.count() // shard_rows))
    none = F.lit(LOWEST)

    def side(frame: DataFrame, shard, asks: bool, floor) -> DataFrame:
        return frame.select(
            F.size("vector").alias("size"), shard.alias("shard"), F.lit(asks).alias("asks"),
            F.col("vec_id").cast("long").alias("id"), floor.alias("floor"), "vector",
        )

    dealt = side(held, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), False, none)
    copies = max(1, -(-asking.count() // shard_rows))  # of the first shard, each for its part of the queries
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    common = dealt.where("shard = 0").withColumn("shard", copy)
    first = _search(common.union(side(asking, F.pmod(F.xxhash64("vec_id"), F.lit(copies)).cast("int"), True, none)), k)
    best = first
    if shards > 1:
        first = stored(first, "topk")
        kth = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
        asking = asking.join(kth, "vec_id", "left")
        floor = F.when(F.col("n") >= k, F.col("least")).otherwise(none)
        others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))
        rest = dealt.where("shard > 0").union(side(asking.withColumn("to", others), F.col("to"), True, floor))
        best = first.union(_search(rest, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
