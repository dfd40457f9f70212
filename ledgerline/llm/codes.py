"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assigning all parts to their nearest entries and
moving every entry to the mean of its parts, all in whole numbers.  Most parts keep
their entry from round to round, and a bound proves it without looking at the others.
When a part is compared with all entries, it notes how far the second nearest was and in
which round.  Since the codebooks of all rounds are kept, a later round knows how far
each entry has really come since then; that is less than the sum of its moves, which may
cancel.  Only where the part's own entry is not nearer than the noted distance less the
furthest such way, all entries are compared again.

Vectors are spread over tasks with their notes.  A task returns the sums and counts of
its parts for each entry, so the driver only sees codebooks, whatever the corpus holds.

Vectors that are null or empty, hold null or non-finite components, or differ in length
from the first one are left out.  Repeated rows are all kept.  Scaled components may
reach 200 million in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Below this size, products of components and their sums are exact as doubles.
EXACT = 1 << 22


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, without rounding."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if largest * max(points.shape[1], 1) < EXACT:
        points, entries = points.astype(float), entries.astype(float)
    found = (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)
    return found.astype(np.int64)


def furthest_but_own(moved: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """For each own ``entry``, the largest way that any other entry has moved."""
    top = moved.argmax()
    rest = np.delete(moved, top).max(initial=0)
    return np.where(entry == top, rest, moved[top])


def reassign(
    points: np.ndarray, entry: np.ndarray, second: np.ndarray, noted: np.ndarray, history: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest entry of the newest codebook to every point; of equally near ones the first.

    ``second`` is the distance of the second nearest entry in round ``noted``.  Returns
    the new entry, second and noted, the squared distance to the entry, and how many
    points were compared with all entries.
    """
    now = history[-1]
    own = ((points - now[entry]) ** 2).sum(1)
    least = np.zeros(len(points))
    for past in np.unique(noted):
        moved = np.sqrt(((now - history[past]) ** 2).sum(1).astype(float))
        rows = noted == past
        least[rows] = second[rows] - furthest_but_own(moved, entry[rows])
    open_ = np.flatnonzero(np.sqrt(own.astype(float)) * (1 + 1e-9) + 1e-6 >= least)
    entry, second, noted = entry.copy(), second.copy(), noted.copy()
    if len(open_):
        found = distances(points[open_], now)
        best, rows = found.argmin(1), np.arange(len(open_))
        entry[open_], own[open_] = best, found[rows, best]
        found[rows, best] = np.iinfo(np.int64).max
        second[open_], noted[open_] = np.sqrt(found.min(1).astype(float)), len(history) - 1
    return entry, second, noted, own, len(open_)


def lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``entry, second, noted`` and ``error`` brought up to the newest codebook."""
    parts, _, width = history[0].shape
    names = rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["x"], parts * width).reshape(-1, parts, width)
            old = [matrix(batch[c], parts) for c in ("entry", "second", "noted")]
            new = [
                reassign(points[:, p], *[c[:, p] for c in old], [books[p] for books in history]) for p in range(parts)
            ]
            entry, second, noted, own = (np.stack([part[i] for part in new], 1) for i in range(4))
            columns = {"entry": lists(entry), "second": lists(second), "noted": lists(noted), "error": pa.array(own.sum(1))}
            yield pa.record_batch([columns[c] if c in columns else batch[c] for c in names], names)

    return rows.mapInArrow(assign, rows.schema)


def means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            points = matrix(batch["x"], parts * width).reshape(-1, parts, width)
            entry = matrix(batch["entry"], parts) + np.arange(parts) * entries
            for p in range(parts):
                order = np.argsort(entry[:, p], kind="stable")
                own, first = np.unique(entry[order, p], return_index=True)
                total[own, :width] += np.add.reduceat(points[order, p], first)
                total[own, width] += np.diff(np.append(first, len(order)))
        used = np.flatnonzero(total[:, width])
        yield pa.record_batch([pa.array(used), lists(total[used])], ["entry", "sums"])

    found = rows.select("x", "entry").mapInArrow(add, "entry long, sums array<long>")
    found = found.select("entry", F.posexplode("sums").alias("at", "value")).groupBy("entry", "at").agg(F.sum("value").alias("value"))
    total = np.zeros((parts * entries, width + 1), np.int64)
    for row in found.collect():  # one number per codebook component
        total[row["entry"], row["at"]] = row["value"]
    count = total[:, width:]
    new = np.where(count > 0, total[:, :width] // np.maximum(count, 1), books.reshape(-1, width))
    return new.reshape(books.shape)


def compress(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """The columns of ``vectors`` but ``vector``, with ``entry`` and ``error``; and the codebooks.

    ``vectors`` has ``vec_id`` and ``vector``, whose components are multiplied by
    ``scale`` and rounded down.  ``entry`` holds the entry of each part, ``error`` the
    squared distance between the vector and its entries.  Each codebook starts as that
    part of the vectors of the smallest ids; nulls come last, and of equal ids the
    smaller vector comes first.
    """
    whole = F.transform("vector", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = vectors.where((F.size("vector") > 0) & finite)
    kept = kept.select(*[F.col(c).alias(f"own_{c}") for c in vectors.columns if c != "vector"], whole.alias("x"))
    start = [r["x"] for r in kept.orderBy(F.col("own_vec_id").asc_nulls_last(), "x").limit(entries).collect()]
    length = len(start[0]) if start else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([x for x in start if len(x) == length], np.int64).reshape(-1, parts, length // parts)
    history = [start.transpose(1, 0, 2)]
    rows = kept.where(F.size("x") == length).withColumns({
        "entry": F.array_repeat(F.lit(0).cast("long"), parts),
        "second": F.array_repeat(F.lit(0.0), parts),
        "noted": F.array_repeat(F.lit(0).cast("long"), parts),
        "error": F.lit(0).cast("long"),
    })
    for _ in range(rounds):
        rows = stored(assigned(rows, history), "codes")
        history.append(means(rows, history[-1]))
    rows = stored(assigned(rows, history).drop("x", "second", "noted"), "codes")
    return rows.select(*[F.col(f"own_{c}").alias(c) for c in vectors.columns if c != "vector"], "entry", "error"), history[-1]
