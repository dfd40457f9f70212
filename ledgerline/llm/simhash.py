"""Near duplicates by SimHash, found through signatures with one bit left out.

Two 64-bit fingerprints that differ in at most ``distance`` bits are cut into
``distance // 2 + 1`` segments, so at least one segment differs by at most one bit.
Each fingerprint is indexed under every segment with each of its bits left out in
turn; an equality join on these keys brings all such pairs together, and the full
distance is then checked.  Equal fingerprints are merged before, and a key shared
by many fingerprints yields the links that connect them rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .storage import stored

SEED = 42
PIECE = 1 << 15


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: a bit is set if it is in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    count = max(len(words) - shingle + 1, 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, count, PIECE):
        part = words[at : min(at + PIECE, count) + shingle - 1]
        joined = [b" ".join(part)] if len(part) < shingle else map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; texts without words have 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


def segments(distance: int) -> list[int]:
    """For each bit, the mask of the segment that holds it."""
    count = distance // 2 + 1
    ends = [64 * i // count for i in range(count + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(ends, ends[1:], strict=False) for _ in range(lo, hi)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near(one: np.uint64, others: np.ndarray, bit: int, distance: int) -> np.ndarray:
    """Which of ``others`` link to ``one`` under the key that leaves out ``bit``.

    A pair can share several keys.  It counts under the first: the first segment
    that differs by at most one bit, and there the differing bit, or the segment's
    first bit if it does not differ.
    """
    masks = segments(distance)
    own, differ = masks[bit], one ^ others
    inside = differ & np.uint64(own)
    first = own & -own == 1 << bit
    ok = (np.bitwise_count(differ) <= distance) & ((inside == np.uint64(1 << bit)) | (first & (inside == 0)))
    for earlier in dict.fromkeys(m for m in masks[:bit] if m != own):
        ok &= np.bitwise_count(differ & np.uint64(earlier)) > 1
    return ok


def spanning_links(group: np.ndarray, bit: int, distance: int) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects within a group, one fewer than its members at most."""
    links, left = [], group
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            hit = near(one, left, bit, distance)
            if hit.any():
                links += [(one, x) for x in left[hit]]
                reached += list(left[hit])
                left = left[~hit]
    return links


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits."""
    masks = segments(distance)
    keys = F.array(
        *[
            F.struct(
                F.lit(bit).cast("int").alias("bit"),
                F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"),
            )
            for bit, mask in enumerate(masks)
        ]
    )
    keyed = distinct.select(F.explode(keys).alias("key"), "fingerprint").select("key.*", "fingerprint")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])])
            sizes = np.diff(np.r_[starts, len(bit)])
            found = [
                link
                for at, n in zip(starts[sizes > 1], sizes[sizes > 1], strict=True)
                for link in spanning_links(prints[at : at + n], int(bit[at]), distance)
            ]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        held: list[list[np.ndarray]] = []  # rows of a key that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            cols = [batch["bit"].to_numpy(), batch["rest"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)]
            last = np.flatnonzero((cols[0] != cols[0][-1]) | (cols[1] != cols[1][-1]))
            if not len(last) and (not held or (held[-1][0][-1], held[-1][1][-1]) == (cols[0][0], cols[1][0])):
                held.append(cols)
                continue
            cut = last[-1] + 1 if len(last) else 0
            yield links(*(np.concatenate([h[i] for h in held] + [cols[i][:cut]]) for i in range(3)))
            held = [[c[cut:] for c in cols]]
        if held:
            yield links(*(np.concatenate([h[i] for h in held]) for i in range(3)))

    dealt = keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    return dealt.mapInArrow(joined, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``distance`` differing bits.  Texts that are null or without words share
    fingerprint 0.  Repeated rows keep their own result rows; a null ``doc_id`` takes
    part but is never a component's id unless all its members are null.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    least = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    groups = connected_components(near_links(least.select("fingerprint"), distance))
    node = F.coalesce("component", "fingerprint")
    joined = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = stored(joined.select("fingerprint", "least", node.alias("component")), "simhash")
    ids = stored(joined.groupBy("component").agg(F.min("least").alias("component_id")), "simhash")
    ids = stored(joined.join(ids, "component").select("fingerprint", "component_id"), "simhash")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
