"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their weighted terms: words and the first letters
of longer words.  All terms of the examples count.  A term weighs by its TF-IDF and by
how much more often toxic or clean texts hold it, so that likeness in tone outweighs
likeness in subject.  The examples lie in a block-max inverted index, which finds the
nearest exactly without reading those that cannot be among them.  The nearest vote by their cosine, weighted so
that the balanced sample of examples stands for the natural share of toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

WORDS = re.compile(r"[^\W\d_]+")
STEM = 5
#: What a term weighs that tells nothing, beside the logarithm of its odds.
LEAST = 0.1
#: Examples in a block of the index.
BLOCK = 16
#: More than the rounding errors of a cosine in single precision.
ROUNDING = 1e-5


def terms(text: str | None) -> Counter:
    """Words in small letters, and the beginnings of longer ones, with their counts."""
    words = Counter(WORDS.findall((text or "").lower()))
    stems = Counter()
    for word, n in words.items():
        if len(word) > STEM:
            stems[f"{word[:STEM]}-"] += n
    return words + stems


class ExampleIndex:
    """Labelled examples as unit vectors over weighted terms, in a block-max inverted index.

    Examples with the same heaviest term lie together, in blocks of ``BLOCK``.  The long
    lists of common terms are kept by block, each with its largest weight, and are only
    read for blocks that may hold one of the nearest examples.
    """

    def __init__(self, weights: dict[str, float], examples: Iterable[tuple[object, int, dict[str, int]]], prior: float):
        self.terms = {t: i for i, t in enumerate(sorted(weights))}
        self.weights = np.array([weights[t] for t in self.terms])
        ids, toxic, vectors = [], [], []
        for own_id, label, counts in examples:  # one at a time, as their terms take much memory
            ids.append(own_id)
            toxic.append(label)
            vectors.append(self.vector(counts))
        heaviest = [(int(r[w.argmax()]), w.max()) if len(r) else (-1, 0.0) for r, w in vectors]
        self.given = np.array(sorted(range(len(ids)), key=heaviest.__getitem__), int)  # the place each was given at
        self.ids, vectors = [ids[i] for i in self.given], [vectors[i] for i in self.given]
        self.toxic = np.array(toxic, bool)[self.given]
        rows = np.concatenate([np.zeros(0, int), *[r for r, _ in vectors]])
        order = rows.argsort(kind="stable")
        self.starts = np.searchsorted(rows[order], np.arange(len(self.terms) + 1))
        self.holders = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(r) for r, _ in vectors])[order]
        self.postings = np.concatenate([np.zeros(0), *[w for _, w in vectors]])[order].astype(np.float32)
        common = np.flatnonzero(np.diff(self.starts) > len(self.ids) / 16)
        self.blocks = -(-len(self.ids) // BLOCK)
        self.long = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        self.long_row = np.full(len(self.terms), -1)
        self.long_row[common] = np.arange(len(common))
        for row, term in enumerate(common):
            own = slice(self.starts[term], self.starts[term + 1])
            self.long[row, self.holders[own]] = self.postings[own]
        self.long = self.long.reshape(-1, BLOCK)  # a row for each block of each list
        self.largest = self.long.max(axis=1).reshape(len(common), self.blocks)
        share = self.toxic.mean() if self.ids else 0.0
        self.votes = np.where(self.toxic, prior / share if share else 0, (1 - prior) / (1 - share) if share < 1 else 0)
        self.prior = prior

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of length 1; both empty for a text without known terms."""
        known = sorted((self.terms[t], n) for t, n in counts.items() if t in self.terms)
        rows = np.array([t for t, _ in known], int)
        weights = (1 + np.log([n for _, n in known])) * self.weights[rows] if known else np.zeros(0)
        return rows, weights / np.sqrt((weights**2).sum()) if known else weights

    def nearest(self, counts: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the k nearest examples with a cosine above 0, exactly; of equally near ones those given first.

        What rare terms add is known for all examples at once.  With the largest weights of
        the common terms it bounds each block's cosines.  The most promising blocks are read
        first; their kth cosine then rules out all blocks bounded below it.
        """
        rows, weights = self.vector(counts)
        row = self.long_row[rows]
        lists, shares = row[row >= 0], weights[row >= 0].astype(np.float32)
        rows, weights = rows[row < 0], weights[row < 0]
        lengths = self.starts[rows + 1] - self.starts[rows]
        at = np.repeat(self.starts[rows + 1] - lengths.cumsum(), lengths) + np.arange(lengths.sum())
        rare = np.bincount(self.holders[at], self.postings[at] * np.repeat(weights, lengths), minlength=self.blocks * BLOCK)
        rare = rare.reshape(self.blocks, BLOCK)

        def cosines(blocks: np.ndarray) -> np.ndarray:
            held = self.long.take((lists[:, None] * self.blocks + blocks).ravel(), axis=0)
            return rare[blocks].ravel() + shares @ held.reshape(len(lists), len(blocks) * BLOCK)

        def least(values: np.ndarray) -> float:
            return np.partition(values, -k)[-k] if len(values) > k else 0.0

        bounds = rare.max(axis=1) + shares @ self.largest[lists] + ROUNDING
        first = np.argsort(-bounds, kind="stable")[: 2 * -(-k // BLOCK)]
        blocks = np.flatnonzero(bounds >= least(cosines(first)))
        found = cosines(blocks)
        near = np.flatnonzero((found >= least(found)) & (found > 0))
        numbers = blocks[near // BLOCK] * BLOCK + near % BLOCK
        best = np.lexsort((self.given[numbers], -found[near]))[:k]
        return found[near[best]], numbers[best]

    def score(self, counts: dict[str, int], k: int) -> tuple[float, list]:
        """The weighted vote for toxic, and the ids of the three nearest examples.

        One full vote at the natural rate is always added, so a few faint likenesses
        do not move the score far.
        """
        cosines, at = self.nearest(counts, k)
        votes = cosines * self.votes[at]
        bare = float(self.votes[at].min(initial=1.0))
        total = votes.sum() + bare
        return float((votes[self.toxic[at]].sum() + bare * self.prior) / total), [self.ids[i] for i in at[:3]]


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, examples: int = 4000) -> ExampleIndex:
    """An index of about ``examples`` documents with a row in ``labels`` (``doc_id``, ``toxic``), half of them toxic.

    About ``sample`` of them, drawn alike by a hash of ``doc_id``, tell how often toxic
    and clean texts hold each term.  Rows without a label are left out.  Equal texts
    count once, with the label that most of them have, toxic if as many have either.
    """
    known = labels.select("doc_id", F.col("toxic").cast("long")).where("toxic is not null and doc_id is not null")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    prior = counts.get(1, 0) / max(total, 1)
    place = F.pmod(F.xxhash64("doc_id", F.lit("examples")), F.lit(1 << 30)) / float(1 << 30)
    half = F.when(F.col("toxic") == 1, sample / 2 / max(counts.get(1, 0), 1)).otherwise(sample / 2 / max(total - counts.get(1, 0), 1))
    drawn = F.broadcast(known.withColumn("place", place / half).where("place < 1"))  # about ``sample`` ids
    toxic = (F.avg((F.col("toxic") == 1).cast("int")) >= 0.5).cast("long").alias("toxic")
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").groupBy("text")
    drawn = stored(texts.agg(F.min("doc_id").alias("doc_id"), toxic, F.min("place").alias("place")), "toxicity")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([list(terms(t.as_py()).items()) for t in batch["text"]], pa.map_(pa.string(), pa.int64()))
            yield pa.record_batch([batch["doc_id"], batch["toxic"], batch["place"], own], ["doc_id", "toxic", "place", "terms"])

    schema = T.StructType([docs.schema["doc_id"]]).add("toxic", "long").add("place", "double")
    schema = schema.add("terms", T.MapType(T.StringType(), T.LongType()))
    found = stored(drawn.select("doc_id", "toxic", "place", "text").mapInArrow(held, schema), "toxicity")
    chosen = F.col("place") < examples / sample
    n = {bool(r["toxic"]): r["count"] for r in found.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    y, c = n.get(True, 0), n.get(False, 0)
    each = found.select((F.col("toxic") == 1).cast("long").alias("y"), chosen.alias("chosen"), F.explode(F.map_keys("terms")).alias("term"))
    by_term = each.groupBy("term").agg(F.sum("y").alias("a"), F.count("*").alias("df"), F.max("chosen").alias("used")).where("used")
    weights = {}
    for batch in by_term.select("term", "a", "df").toArrow().to_batches(max_chunksize=10_000):
        for term, a, df in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            toxic, clean = (a + 1) / (y + 2), (df - a + 1) / (c + 2)
            often = prior * a / max(y, 1) + (1 - prior) * (df - a) / max(c, 1)  # its natural share of texts
            weights[term] = (1 - log(often)) * (LEAST + abs(log(toxic / clean)))
    rows = found.where(chosen).select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"), "terms").toArrow()
    order = sorted(range(len(rows)), key=lambda i, ids=rows["doc_id"].to_pylist(): str(ids[i]))
    held_rows = (tuple(rows[c][i].as_py() for c in rows.column_names) for i in order)
    return ExampleIndex(weights, ((i, y, dict(counts)) for i, y, counts in held_rows), prior)


def score(docs: DataFrame, index: ExampleIndex, k: int = 25) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence``, the nearest examples' ids, of every row.

    The whole text is read.  A text without any term of the examples, null and empty
    ones too, gets the natural rate of toxic texts.
    """
    schema = T.StructType([docs.schema["doc_id"]]).add("score", "double")
    schema = schema.add("evidence", T.ArrayType(docs.schema["doc_id"].dataType))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(terms(t.as_py()), k) for t in batch["text"]]
            values = pa.array([s for s, _ in found], pa.float64())
            evidence = pa.array([e for _, e in found], pa.list_(batch["doc_id"].type))
            yield pa.record_batch([batch["doc_id"], values, evidence], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(scored, schema)
