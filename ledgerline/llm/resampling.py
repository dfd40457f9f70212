"""Drawing documents that resemble a target, by importance weights of hashed n-grams.

A document's features are its runs of one to ``longest`` words, each hashed to one of
``buckets``.  A bucket's gain is the logarithm of how much commoner its features are in
the target than in the corpus.  A document's weight is the sum of its features' gains,
and adding Gumbel noise before taking the highest scores draws without replacement with
odds that follow the weights.

Corpora repeat many lines: licences, menus, quotations.  So texts are cut at their line
breaks, equal lines are brought together, and the features of each distinct line are
counted once and multiplied by its occurrences.  Runs of words that cross a line break
are counted apart.  All tables but the one of distinct lines are narrow, and a line that
most documents hold is one row per task before it is shuffled.

A null or empty text has no features and weight 0; it is never drawn.  Repeated rows
are scored each.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from .secrets import let
from .storage import stored

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII; only A to Z are made small."""
    return F.filter(F.split(F.translate(text, CAPITALS, SMALL), NO_WORD), lambda w: w != "")


def runs(every: Column, size: int) -> Column:
    """All runs of ``size`` words, joined by spaces."""
    if size == 1:
        return every
    starts = F.slice(every, F.lit(1), F.greatest(F.size(every) - size + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: F.array_join(F.slice(every, i + 1, F.lit(size)), " "))


def crossing(text: Column, longest: int) -> Column:
    """All runs of 2 to ``longest`` words that begin in one line and end in another."""
    lines = F.transform(F.split(text, "\n"), words)
    placed = F.flatten(F.transform(lines, lambda line, i: F.transform(line, lambda w: F.struct(w.alias("word"), i.alias("line")))))

    def across(every: Column) -> Column:
        def of_size(size: int) -> Column:
            found = F.transform(every, lambda _, i: F.slice(every, i + 1, F.lit(size)))
            found = F.filter(found, lambda run: (F.size(run) == size) & (F.get(run, F.lit(0))["line"] < F.get(run, F.lit(size - 1))["line"]))
            return F.transform(found, lambda run: F.array_join(run["word"], " "))

        return F.flatten(F.array(*[of_size(size) for size in range(2, longest + 1)]))

    return let(placed, across)


def bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def bucket_counts(docs: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    parts = lines.select(words(F.col("line")).alias("words"), "n")
    sizes = [parts.select(F.explode(runs(F.col("words"), size)).alias("feature"), "n") for size in range(1, longest + 1)]
    if longest > 1:
        sizes.append(texts.select(F.explode(crossing(F.col("text"), longest)).alias("feature"), F.lit(1).alias("n")))
    counts = np.zeros(buckets, np.int64)
    for found in sizes:
        for row in found.groupBy(bucket(F.col("feature"), buckets).alias("bucket")).agg(F.sum("n").alias("n")).collect():
            counts[row["bucket"]] += row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket: a thousand times the logarithm of the smoothed ratio of shares, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())]


def scored(docs: DataFrame, gain: list[int], longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score``; the noise depends on seed and id alone."""
    table = F.lit(np.array(gain, np.int64))
    text = F.coalesce("text", F.lit(""))

    def weighed(every: Column) -> Column:
        features = every if longest == 1 else F.flatten(F.array(*[runs(every, size) for size in range(1, longest + 1)]))

        def total(found: Column) -> Column:
            weight = F.aggregate(found, F.lit(0).cast("long"), lambda a, f: a + F.get(table, bucket(f, len(gain))))
            return F.struct(F.size(every).alias("n_words"), F.size(found).cast("long").alias("n_features"), weight.alias("weight"))

        return let(features, total)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.left(draw, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    found = docs.select("doc_id", let(words(text), weighed).alias("w"), noise.alias("noise"))
    return found.select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20, buckets: int = 10000, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """Every document with its score, and the ``rank`` of those drawn.

    Of the documents with at least ``fewest_words`` words, ``percent`` in a hundred are
    drawn, highest score first, equal scores by the smaller id.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    found = stored(scored(docs, gain, longest, seed), "resampling")  # read twice, and much narrower than the texts
    able = F.col("n_words") >= fewest_words
    order = [F.when(able, 0).otherwise(1).asc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    placed = with_position(found, order, "rank")
    drawn = percent * placed.where(able).count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
