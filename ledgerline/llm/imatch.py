"""I-Match fingerprints: hashes of a text's terms of middling frequency.

Terms that very many or very few documents hold are left out.  From the others, the
lexicon, ``len(PART_SIZES)`` parts without common terms are drawn at random.  Where
a text's terms are hardly in the lexicon, as in a large group of near copies, which
makes its own terms common, or in a very short text, the parts are taken of all its terms.  A
fingerprint has one hash of the sorted distinct terms for each part that the text
has terms of.  Parts differ in size, so that short and long texts both have some
parts with few terms.  Two texts are as alike as the share of equal hashes among
the parts that either text has terms of.

Terms are 64-bit hashes.  Document frequencies are counted for ``1 << 18`` hash
buckets, so the lexicon is a bitmap of 32 KB whatever the corpus holds.  All steps
use built-in functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .secrets import let

BUCKET_BITS = 18
#: How many in 4096 terms of the lexicon each part holds.
PART_SIZES = [64] * 22 + [8] * 21 + [1] * 21
#: Of a text's terms in the parts, one in so many has to be in the lexicon for it to be used.
LEAST_LISTED = 8
PART_OF = np.repeat(np.arange(len(PART_SIZES)), PART_SIZES)


def terms(text: Column) -> Column:
    """Words of letters and digits, in small letters, as hashes; repeats included."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def bucket(term: Column) -> Column:
    return term.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def lexicon(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.05) -> np.ndarray:
    """A bitmap, 64 buckets a number, of terms within a band of inverse document frequency.

    The band's ends are shares of all documents.  In a small corpus a term has to
    occur in two documents at least.
    """
    seen = docs.select(F.explode(F.array_distinct(F.transform(terms(F.col("text")), bucket))).alias("bucket"))
    count = docs.count()
    band = seen.groupBy("bucket").count().where(F.col("count").between(max(2, rarest * count), commonest * count))
    word = F.shiftrightunsigned("bucket", 6)
    bit = F.expr("shiftleft(1L, cast(bucket & 63 as int))")
    words = np.zeros(1 << BUCKET_BITS - 6, np.int64)
    for row in band.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return words


def fingerprint(text: Column, words: np.ndarray) -> Column:
    """The hashes of the parts, as two digits for the part and eight for its terms, joined by commas.

    Texts with fewer than one in ``LEAST_LISTED`` terms in the lexicon use all their
    terms.  A share decides, so one odd word does not part a near copy from its group.
    A text without any term in the parts has the hash of its whole text under part
    ``--``, so it matches equal texts only.  A null text counts as empty.
    """
    bits, part_of = F.lit(words), F.lit(PART_OF)

    def draw(term: Column) -> Column:
        return F.shiftrightunsigned(term, 40).bitwiseAND(F.lit(4095))

    def part(term: Column) -> Column:
        return F.get(part_of, draw(term).cast("int"))

    def listed(term: Column) -> Column:
        at = bucket(term)
        word = F.get(bits, F.shiftrightunsigned(at, 6).cast("int"))
        return F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1

    def used(drawn: Column) -> Column:
        return let(
            F.filter(drawn, listed),
            lambda known: F.when(F.size(known) * LEAST_LISTED >= F.size(drawn), known).otherwise(drawn),
        )

    def with_part(term: Column) -> Column:  # so that sorting brings the terms of a part together
        return F.shiftleft(part(term), 56).bitwiseOR(term.bitwiseAND(F.lit((1 << 56) - 1)))

    def digits(value: Column) -> Column:
        return F.right(F.lpad(F.lower(F.hex(value)), 16, "0"), F.lit(8))

    def number(term: Column) -> Column:
        return F.shiftright(term, 56)

    def hashes(known: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(known) - 1)
        starts = F.filter(places, lambda i: (i == 0) | (number(F.get(known, i)) != number(F.get(known, i - 1))))

        def one(start: Column, i: Column, every: Column) -> Column:
            end = F.coalesce(F.get(every, i + 1), F.size(known))
            own = F.slice(known, start + 1, end - start)
            return F.concat(F.lpad(number(F.get(known, start)).cast("string"), 2, "0"), digits(F.xxhash64(own)))

        joined = let(starts, lambda every: F.array_join(F.transform(every, lambda s, i: one(s, i, every)), ","))
        whole = F.concat(F.lit("--"), digits(F.xxhash64(F.coalesce(text, F.lit("")))))
        return F.when(F.size(known) > 0, joined).otherwise(whole)

    drawn = F.array_distinct(F.filter(terms(text), lambda t: draw(t) < sum(PART_SIZES)))
    return let(F.array_sort(F.transform(let(drawn, used), with_part)), hashes)


def likeness(a: Column, b: Column) -> Column:
    """The share (0 to 1) of equal hashes among the parts that either fingerprint has terms of."""

    def parts(hashes: Column) -> Column:
        return F.transform(hashes, lambda h: F.left(h, F.lit(2)))

    one, other = F.split(a, ","), F.split(b, ",")
    equal = F.size(F.array_intersect(one, other)) / F.size(F.array_union(parts(one), parts(other)))
    return F.when(a == b, F.lit(1.0)).otherwise(equal)


def fingerprint_documents(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    return docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint"))
