"""Importance resampling against a plain version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerline.llm import resampling

SMALL = str.maketrans(resampling.CAPITALS, resampling.SMALL)


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, buckets, longest, percent, fewest):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    corpus, wanted = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for i, text in docs:
        words, own = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(f)] + 1) * s_all / ((corpus[bucket(f)] + 1) * t_all))) for f in own)
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= fewest), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    line = "Free to copy, change and share.\n"
    docs = [(i, line * (i % 4) + f"Text {i % 7} on É{i}\nred\n\nGREEN {'blue ' * (i % 5)}") for i in range(60)] + [(60, None), (61, ""), (62, "\n-\n")]
    target = ["red green blue free", "share red\ngreen", None]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(*frames, percent=30, fewest_words=8, buckets=97, longest=longest)
    assert sorted(map(tuple, got.collect())) == plain(docs, target, 97, longest, 30, 8)


def test_resampling_of_odd_rows(odd_docs, no_docs):
    got = resampling.resample(odd_docs, no_docs, percent=100).collect()
    assert len(got) == odd_docs.count() and [r["rank"] for r in got if r["rank"]] == [1]
    assert {r["doc_id"] for r in got if r["n_features"] == 0} == {3, 4}
    assert resampling.resample(no_docs, odd_docs).count() == 0
