"""Quality measures against a plain count, and host verdicts on made-up hosts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = re.findall(r"[#*$%&|<>]", text)
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(again)


def test_measures_equal_a_plain_count(spark):
    texts = [
        "a b c a b c", "a a a a", "a a a", "x y\nx y\n\n \nx y", " \t\x0b# <b>é 日本 語 &\x1c|", "", None, "one",
        "p q r s p q r t q r s", "a b c " * 5000 + "\nend",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r["id"]: tuple(r["m"]) for r in rows.select("id", quality.measures(F.col("text")).alias("m")).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_all_documents_of_a_bad_host_go(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, "clean") for i in range(40)]
    rows += [(100 + i, good if i < 4 else "spam $$$ " * 30, "spam") for i in range(40)]
    rows += [(200 + i, good, f"small{i}") for i in range(30)] + [(300, "too short", "tiny"), (301, good, "tiny"), (302, good, None)]
    found = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, r in found.items() if not r["kept"]} == {*range(100, 140), 300}
    assert {i for i, r in found.items() if r["base_failed"]} == {*range(104, 140), 300}
    # One failure of two documents is drawn towards the rate of all hosts.
    assert 0.1 < found[301]["host_rate"] < 0.5 < found[100]["host_rate"] < 0.9 and found[302]["host_rate"] is None


def test_quality_of_odd_rows(odd_docs, no_docs):
    found = quality.judge(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r["kept"] for r in found if r["doc_id"] in (1, 2, 3, 4, 5, 7))
    assert quality.judge(no_docs).count() == 0
