"""Quality rules for documents and for the hosts they come from.

Every document is measured on its own: words, symbols, repeated lines and words in
repeated passages.  A few measures out of bounds reject it outright.  Others only count
against its host.  A host's rate of failing documents is drawn towards the rate of all
hosts by a beta prior fitted to them, so that a host with three documents is not judged
as one with a million.  All documents of a host that fails too often are rejected.

Texts are measured inside their rows by built-in functions, and only narrow rows are
grouped by host, so a host may hold any share of the documents.

A null or empty text has no words and fails.  Documents without a host are judged on
their own.  Repeated rows are measured and counted each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .secrets import let
from .storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_repeated(words: Column, window: int = 3) -> Column:
    """How many words stand in a run of ``window`` words that the text holds more than once."""

    def run(word: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(word, *[F.get(words, at + i) for i in range(1, window)]).alias("hash"), at.alias("at"))

    def repeated(runs: Column) -> Column:
        def again(r: Column, i: Column) -> Column:
            return (r["hash"] == F.get(runs, i - 1)["hash"]) | (r["hash"] == F.get(runs, i + 1)["hash"])

        return F.transform(F.filter(runs, again), lambda r: r["at"])

    def covered(starts: Column) -> Column:
        every = starts
        for i in range(1, window):
            every = F.array_union(every, F.transform(starts, lambda s: s + i))
        return F.size(every)

    return let(let(F.sort_array(F.transform(words, run)), repeated), covered)


def measures(text: Column) -> Column:
    """The measures of a text, as a struct of long numbers."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(lines, lambda every: F.size(every) - F.size(F.array_distinct(every))),
            "n_repeat_words": words_repeated(words),
        }
        return F.struct(*[found[name].cast("long").alias(name) for name in MEASURES])

    return let(F.filter(F.split(text, SPACE), lambda w: w != ""), of_words)


def rejected() -> Column:
    """Whether a document's own measures reject it: hardly any words, or most of them in repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def suspect() -> Column:
    """Whether a document counts against its host: rejected, full of symbols, or of odd word lengths."""
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    lengths = ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))
    return rejected() | symbols | lengths


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution whose mean and variance fit the hosts' rates of ``failed`` in ``docs``.

    Hosts weigh as much as they have documents.  What the rates vary by chance is taken
    off their variance first.  Where nothing is left, hosts do not differ, and the prior
    weighs as much as all documents together.
    """
    squares = F.col("failed") * F.col("failed") / F.col("docs")
    found = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("failed", "docs")], F.coalesce(F.sum(squares), F.lit(0.0)), F.count("*"))
    failed, docs, squares, count = found.first()
    mean = (failed + 0.5) / (docs + 1)
    chance = mean * (1 - mean)
    between = (squares - docs * mean**2 - (count - 1) * chance) / max(docs, 1)
    weight = min(max(chance / between - 1, 1), docs + 1) if between > 0 else docs + 1
    return mean * weight, (1 - mean) * weight


def judge(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``host_rate`` and ``kept`` of every document.

    ``host_rate`` is the shrunken rate of suspect documents of the document's host.  A
    host above ``most`` has none of its documents kept.
    """
    found = docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*")
    found = stored(found, "quality")  # read twice, and much narrower than the texts
    hosts = found.where("host is not null").groupBy("host")
    hosts = stored(hosts.agg(F.count("*").alias("docs"), F.count_if(suspect()).alias("failed")), "quality")
    a, b = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + a) / (F.col("docs") + a + b)).alias("host_rate"))
    kept = ~rejected() & (F.coalesce("host_rate", F.lit(0.0)) <= most)
    return found.join(rates, "host", "left").select(
        "doc_id", *MEASURES, rejected().alias("base_failed"), kept.alias("kept"), "host_rate"
    )
