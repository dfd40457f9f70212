"""Which of very many record keys are mentioned where in a body of text.

Searching every text for every key would be a cross join.  Instead each key is known by
its *head*: its first runs of letters and digits, up to three, with what stands between
them.  Texts are cut into lines and lines into all such stretches, and only where one
equals the head of a key is the whole key looked for.  A single run would not do, as very
many serials begin alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_outer

RUN = r"[\p{L}\p{N}]+"
NEXT_RUN = r"(?:[^\p{L}\p{N}\n]++[\p{L}\p{N}]++)"
HEAD = rf"[\p{{L}}\p{{N}}]++{NEXT_RUN}{{0,2}}"


def search_keys(records: DataFrame) -> DataFrame:
    """Distinct ``dataset`` and ``record_key`` as searched: trimmed, in small letters, with a letter or digit."""
    key = F.lower(trim_outer("record_key"))
    return records.select("dataset", key.alias("record_key")).where(F.col("record_key").rlike(RUN)).distinct()


def places(text: Column, key: Column) -> Column:
    """How often ``key`` stands in ``text`` with no letter or digit directly beside it; places may overlap."""
    literal = F.concat(F.lit(r"\Q"), F.replace(key, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_count(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?="), literal, F.lit(r"(?![\p{L}\p{N}]))")))


def stretches(line: Column) -> Column:
    """All distinct stretches of one to three neighbouring runs in a line."""
    starts = [rf"(?<![\p{{L}}\p{{N}}])(?=([\p{{L}}\p{{N}}]++{NEXT_RUN}{{{more}}}))" for more in range(3)]
    return F.array_distinct(F.concat(*[F.regexp_extract_all(line, F.lit(start), F.lit(1)) for start in starts]))


def mentions(texts: DataFrame, records: DataFrame, text: str = "text") -> DataFrame:
    """Per text and key it mentions: ``dataset, record_key, mentions``, beside the other columns of ``texts``.

    ``records`` has ``dataset`` and ``record_key``.  Letter case does not matter.  A key
    that holds a line break is looked for in whole texts, where a line has its head.
    """
    own = [c for c in texts.columns if c != text]
    keys = search_keys(records).withColumn("_head", F.regexp_extract("record_key", HEAD, 0))
    whole = texts.withColumn(text, F.lower(F.coalesce(text, F.lit(""))))
    lines = whole.withColumn(text, F.explode(F.split(text, "\n"))).groupBy(*own, text).agg(F.count("*").alias("_copies"))
    # Lines go by their hash, so that they are not repeated for every stretch; two lines with one hash are both searched.
    heads = lines.select(text).distinct().select(F.xxhash64(text).alias("_line"), F.explode(stretches(F.col(text))).alias("_head"))
    wanted = heads.join(keys, "_head").select("_line", "dataset", "record_key").distinct()
    near = lines.withColumn("_line", F.xxhash64(text)).join(wanted, "_line")
    broken = F.col("record_key").contains("\n")
    in_lines = near.where(~broken).withColumn("_n", places(F.col(text), F.col("record_key")) * F.col("_copies"))
    pairs = near.where(broken).select(*[F.col(c).alias(f"_own_{c}") for c in own], "dataset", "record_key").distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_own_{c}")) for c in own], F.lit(True))
    in_texts = whole.join(pairs, same).withColumn("_n", places(F.col(text), F.col("record_key")))
    columns = [*own, "dataset", "record_key", "_n"]
    both = in_lines.select(columns).unionByName(in_texts.select(columns)).where("_n > 0")
    return both.groupBy(*own, "dataset", "record_key").agg(F.sum("_n").cast("bigint").alias("mentions"))
