"""Customers whose names the worklists spell differently.

Names are compared by their letters and digits, cut into runs of three.  Two names are
alike if they share most of their runs.  Comparing all names with all others is avoided
by a prefix filter: with the rarest runs first, two names that share enough runs must
share one of their first few, so only names with such a run in common are compared.
Alike names form groups, also over chains of names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Share of common runs, in percent, from which two names are one customer's.
ALIKE = 70


def name_form(name: Column) -> Column:
    """Letters and digits in small letters, without accents; NULL if there are none.

    Taking accents off needs Unicode decomposition, which has no built-in function.
    """

    def form(text: str | None) -> str | None:
        parts = unicodedata.normalize("NFD", text or "")
        return "".join(c for c in parts if unicodedata.category(c)[0] == "L" or c.isdecimal()).lower() or None

    def forms(names: pd.Series) -> pd.Series:
        return names.map(form)

    return F.pandas_udf(forms, T.StringType())(name)


def alike_pairs(forms: DataFrame, alike: int = ALIKE) -> DataFrame:
    """Pairs ``a < b`` of distinct ``form`` values whose runs are the same to ``alike`` percent."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("form") - 2, F.lit(1)))
    runs = forms.select("form", F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("form"), i, F.lit(3)))).alias("runs"))
    each = runs.select("form", F.explode("runs").alias("run"))
    ranked = each.join(each.groupBy("run").agg(F.count("*").alias("n")), "run")
    ranked = ranked.groupBy("form").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("ranked"))
    size = F.size("ranked")
    first = F.slice("ranked", F.lit(1), (size - F.ceil(size * alike / 100) + 1).cast("int"))
    keyed = ranked.select("form", F.transform("ranked", lambda r: r["run"]).alias("runs"), F.explode(first).alias("first"))
    keyed = keyed.select("form", "runs", "first.run")
    a, b = (keyed.select("run", F.col("form").alias(side), F.col("runs").alias(f"{side}_runs")) for side in "ab")
    near = a.join(b, "run").where("a < b")
    common, every = F.size(F.array_intersect("a_runs", "b_runs")), F.size(F.array_union("a_runs", "b_runs"))
    return near.where(100 * common >= alike * every).select("a", "b").distinct()


def linked_groups(pairs: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked to over any chain of pairs.

    Each round takes the smallest group among a node's neighbours and then that group's
    own group, so chains shrink to a fraction of their length every time.
    """
    spark, step = pairs.sparkSession, 0
    pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    changed = True
    while changed:
        groups.write.parquet(f"{folder}/groups-{step}")
        groups = spark.read.parquet(f"{folder}/groups-{step}")
        near = links.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        further = groups.select(F.col("node").alias("group"), F.col("group").alias("further"))
        after = lower.join(further, "group").select("node", "old", F.least("group", "further").alias("group"))
        changed = not after.where("old <> group").isEmpty()
        groups, step = after.select("node", "group"), step + 1
    return spark.read.parquet(f"{folder}/groups-{step - 1}")


def customers(rows: DataFrame, folder: str) -> DataFrame:
    """One row per customer from worklist rows of ``dataset``, ``name`` and ``note``.

    Rows are counted by name first, so a name that very many rows hold is one row in
    all that follows.
    """
    bare = F.coalesce("note", F.lit("")) == ""
    datasets = ("invoices", "quotes", "tests")
    counts = [F.count_if(F.col("dataset") == d).alias(d) for d in datasets]
    names = rows.groupBy("name").agg(*counts, F.count_if(bare).alias("uncontacted"))
    names = names.withColumn("form", name_form(F.col("name"))).where("form is not null")
    names.write.parquet(f"{folder}/names")
    names = rows.sparkSession.read.parquet(f"{folder}/names")
    groups = linked_groups(alike_pairs(names.select("form").distinct()), folder)
    names = names.join(groups.withColumnRenamed("node", "form"), "form", "left")
    return names.groupBy(F.coalesce("group", "form").alias("group")).agg(
        F.min("name").alias("customer"), F.array_sort(F.collect_list("name")).alias("spellings"),
        *[F.sum(c).alias(c) for c in (*datasets, "uncontacted")],
    ).drop("group")
