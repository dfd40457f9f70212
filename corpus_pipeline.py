"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, mixing, packing, secrets, simhash
from ledgerline.llm.queries import held_out, rank_file
from ledgerline.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of no determinable language, such as empty ones and bare numbers."""
    found = language.predict(docs, language.train(docs.where(~held_out())), keep_rows=True)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates.

    Repeated rows stay once.  Rows without an id cannot stand for a group that has
    one; where no row has, all different ones stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = stored(kept.groupBy("doc_id").agg(F.count("*").alias("n")), "pipeline")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    # The kept ids grow with the corpus, so they are never broadcast.
    rows = rows.join(kept.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")))
    once = rows.where("n = 1").select("row.*")
    if kept.where("n > 1").isEmpty():
        return once
    return once.unionByName(rows.where("n > 1").select("row.*").dropDuplicates(["doc_id", "text"]))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    text = secrets.let(secrets.secret_spans(F.col("text")), lambda s: secrets.redacted(F.col("text"), s))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in an order that mixes their sources evenly, file by file."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, numbered in the order of the mixture."""
    return packing.pack(docs, rank_file(), capacity=2048, keep_order=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables)
