"""The operators applied to the stored tables: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import codes, language, mixing, packing, quality, resampling, secrets, simhash, token_counts, topk, toxicity


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> bytes:
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets stand in every document, to be masked or reviewed."""
    found = secrets.scan_secrets(table(spark, tables, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < secrets.STRONG)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        digest(secrets.span_list(base)).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, tables, "documents")
    model = language.train(docs.where(~held_out()))
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(table(spark, tables, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    found = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out())))
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    rows = table(spark, tables, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform("x", lambda v: F.floor(v * 256).cast("long"))
    vectors = rows.where(F.col("x").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a mixture that evens out its sources."""
    docs = table(spark, tables, "documents").select("doc_id", "source", F.length("text").alias("size"))
    mixed = mixing.mix_sources(docs, size=F.col("size"))
    return mixed.select("row.doc_id", "row.source", "block", "slot", "place")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible."""
    return packing.pack(table(spark, tables, "documents"), rank_file(), capacity=2048)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of unigram tokens of every document, to plan budgets and weights."""
    scores = token_counts.piece_scores(vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables, "documents"), scores)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to keep, by their own measures and by how often those of their source fail."""
    return quality.judge(table(spark, tables, "documents"), host="source")


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn to use words as often as the benchmark texts do."""
    return resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as four bytes, with what is lost by it, also for all of its label."""
    vectors = table(spark, tables, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    found, books = codes.compress(vectors)
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "other")
    code = F.lower(F.array_join(F.transform("entry", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    text = ",".join(map(str, books.ravel().tolist()))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(text).cast("binary"), 256).alias("codebooks_sha256")
    )
