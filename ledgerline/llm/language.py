"""Language identification with a string kernel.

Two texts are as alike as the share of letter n-grams (one to four letters) that
occur in both: a blended-spectrum presence kernel, normalised like a cosine.
N-grams are hashed to ``BUCKETS`` places.  A bounded sample of labelled texts
trains one ridge regression per language on Nystroem features of a few landmark
texts.  Since the kernel is a product of presence vectors, landmarks and weights
fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 15
GRAMS = 4
PIECE = 1 << 20
UNDETERMINED = "und"
_LETTERS = np.array([chr(i).isalpha() for i in range(1 << 16)])


def presence(text: str, bits: np.ndarray) -> bool:
    """Set ``bits`` where the text's n-grams hash to; whether it has any letter.

    Other characters count as spaces.  Long texts are read in overlapping pieces.
    """
    some = False
    for at in range(0, len(text), PIECE):
        raw = text[max(0, at - GRAMS + 1) : at + PIECE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(raw, np.uint32)
        letter = _LETTERS[np.minimum(codes, 0xFFFF)]
        if codes.max(initial=0) > 0xFFFF:
            far = codes > 0xFFFF
            letter = letter.copy()
            letter[far] = [chr(c).isalpha() for c in codes[far]]
        some |= bool(letter.any())
        codes = np.where(letter, codes, np.uint32(32))
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(GRAMS, len(codes))):
            grams = (grams[: len(codes) - n] + codes[n:] + np.uint32(n + 1)) * np.uint32(2654435761)
            grams ^= grams >> np.uint32(15)
            bits[grams & np.uint32(BUCKETS - 1)] = 1
    return some


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets by languages

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Regression values, near 1 for the language and near -1 for others."""
        size = np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
        return (rows / size) @ self.weights


def fit(bits: np.ndarray, labels: np.ndarray, landmarks: int = 256, ridge: float = 0.01) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nystroem features."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))

    def unit(part: np.ndarray) -> np.ndarray:
        rows = part.astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))

    marks = unit(bits[np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.vstack([unit(bits[i : i + 256]) @ marks.T for i in range(0, len(bits), 256)]) @ root
    targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    inner = features.T @ features + ridge * len(bits) * np.eye(features.shape[1]) / features.shape[1]
    weights = marks.T @ (root @ np.linalg.solve(inner, features.T @ targets))
    return LanguageModel(languages, weights.astype(np.float32))


def train(examples: DataFrame, sample: int = 3000) -> LanguageModel:
    """Fit on about ``sample`` rows of ``examples`` (``doc_id``, ``text``, ``lang``), as many for each language.

    Rows are chosen by a hash of ``doc_id``; only their n-gram presence, a few
    kilobytes each, comes to the driver.  Rows without text or language are left out.
    """
    known = examples.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS), np.uint8), np.zeros(0, object))
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, sample / len(counts) / count).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, langs = [], []
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                bits = np.zeros(BUCKETS, np.uint8)
                if presence(text, bits):
                    out.append(np.packbits(bits).tobytes())
                    langs.append(lang)
            yield pa.record_batch([pa.array(out, pa.binary()), pa.array(langs, pa.string())], ["bits", "lang"])

    chosen = known.where(place < share).select("text", "lang").mapInArrow(packed, "bits binary, lang string")
    rows = sorted((r["bits"], r["lang"]) for r in chosen.collect())
    bits = np.unpackbits(np.frombuffer(b"".join(b for b, _ in rows), np.uint8)).reshape(len(rows), BUCKETS)
    return fit(bits, np.array([lang for _, lang in rows], object))


def predict(docs: DataFrame, model: LanguageModel, keep_rows: bool = False, batch_rows: int = 128) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, read from its whole text.

    With ``keep_rows``, the whole row comes back as ``row`` in place of ``doc_id``.
    Texts that are null or have no letter, and all texts of a model without
    languages, are ``und`` with score 0.
    """
    first = T.StructField("row", docs.schema) if keep_rows else docs.schema["doc_id"]
    schema = T.StructType([first]).add("lang_pred", "string").add("score", "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((batch_rows, BUCKETS), np.uint8)
        for whole in batches:
            for at in range(0, len(whole), batch_rows):
                batch = whole.slice(at, batch_rows)
                texts = pa.compute.struct_field(batch["row"], "text") if keep_rows else batch["text"]
                rows[:] = 0
                some = np.array([presence(t.as_py() or "", rows[i]) for i, t in enumerate(texts)], bool)
                langs, best = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
                if model.languages:
                    values = model.scores(rows[: len(batch)].astype(np.float32))
                    langs[some] = np.array(model.languages, object)[values.argmax(1)][some]
                    best[some] = np.clip((values.max(1) + 1) / 2, 0, 1)[some]
                yield pa.record_batch([batch[0], pa.array(langs, pa.string()), pa.array(best)], schema.names)

    rows = docs.select(F.struct("*").alias("row")) if keep_rows else docs.select("doc_id", "text")
    return rows.mapInArrow(scored, schema)
