"""Packing documents into token sequences of fixed length with minimum bin slack.

Documents are tokenized where they lie and leave only short rows about their
pieces.  The packing plan needs no more than the number of pieces of each length,
at most ``capacity`` numbers however large the corpus.  For each bin it takes the
longest piece left and finds, by subset sums over the available lengths held as
bits of one integer, the combination that fills the rest best.  That combination
is taken for as many bins as the counts allow.  The pieces of one length are then
numbered over all tasks, and a piece's number gives its sequence and offset.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space so long that the pattern's search for its end would run out of stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the end-of-text string has the next id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: max(table.values()) + 1}
    )


def token_ids(encode: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any make.

    Long white space is one piece to the pattern, but for its last character where a
    word follows, so it is encoded apart from what surrounds it.
    """
    found, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        found.append(encode.encode_to_numpy(text[at : space.start()], allowed_special="all"))
        found.append(np.array(encode._encode_single_piece(text[space.start() : end]), np.uint32))
        at = end
    found.append(encode.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(found)


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; all but the first are full."""
    first = total if total <= capacity else total % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, total, capacity)]


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """Per piece: all columns of ``docs`` but text, piece, start, length, ids_crc32, and its task and number there among its length."""
    kept = [c for c in docs.columns if c != "text"]
    schema = T.StructType([docs.schema[c] for c in kept])
    for name in ("piece integer", "start long", "length long", "ids_crc32 long", "task integer", "number long"):
        schema = schema.add(*name.split())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = encoding(ranks), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, of = [], []
            for i, text in enumerate(batch["text"]):
                ids = token_ids(encode, text.as_py() or "")
                ids = np.append(ids, np.uint32(0)).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    of.append(i)
            table = np.array(rows, np.int64).reshape(-1, 6).T
            columns = [pa.array(c).cast(pa.int32() if i in (0, 4) else pa.int64()) for i, c in enumerate(table)]
            own = pa.array(of, pa.int64())
            yield pa.record_batch([*[batch[c].take(own) for c in kept], *columns], schema.names)

    return docs.mapInArrow(pieces, schema)


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``; longer lengths first."""
    reach, steps, limit = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << length * copies & limit
            left, copies = left - copies, copies * 2
        if reach >> room & 1:
            break
    at, taken = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += copies
            at -= length * copies
    return taken


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The plan as runs (length, first number, copies in a bin, first bin, offset in the bin)."""
    left, used, runs, bins = {n: c for n, c in counts.items() if c}, Counter(), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        taken[longest] += 1
        times, offset = min(left[n] // c for n, c in taken.items()), 0
        for length, copies in sorted(taken.items(), reverse=True):
            runs.append((length, used[length], copies, bins, offset))
            used[length] += copies * times
            left[length] -= copies * times
            offset += copies * length
            if not left[length]:
                del left[length]
        bins += times
    return runs


def in_order(placed: DataFrame) -> DataFrame:
    """``placed`` with its sequences numbered anew by the ``file`` and ``row`` of their first, longest piece."""
    leads = placed.where("offset = 0").select("sequence_id", "file", "row", "piece")
    before, files = 0, []
    for r in sorted(leads.groupBy("file").count().collect(), key=lambda r: r["file"]):
        files.append((r["file"], before))
        before += r["count"]
    files = placed.sparkSession.createDataFrame(files, "file string, before long")
    rank = F.row_number().over(Window.partitionBy("file").orderBy("row", "piece"))
    leads = leads.withColumn("rank", rank).join(F.broadcast(files), "file")  # one row per file
    leads = leads.select("sequence_id", (F.col("before") + F.col("rank") - 1).alias("new_id"))
    return placed.join(leads, "sequence_id").withColumn("sequence_id", F.col("new_id"))


def pack(docs: DataFrame, ranks: bytes, capacity: int = 2048, keep_order: bool = False) -> DataFrame:
    """Place every document, ended by id 0, in sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than ``capacity`` are cut.  A null
    text counts as empty and packs as the single id 0.  Repeated rows are packed each.

    With ``keep_order``, ``docs`` has to be read from files, and the sequences are
    numbered in the order in which their longest pieces stand there, by file name and
    row.  Shorter pieces fill up sequences wherever they fit.
    """
    columns = [F.col("doc_id"), F.col("text")]
    if keep_order:
        columns += [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    pieces = stored(tokenized_pieces(docs.select(*columns), ranks, capacity), "packing")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "packing")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(-1, 5).T

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))

    result = ["doc_id", "piece", "start", "length", "ids_crc32"]
    carried = result + ["file", "row"] * keep_order

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, copies, bins, offsets = runs
        keys = lengths << 48 | firsts
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = np.searchsorted(keys, length << 48 | number, side="right") - 1
            bin_, place = np.divmod(number - firsts[run], copies[run])
            columns = [batch[c] for c in carried]
            yield pa.record_batch(
                [*columns, pa.array(bins[run] + bin_), pa.array(offsets[run] + place * length)], schema.names
            )

    schema = T.StructType([pieces.schema[c] for c in carried])
    schema = schema.add("sequence_id", "long").add("offset", "long")
    found = numbered.mapInArrow(placed, schema)
    return in_order(stored(found, "packing")).select(*result, "sequence_id", "offset") if keep_order else found
