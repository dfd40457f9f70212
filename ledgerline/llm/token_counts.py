"""Token counts of a unigram tokenizer, from a trie of distinct pre-tokens.

The best segmentation of a pre-token, a word with the space before it, is the one
whose pieces have the highest sum of scores.  Its forward score at any position
depends only on what stands before, so pre-tokens with a common beginning share that
work.  The distinct pre-tokens of a batch are visited in the order of their trie,
where a node has the forward score and the number of tokens up to there, computed
once, and the places in the vocabulary that pieces begun before have come to.  A
terminal node's number is stored as the pre-token's count.  Since the order is depth
first, only the path to the current node is held in memory.

A piece's score follows from its rank in the vocabulary by Zipf's law.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log probabilities by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -log(r) - total for r, i in enumerate(ranked, 1)}


def _vocabulary_trie(scores: dict[str, float]) -> list:
    """Nodes [children, score of the piece that ends here or None]."""
    root: list = [{}, None]
    for piece, score in scores.items():
        node = root
        for char in piece:
            node = node[0].setdefault(char, [{}, None])
        node[1] = score
    return root


class PreTokens(dict):
    """Token counts by word; ``add`` the words of a batch before reading them.

    A trie node is (forward score, tokens so far, open pieces); an open piece is a
    vocabulary node with the score and tokens before the piece.  A character that no
    piece covers counts as its UTF-8 bytes and scores ``unknown``.  Beyond ``limit``
    words the store starts anew, which bounds its memory and changes no count.
    """

    def __init__(self, scores: dict[str, float], limit: int = 1_000_000):
        self.vocabulary, self.limit = _vocabulary_trie(scores), limit
        self.unknown = min(scores.values(), default=0.0) - 10

    def add(self, words: set[str]) -> None:
        if len(self) > self.limit:
            self.clear()
        path, last = [self._extended((0.0, 0, []), SPACE)], ""
        for word in sorted(words - self.keys()):
            common = len(commonprefix((last, word)))
            del path[common + 1 :]
            for char in word[common:]:
                path.append(self._extended(path[-1], char))
            self[word], last = path[-1][1], word

    def _extended(self, node: tuple, char: str) -> tuple:
        before, count, begun = node
        score, tokens, still = before + self.unknown, -1, []
        for piece, led, n in [*begun, (self.vocabulary, before, count)]:
            longer = piece[0].get(char)
            if longer is not None:
                if longer[0]:
                    still.append((longer, led, n))
                if longer[1] is not None and led + longer[1] > score:
                    score, tokens = led + longer[1], n + 1
        if tokens < 0:
            tokens = count + len(char.encode("utf-8", "surrogatepass"))
        return score, tokens, still


def _parts(texts: list[str], most: int = 4_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters, so that their words fit in memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > most:
            yield part
            part, size = [], 0
    yield part


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have none."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = PreTokens(scores)
        for batch in batches:
            counts = []
            for part in _parts([t or "" for t in batch["text"].to_pylist()]):
                split = [t.split(" ") if t else [] for t in part]
                words.add(set().union(*split))
                counts += [sum(map(words.__getitem__, own)) for own in split]
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, schema)
