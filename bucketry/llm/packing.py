"""Pack tokenized documents into training sequences, in their order.

The tokens of the documents that a task reads form one stream.  It is cut into
windows of at most ``length`` tokens by dynamic programming: a cut may lie at
the end of a document or, for a small penalty, of a sentence, and the cuts
minimise padding plus penalties.  The best earlier cut for each place is the
minimum over a sliding range, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
NAMES = [c.split()[0] for c in PIECES.split(", ")]
SENTENCE_PENALTY = 4
MIDDLE_PENALTY = 32

# Texts of these characters split into letters, single digits and punctuation,
# without regard to composed characters, contractions or special tokens.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
_ODD = re.compile(r"[^!-&(-;=-~À-ÖØ-öø-ÿ]")


# A byte-level vocabulary writes each byte as one character: itself if it can be
# seen in Latin-1, else one of those from U+0100 on, in turn.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SEEN)}


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    For a tokenizer that drops white space and never joins words, so that a
    text's ids are those of its words in turn.  Words are looked up and, when
    new, tokenized; the memory is cleared when it holds ``most`` words.
    """

    def __init__(self, definition: str, most: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most, self.parts = Tokenizer.from_str(definition), most, {}
        self.model = self.tokenizer.model
        ends = {i for token, i in self.tokenizer.get_vocab().items()
                if token.removesuffix("</w>")[-1:] in {".", "!", "?"} and token.endswith("</w>")}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[sorted(ends)] = True

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= self.most:
                self.parts.clear()
            signs = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS)
            tokens = self.model.tokenize(signs)
            ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        if _ODD.search(word):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = b"".join(map(self._part, _PLAIN.findall(word.lower())))
        if len(self) >= self.most:
            self.clear()
        self[raw] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """Loaded once by a worker process, for all its tasks."""
    return WordTokens(definition)


def rest_cost(rest: int, length: int) -> int:
    """Cost of the last tokens: padding, or cuts into powers of two, which need none."""
    return min(length - rest, MIDDLE_PENALTY * (rest.bit_count() - 1))


def windows(places: list[int], penalties: list[int], length: int, ends: bool = False) -> list[int]:
    """The cuts (some of ``places``, the first and last included) of least cost.

    ``places`` ascend by at most ``length``.  A window costs the tokens that it
    lacks to ``length``, and the penalty of the place where it ends.  When the
    stream ``ends`` here, the last window costs ``rest_cost``.
    """
    costs, before = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(places[0], 0)])  # (cost + place, number), rising
    for j in range(1, len(places)):
        end = places[j]
        while places[queue[0][1]] < end - length:
            queue.popleft()
        best, i = queue[0]
        before[j] = i
        key = best + length + penalties[j]  # the cost here is best + length - end + penalty
        costs[j] = key - end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [places[-1]], len(places) - 1
    if ends:
        near = range(bisect_left(places, places[-1] - length), j)
        before[j] = min(near, key=lambda i: costs[i] + rest_cost(places[-1] - places[i], length))
    while j:
        j = before[j]
        cuts.append(places[j])
    return cuts[::-1]


def split_last(cuts: list[int], length: int) -> list[int]:
    """Cut the last window into powers of two if that is cheaper than padding."""
    start, end = cuts[-2:]
    rest = end - start
    if length - rest > rest_cost(rest, length):
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                start += 1 << bit
                cuts.insert(-1, start)
        cuts.pop()
    return cuts


class Packer:
    """Takes documents in order and gives the pieces of finished sequences."""

    def __init__(self, ends: np.ndarray, length: int, first_sequence: int, block: int = 256):
        self.ends, self.length, self.sequence, self.block = ends, length, first_sequence, block * length
        self.documents: deque[list] = deque()  # [doc_id, ids, place of its first token]
        self.places, self.penalties, self.total = [0], [0], 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        tokens = np.frombuffer(ids, "<u4")
        at = self.total
        self.documents.append([doc_id, ids, at])
        self.total += len(tokens)
        inner = at + 1 + np.flatnonzero(self.ends[np.minimum(tokens[:-1], len(self.ends) - 1)])
        for place, penalty in [(p, SENTENCE_PENALTY) for p in inner.tolist()] + [(self.total, 0)]:
            while place - self.places[-1] > self.length // 2:  # a long stretch without a sentence's end
                self.places.append(self.places[-1] + self.length // 8)
                self.penalties.append(MIDDLE_PENALTY)
            if place > self.places[-1]:
                self.places.append(place)
                self.penalties.append(penalty)
            else:
                self.penalties[-1] = penalty
        if self.total - self.places[0] >= self.block:
            yield from self._emit(windows(self.places, self.penalties, self.length)[:-8])

    def finish(self) -> Iterator[tuple]:
        if self.total > self.places[0]:
            yield from self._emit(split_last(windows(self.places, self.penalties, self.length, ends=True), self.length))

    def _emit(self, cuts: list[int]) -> Iterator[tuple]:
        for start, end in zip(cuts, cuts[1:]):
            at = start
            while at < end:
                doc_id, ids, first = self.documents[0]
                stop = min(end, first + len(ids) // 4)
                piece = memoryview(ids)[4 * (at - first):4 * (stop - first)]
                yield doc_id, at - first, stop - at, zlib.crc32(piece), len(ids) // 4, self.sequence, at - start
                at = stop
                if stop == first + len(ids) // 4:
                    self.documents.popleft()
            self.sequence += 1
        kept = self.places.index(cuts[-1]) if cuts[-1] in self.places else len(self.places) - 1
        self.places, self.penalties = self.places[kept:], self.penalties[kept:]


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in packed sequences: see ``PIECES``.

    ``tokenizer`` is the path of a word-wise tokenizer's JSON file on the
    driver.  Every document ends with ``end_id``, so null and empty texts have
    one token; repeated rows are packed one by one; other columns are not read.
    Sequences hold documents in the order in which Spark reads them, without a
    shuffle, and are numbered by task, with gaps.  Only the last sequences of a
    task may be short; they are powers of two, which batches take unpadded.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        packer = Packer(words.ends, length, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], NAMES)
        for batch in batches:
            rows = [piece for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for piece in packer.add(doc_id, words.encode(text.as_py()) + end)]
            if rows:
                yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)
