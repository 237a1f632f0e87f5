"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so each is a rising list of byte
offsets where its tokens end.  Merging the two lists shows where tokens of both
end together; these offsets cut the text into groups.

The lists of many texts are merged as one, in pieces of equal work.  A binary
search along each diagonal of the merge finds how far either list has come after
a given number of steps, so pieces don't depend on each other, however long a
text is.  An end that both lists share may fall on both sides of a cut; the cut
then moves behind it.  Groups follow from the shared ends of all pieces in turn.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.llm.packing import _BYTE_SIGNS
from bucketry.llm.storage import stash

PIECE = 1 << 16  # steps of a merge
CHUNK = 1 << 21  # characters tokenized at once
FREQUENT = 1 << 18
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level BPE tokenizer, from its definition as JSON, with the bytes of each token."""

    def __init__(self, definition: bytes):
        import tiktoken

        model = json.loads(definition)["model"]
        signs = {chr(_BYTE_SIGNS.get(b, b)): b for b in range(256)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = {bytes([signs[t]]): model["vocab"][t] for t in signs} | {
            bytes(map(signs.__getitem__, t)): model["vocab"][t] for t in merged}
        numbers = [model["vocab"][t] for t in merged]
        if numbers != sorted(numbers):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes = {i: token for token, i in ranks.items()}


class PieceTokens:
    """A sentencepiece tokenizer, from its model file's content, with the bytes of each token."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode = lambda text: pieces.encode(text, num_threads=1)
        self.bytes = {i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                      else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))}


def cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of ``a`` and ``b`` lie before each ``step``-th place of their merge.

    Both rise.  Of equal entries ``a``'s comes first; where a cut would part
    them, ``b``'s joins the piece of ``a``'s.
    """
    place = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(place - len(b), 0), np.minimum(place, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        going = low < high
        before = np.zeros(len(place), bool)
        before[going] = a[middle[going]] <= b[place[going] - 1 - middle[going]]
        low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
    i, j = low, place - low
    inner = np.flatnonzero((i > 0) & (j < len(b)))
    j[inner] += a[i[inner] - 1] == b[j[inner]]
    return i, j


def shared_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the entries that both hold; both rise."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    i, j = cuts(a, b, step)
    for start, end, first, last in zip(i, i[1:], j, j[1:]):
        place = np.searchsorted(b[first:last], a[start:end])
        found = np.flatnonzero(place < last - first)
        found = found[b[first + place[found]] == a[start + found]]
        in_a.append(start + found)
        in_b.append(first + place[found])
    return np.concatenate(in_a), np.concatenate(in_b)


class Aligner:
    """Groups and links of texts, for two tokenizers."""

    def __init__(self, byte_tokens: bytes, piece_tokens: bytes):
        self.kinds = ByteTokens(byte_tokens), PieceTokens(piece_tokens)
        self.sizes = []
        for kind in self.kinds:
            sizes = np.zeros(max(kind.bytes) + 1, np.int64)
            sizes[list(kind.bytes)] = [len(b) for b in kind.bytes.values()]
            self.sizes.append(sizes)
        most = max(map(len, self.sizes))
        self.written = [f"{i}{mark}" for i in range(most) for mark in ",|;"]

    def _tokens(self, text: str | None) -> list[list[int]]:
        """Both token lists, or empty ones where they don't spell the text after a space."""
        if not text:
            return [[], []]
        spaced = " " + text
        found = [self.kinds[0].encode(spaced), self.kinds[1].encode(text)]
        whole = spaced.encode()
        same = all(b"".join(map(kind.bytes.__getitem__, ids)) == whole for kind, ids in zip(self.kinds, found))
        return found if same else [[], []]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of both kinds, groups, the groups' digest, linked id pairs and how often each is linked."""
        both = [self._tokens(t) for t in texts]
        counts = [np.array([len(x[k]) for x in both]) for k in (0, 1)]
        a, b = (np.fromiter((i for x in both for i in x[k]), np.int64, counts[k].sum()) for k in (0, 1))
        in_a, in_b = shared_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        pairs = a[in_a] << 32 | b[in_b]
        # In the written form a group's tokens of one kind precede those of the other.
        marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks[0][in_a], marks[1][in_b] = 1, 2
        before = [np.cumsum(m > 0) - (m > 0) for m in marks]  # groups that end before each token
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, in_b + 1)[before[0]]] = 3 * a + marks[0]
        written[np.arange(len(b)) + (in_a + 1)[before[1]]] = 3 * b + marks[1]
        ends = [np.cumsum(c) for c in counts]
        groups = np.searchsorted(in_a, ends[0])
        start = first = 0
        for n_a, n_b, end, last in zip(*counts, ends[0] + ends[1], groups):
            line = "".join(map(self.written.__getitem__, written[start:end].tolist()))[:-1]
            linked, times = np.unique(pairs[first:last], return_counts=True)
            yield n_a, n_b, last - first, hashlib.sha256(line.encode()).hexdigest() if line else "", linked, times
            start, first = end, last


@lru_cache(maxsize=1)
def aligner(byte_tokens: bytes, piece_tokens: bytes) -> Aligner:
    """Loaded once by a worker process, for all its tasks."""
    return Aligner(byte_tokens, piece_tokens)


def _aligned(docs: DataFrame, byte_tokens: bytes, piece_tokens: bytes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((byte_tokens, piece_tokens))
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
    schema = pa.schema(list(zip(names, [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*shared.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column(2)).fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // CHUNK
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                rows, ids, texts = (c.to_pylist() for c in batch.slice(start, end - start).columns)
                columns = zip(*((row, doc_id, *found) for row, doc_id, found in
                                zip(rows, ids, tokens.align(texts))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
             "pairs array<bigint>, times array<bigint>")


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual the matches are.

    ``byte_bpe`` is the path of a byte-level BPE definition (JSON, A), ``pieces``
    that of a sentencepiece model (B); both are read on the driver.  Tokens are
    those of a space followed by the text, without special tokens.  ``docs`` has
    doc_id and text; other columns are not read.  One row comes back per row:

    * n_a, n_b: number of tokens; n_groups: groups between ends of both kinds
    * n_links: pairs of tokens that end together, the last ones of each group
    * n_best: links whose two ids are linked at least as often in all documents as
      the B id is with any other
    * count_sum: how often the linked ids are linked in all documents, added up
    * groups_sha256: digest of all groups as ``a1,a2|b1;a3|b2,b3``

    Texts that are null, empty or not spelled exactly by their tokens count as
    without tokens: zeros and an empty digest.  Repeated rows each count.
    """
    definitions = []
    for path in (byte_bpe, pieces):
        with open(path, "rb") as file:
            definitions.append(file.read())
    found = stash(_aligned(docs, *definitions), "aligned")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stash(links.groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b_id")
    top = counts.groupBy(b_id).agg(F.max("n").alias("top"))
    counts = stash(counts.withColumn("b_id", b_id).join(top, "b_id").select(
        "pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair-ranks")
    # Fewer than FREQUENT pairs can each hold more than that share of all links, so
    # these are sent to the documents; links of rare pairs are few and go to them.
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * FREQUENT > total
    frequent, rare = F.broadcast(counts.where(often)), counts.where(~often)
    known = links.join(frequent, "pair").union(links.join(frequent.select("pair"), "pair", "left_anti").join(rare, "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return found.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
