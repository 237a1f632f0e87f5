"""Rank all documents for each of many query texts by their shared terms.

The vocabulary of the queries is small, so documents shrink to their counts of
those terms.  Then tiles of documents times tiles of the vocabulary form dense
matrices, and one matrix product scores every query against a tile.  All numbers
are whole, and a tile is so narrow that its sums stay below 2^53, where doubles
are exact; tiles add up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm.ranking import LOWEST, Leaders
from bucketry.llm.storage import stash
from bucketry.session import new_run_dir

# A term is a run of ASCII letters and digits and of all other than ASCII characters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))

IMPACT = 1_000_000  # above every impact of a term in a document
ITEMS, TERMS = 1024, 1 << 14  # queries searched at once, and their terms
DOCS, WIDTH = 1024, 4096  # a tile's documents and terms
BUCKETS = 64


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, A to Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def _counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, n, terms, times): each text's number of terms, and its counts of those in ``vocabulary``.

    Texts without any term give no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, sizes, found, times, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if words:
                    counted = Counter(map(number, words))
                    counted.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.extend(counted)
                    times.extend(counted.values())
                    ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def weight(n_docs: int, holding: int) -> int:
    """A term's weight, by the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, size: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document of ``size`` terms: below ``IMPACT``."""
    return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * size * n_docs // all_terms))


def _tiles(items: list[list[int]], weights: np.ndarray) -> list[np.ndarray]:
    """The weights as matrices (item, term) of bounded width, one for each tile of the vocabulary."""
    width = max(1, min(WIDTH, (1 << 53) // (IMPACT * max(1, int(weights.max(initial=0))))))
    table = np.zeros((len(items), len(weights)))
    for row, numbers in enumerate(items):
        table[row, numbers] = weights[numbers]
    return [np.ascontiguousarray(table[:, at:at + width]) for at in range(0, len(weights), width)]


def _best(counts: DataFrame, items: list[list[int]], weights: np.ndarray, n_docs: int, all_terms: int,
          k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents that each task finds for each item."""
    shared = counts.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _tiles(*shared.value)
        rows = np.arange(len(tiles[0]))
        # A score has to be above 0; the smallest id cannot win a tie at 0.
        leaders = Leaders(k, np.zeros(len(rows), np.int64), np.full(len(rows), LOWEST))
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS):
                part = batch.slice(at, DOCS)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
                doc = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                values = impacts(times, sizes[doc], n_docs, all_terms)
                scores, start = np.zeros((len(rows), len(ids)), np.int64), 0
                for tile in tiles:
                    inside = (term >= start) & (term < start + tile.shape[1])
                    dense = np.zeros((tile.shape[1], len(ids)))
                    dense[term[inside] - start, doc[inside]] = values[inside]
                    scores += (tile @ dense).astype(np.int64)
                    start += tile.shape[1]
                leaders.offer(rows, scores, ids)
        item, ids, scores = leaders.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    not read.  Equal scores rank by ascending doc_id.  Items without an id are left
    out.  Null and empty texts have
    no terms: as documents they are not counted, as items they find nothing.
    Repeated documents each count and rank on their own; repeated items are one,
    with the terms of all their rows.  Items are searched in blocks, with one
    pass over the documents each; one item's terms have to fit in memory.
    """
    spark = docs.sparkSession
    words = F.split(F.translate("text", CAPITALS, SMALL), GAPS)
    asked = stash(items.where("item_id is not null").select("item_id", F.explode(words).alias("term")).where(
        "term <> ''").distinct(), "item-terms")
    n_items, n_terms = asked.agg(F.count_distinct("item_id"), F.count("*")).first()
    blocks = max(1, math.ceil(n_items / ITEMS), math.ceil(n_terms / TERMS))
    results = new_run_dir(spark, "found")
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts = mine.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()  # a block of bounded size
        numbers: dict[str, int] = {}
        wanted = [[numbers.setdefault(t, len(numbers)) for t in row["terms"]] for row in texts]
        counts = stash(_counts(docs, list(numbers)), "term-counts")
        n_docs, all_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(numbers), np.int64)
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one per term
            weights[row["term"]] = weight(n_docs, row["count"])
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(texts)], "item int, item_id bigint")
        found = _best(counts, wanted, weights, n_docs, all_terms, k) if texts else spark.createDataFrame(
            [], "item int, doc_id bigint, score bigint")
        # Every task has up to k rows for an item: first the best of each of many parts.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
        for keys in (["item", part], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").write.mode(
            "append").parquet(results)
    return spark.read.schema("item_id bigint, rank int, doc_id bigint, score bigint").parquet(results)
