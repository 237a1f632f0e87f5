"""Exact search for the vectors with the highest inner products.

Vectors are dealt over shards of bounded size.  A shard's KD-tree splits its
points at medians, and each leaf has a tight box around its points.  No point
of a box can score higher than the product with the box's best corner, so a
query visits the leaves from the highest such bound down and stops at the first
below its k-th score.

A query starts in one shard and takes its k-th score along to the next ones, of
which it visits three times as many in each round.  What a round returns
therefore depends on the number of queries and hardly on that of the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm.ranking import LOWEST, NO_LIMIT, Leaders
from bucketry.llm.storage import stash

SCALE = 64
LARGEST = 1 << 20  # of a component, so that scores of up to 2048 components fit 64 bits
SHARD_ROWS = 4096
LEAF = 128
QUERIES = 512  # searched at once


class BoxTree:
    """Points split at the median of their widest component until ``LEAF`` or fewer remain."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.leaves, parts = [], [np.arange(len(ids))]
        while parts:
            rows = parts.pop()
            if len(rows) > LEAF:
                part = points[rows]
                values = part[:, np.argmax(part.max(axis=0) - part.min(axis=0))]
                half = np.argpartition(values, len(rows) // 2)
                parts += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
            else:
                self.leaves.append((ids[rows], points[rows]))
        self.low = np.stack([p.min(axis=0) for _, p in self.leaves])
        self.high = np.stack([p.max(axis=0) for _, p in self.leaves])
        self.largest = int(np.abs(points).max(initial=0))

    def search(self, queries: np.ndarray, own: np.ndarray, leaders: Leaders) -> None:
        """Offers ``leaders`` every point that may be among the best of a query, but not its ``own`` id."""
        # In doubles while every sum is exact there, otherwise in integers.
        exact = queries.shape[1] * self.largest * int(np.abs(queries).max(initial=0)) < 1 << 53
        queries = queries.astype(np.float64 if exact else np.int64)
        bounds = np.maximum(queries, 0) @ self.high.T.astype(queries.dtype)
        bounds += np.minimum(queries, 0) @ self.low.T.astype(queries.dtype)
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1).astype(np.int64)
        for turn in range(len(self.leaves)):
            active = np.flatnonzero(bounds[:, turn] >= leaders.scores[:, -1])
            if not len(active):
                break
            leaf = order[active, turn]
            for number in np.unique(leaf):
                rows = active[leaf == number]
                ids, points = self.leaves[number]
                scores = (queries[rows] @ points.T.astype(queries.dtype)).astype(np.int64)
                scores[own[rows, None] == ids] = LOWEST
                leaders.offer(rows, scores, ids)


def _matrix(points: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` components; missing ones are 0."""
    sizes = points.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    table[row[inside], place[inside]] = points.flatten().to_numpy()[inside]
    return table


def _search_shards(k: int):
    """For rows in order of shard, its points before its queries: (query_id, vec_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            numbers, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(numbers)] if len(numbers) else []):
                if numbers[start] != shard:
                    shard, parts, tree = numbers[start], [], None
                rows = batch.slice(start, end - start)
                if not asks[start]:
                    parts.append((rows.column(2).to_numpy(), rows.column(3)))
                    continue
                if tree is None and parts:
                    width = max(1, *(int(p.value_lengths().to_numpy(zero_copy_only=False).max()) for _, p in parts))
                    tree = BoxTree(np.concatenate([i for i, _ in parts]),
                                   np.concatenate([_matrix(p, width) for _, p in parts]))
                    parts = []
                for at in range(0, rows.num_rows if tree else 0, QUERIES):
                    some = rows.slice(at, QUERIES)
                    own, limits, limit_ids = (some.column(i).to_numpy() for i in (2, 4, 5))
                    leaders = Leaders(k, limits, limit_ids)
                    tree.search(_matrix(some.column(3), tree.low.shape[1]), own, leaders)
                    row, ids, scores = leaders.found()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[row]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run


def _points(vectors: DataFrame) -> DataFrame:
    """(vec_id, point): the vectors that take part, in whole numbers; of repeated ids the largest vector."""
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double")) < LARGEST)
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", point.alias("point")).groupBy(
        "vec_id").agg(F.max("point").alias("point"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) for the ``k`` best partners of each row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding; other columns are not read.  Each
    component x counts as floor(64 * x), and a score is the inner product.  Equal
    scores rank by ascending vec_id.  A row is no partner of its own; a query
    has fewer than ``k`` rows where there are fewer partners.  Null vectors and
    those with null, non-finite or very large components (from 2^20) take no
    part.  Repeated rows count once; for different vectors under one id the
    largest stands.  Where lengths differ, missing components are 0.
    """
    points = stash(_points(vectors), "vectors")
    shards = max(1, math.ceil(points.count() / shard_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = points.select(home.alias("shard"), F.lit(False).alias("asks"), "vec_id", "point",
                         F.lit(0).cast("bigint").alias("limit_score"), F.lit(0).cast("bigint").alias("limit_id"))
    limits = points.where(is_query).select(
        "vec_id", *[F.lit(int(x)).cast("bigint").alias(n) for x, n in zip(NO_LIMIT, ("limit_score", "limit_id"))])
    best, visited = None, 0
    while visited < shards:
        more = min(max(1, 3 * visited), shards - visited)
        step = F.explode(F.sequence(F.lit(visited), F.lit(visited + more - 1)))
        asking = points.where(is_query).join(limits, "vec_id").withColumn("step", step).select(
            ((home + F.col("step")) % shards).alias("shard"), F.lit(True).alias("asks"), "vec_id", "point",
            "limit_score", "limit_id")
        found = held.union(asking).repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(
            _search_shards(k), "query_id bigint, vec_id bigint, score bigint")
        if best is not None:
            found = found.union(best.select("query_id", "vec_id", "score"))
        in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = stash(found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"), "nearest")
        last = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score", F.col("vec_id").alias("id"))
        limits = limits.join(last, "vec_id", "left").select(
            "vec_id", F.coalesce("score", "limit_score").alias("limit_score"), F.coalesce("id", "limit_id").alias("limit_id"))
        visited += more
    return best
