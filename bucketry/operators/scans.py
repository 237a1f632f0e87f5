"""Ordered scans within a key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one bucket receives a third of all requests, that task does a
third of the job.  The scans here cut the ordering column into ranges
("chunks") that are the same for every key, scan each ``(key, chunk)`` on its
own, then carry each chunk's summary forward.  The carry step runs a window
over at most ``chunks`` summary rows per key, so no task ever holds more than
one chunk of a key.

The chunk bounds are approximate quantiles of the ordering column; they only
steer balance and never change results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Rows per chunk, and the fewest chunks of a scan.
ROWS_PER_CHUNK = 1_000_000
MIN_CHUNKS = 8


def chunk_count(rows: int) -> int:
    """How many order ranges to cut ``rows`` rows into."""
    return max(MIN_CHUNKS, math.ceil(rows / ROWS_PER_CHUNK))


def chunk_bounds(frame: DataFrame, order: str, chunks: int) -> list[float]:
    """Up to ``chunks - 1`` ascending cut points of ``order`` (approximate quantiles).

    Only the cut points come back to the driver, one number per chunk.
    """
    probabilities = [i / chunks for i in range(1, chunks)]
    return sorted(set(frame.approxQuantile(order, probabilities, 1.0 / (4 * chunks))))


def with_chunks(df: DataFrame, order: Column | str, bounds: Sequence[float]) -> DataFrame:
    """Add each row's chunk number: how many cut points are <= its order value."""
    if not bounds:
        return df.withColumn(CHUNK, F.lit(0))
    value = F.col(order) if isinstance(order, str) else order
    ranges = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_order", outputCol=CHUNK,
                        handleInvalid="keep")
    cut = ranges.transform(df.withColumn("_order", value.cast("double")))
    return cut.withColumn(CHUNK, F.col(CHUNK).cast("int")).drop("_order")


def running_sum(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], value: str,
                out: str) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``keys`` by ``order``.

    ``df`` must carry a ``_chunk`` column that is non-decreasing in ``order``.
    With no ``keys`` the sum runs over the whole frame, and only the per-chunk
    carry step sees every chunk (one row each).
    """
    order = [order] if isinstance(order, str) else list(order)
    part = [*keys, CHUNK]
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("_local", F.sum(value).over(inside))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(*part)
        .agg(F.sum(value).alias("_total"))
        .select(*part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        local.join(offsets, part)
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_local", "_offset")
    )


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                   default: Column) -> DataFrame:
    """Add ``out``: ``value`` of the previous row within ``keys`` by ``order``.

    The first row of a key gets ``default`` (an expression over its own row);
    ``value`` must be non-null.  ``df`` must carry a ``_chunk`` column that is
    non-decreasing in ``order``.
    """
    part = [*keys, CHUNK]
    inside = Window.partitionBy(*part).orderBy(order)
    local = df.withColumn("_prev", F.lag(value).over(inside)).withColumn(
        "_first", F.row_number().over(inside) == 1
    )
    carry = (
        local.groupBy(*part)
        .agg(F.max_by(value, order).alias("_last"))
        .select(*part, F.lag("_last").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("_carry"))
    )
    return (
        local.join(carry, part)
        .withColumn(
            out,
            F.when(F.col("_first"), F.coalesce(F.col("_carry"), default)).otherwise(F.col("_prev")),
        )
        .drop("_prev", "_first", "_carry")
    )


def kth_smallest(values: DataFrame, column: str, k: int, cuts: int = 64) -> int:
    """The exact ``k``-th smallest (1-based) of an integer column.

    Each pass counts the rows up to ``cuts`` evenly spaced numbers and keeps the
    gap that holds the answer, so no rows are sorted or gathered.
    """
    c = F.col(column)
    n, low, high = values.agg(F.count(c), F.min(c), F.max(c)).first()
    if not 1 <= k <= n:
        raise ValueError(f"k={k} outside 1..{n}")
    while low < high:
        points = sorted({low + (high - low) * i // cuts for i in range(cuts)})
        upto = values.agg(*[F.count_if(c <= F.lit(p)) for p in points]).first()
        reached = [p for p, count in zip(points, upto) if count >= k]
        passed = [p for p, count in zip(points, upto) if count < k]
        high = min(reached, default=high)
        low = max(passed, default=low - 1) + 1
    return low
