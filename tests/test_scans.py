"""Ordered scans split a hot key across seq ranges and give the plain window's result."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bucketry.operators import scans


def _rows(spark, n=3000, seed=9):
    rng = random.Random(seed)
    seqs = rng.sample(range(10 * n), n)
    # Key 0 is hot: it holds about two thirds of the rows.
    keys = [0 if rng.random() < 0.66 else rng.randint(1, 20) for _ in seqs]
    vals = [rng.randint(-3, 5) for _ in seqs]
    return spark.createDataFrame(list(zip(keys, seqs, vals)), "k long, seq long, v long")


def test_running_sum_and_previous_value_match_plain_windows(spark):
    df = _rows(spark)
    bounds = scans.chunk_bounds(df, "seq", 16)
    assert len(bounds) >= 10
    chunked = scans.with_chunks(df, "seq", bounds)
    hot_chunks = chunked.where("k = 0").select(scans.CHUNK).distinct().count()
    assert hot_chunks == len(bounds) + 1

    got = scans.running_sum(chunked, ["k"], "seq", "v", "run")
    got = scans.previous_value(got, ["k"], "seq", "v", "prev", F.lit(-100).cast("long"))
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.withColumn("run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "prev", F.coalesce(F.lag("v").over(w), F.lit(-100).cast("long"))
    )
    cols = ["k", "seq", "v", "run", "prev"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))

    unchunked = scans.running_sum(scans.with_chunks(df, "seq", []), ["k"], "seq", "v", "run")
    assert sorted(map(tuple, unchunked.select("k", "seq", "run").collect())) == sorted(
        map(tuple, plain.select("k", "seq", "run").collect())
    )


def test_global_running_count(spark):
    df = _rows(spark, 500, 3).withColumn("one", F.lit(1).cast("long"))
    bounds = scans.chunk_bounds(df, "seq", 8)
    numbered = scans.running_sum(scans.with_chunks(df, "seq", bounds), [], ["seq"], "one", "n")
    got = sorted((r["seq"], r["n"]) for r in numbered.collect())
    assert [n for _, n in got] == list(range(1, 501))


def test_kth_smallest_is_exact(spark):
    rng = random.Random(4)
    values = rng.sample(range(10**9), 5000)
    df = spark.createDataFrame([(v,) for v in values], "x long")
    ordered = sorted(values)
    for k in (1, 2, 2500, 2501, 4999, 5000):
        assert scans.kth_smallest(df, "x", k) == ordered[k - 1]
