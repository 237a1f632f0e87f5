"""Approximate similar-bucket pairs with MinHash and banded locality hashing.

Each bucket gets a signature of ``hashes`` minimum hash values over its
members (one partial aggregation over the members table, so a huge bucket
costs one row per task).  Signatures are cut into bands of ``rows`` values;
buckets whose band values all agree in some band become candidate pairs.
The Jaccard similarity of a candidate pair is estimated as the share of
signature positions where the two buckets agree.

With 512 hashes in 128 bands of 4, a pair with Jaccard 0.6 becomes a
candidate with probability 1 - (1 - 0.6^4)^128 > 0.99999997, one with
Jaccard 0.2 with probability below 0.19, and the estimate's standard error
is at most 0.023 (0.1 is more than four standard errors).  Pairs whose
sizes alone bound their Jaccard below the cutoff are dropped exactly
(Jaccard <= min size / max size).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = ["env", "bucket_id"]


def _mix(h: Column, i: int) -> Column:
    """The i-th hash of a value, from its 64-bit base hash (hashing 8 bytes
    plus a position is much cheaper than hashing the string again)."""
    return F.xxhash64(h, F.lit(i))


def signatures(members: DataFrame, hashes: int = 512) -> DataFrame:
    """Per bucket: its size and its MinHash signature (array of ``hashes`` longs)."""
    base = members.select(*BUCKET, F.xxhash64("bucket_value").alias("_h"))
    mins = [F.min(_mix(F.col("_h"), i)).alias(f"h{i}") for i in range(hashes)]
    sig = base.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("size"), *mins)
    return sig.select(*BUCKET, "size", F.array(*[f"h{i}" for i in range(hashes)]).alias("sig"))


def candidate_pairs(sigs: DataFrame, rows: int = 4, cutoff: float = 0.0) -> DataFrame:
    """Distinct (env, bucket_a < bucket_b) that agree on every value of some band.

    Pairs whose sizes alone keep their similarity below ``cutoff`` are left out.
    """
    hashes_expr = F.size("sig")
    bands = sigs.select(
        *BUCKET,
        "size",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), (hashes_expr / rows).cast("int") - 1),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "band_hash"),
    )
    a = bands.select("env", "band", "band_hash", F.col("bucket_id").alias("bucket_a"),
                     F.col("size").alias("size_a"))
    b = bands.select("env", "band", "band_hash", F.col("bucket_id").alias("bucket_b"),
                     F.col("size").alias("size_b"))
    return (
        a.join(b, ["env", "band", "band_hash"])
        .where(F.col("bucket_a") < F.col("bucket_b"))
        .where(F.least("size_a", "size_b") >= F.lit(cutoff) * F.greatest("size_a", "size_b"))
        .select("env", "bucket_a", "bucket_b")
        .distinct()
    )


def similar_pairs(members: DataFrame, cutoff: float = 0.5, hashes: int = 512, rows: int = 4,
                  keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Bucket pairs whose estimated Jaccard similarity is at least ``cutoff``.

    ``keep`` materializes the signature table, which the band self-join and
    the estimate read several times (see ``replay.Stash``).
    """
    sigs = signatures(members, hashes)
    if keep is not None:
        sigs = keep(sigs, "signatures")
    pairs = candidate_pairs(sigs, rows, cutoff)
    sa = sigs.select("env", F.col("bucket_id").alias("bucket_a"), F.col("sig").alias("sig_a"))
    sb = sigs.select("env", F.col("bucket_id").alias("bucket_b"), F.col("sig").alias("sig_b"))
    joined = pairs.join(sa, ["env", "bucket_a"]).join(sb, ["env", "bucket_b"])
    agree = F.size(F.filter(F.arrays_zip("sig_a", "sig_b"), lambda p: p["sig_a"] == p["sig_b"]))
    return (
        joined.select("env", "bucket_a", "bucket_b", (agree / F.lit(float(hashes))).alias("jaccard"))
        .where(F.col("jaccard") >= cutoff)
    )
