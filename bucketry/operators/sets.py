"""Set actions applied to many buckets at once, one request per bucket.

``values`` frames hold one row per (request, distinct decoded value) with the
request's ``seq, env, bucket_id`` (see ``requests.accepted_values``), and at
most one request per bucket.  Stored members are cut by bucket first, against a
bucket list that is written beforehand: Spark then knows its size and
broadcasts it when it is small, so members of other buckets are not shuffled.
Only the named buckets' members meet values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry import schemas
from bucketry.session import new_run_dir

BUCKET = schemas.BUCKET_KEY
KEY = schemas.MEMBER_KEY


def bucket_list(rows: DataFrame) -> DataFrame:
    """The distinct buckets of ``rows``, written to the run folder and read back."""
    path = new_run_dir(rows.sparkSession, "bucket-lists")
    buckets = rows.select(*BUCKET).distinct()
    buckets.write.parquet(path)
    return rows.sparkSession.read.schema(buckets.schema).parquet(path)


def without_values(members: DataFrame, buckets: DataFrame, values: DataFrame) -> DataFrame:
    """Members minus ``values`` (keys), which all lie in ``buckets``.

    Members of other buckets pass by the value-level join.
    """
    members = members.select(*KEY)
    named = members.join(buckets, BUCKET, "left_semi").join(values.select(*KEY), KEY, "left_anti")
    return members.join(buckets, BUCKET, "left_anti").unionByName(named)


def first_accepted(values: DataFrame, action: str) -> DataFrame:
    """Keep the values of each bucket's accepted ``action`` request with the smallest seq.

    The minimum is a partial aggregate, so a hot bucket costs one row per task.
    """
    of_action = values.where(F.col("action") == action)
    firsts = of_action.groupBy(*BUCKET).agg(F.min("seq").alias("seq"))
    return of_action.join(firsts, [*BUCKET, "seq"], "left_semi")


def scan_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Stored members of just the given (env, bucket_id) buckets.

    A semi join from members: the bucket list is the side Spark may broadcast,
    so members are filtered where they are read and never shuffled for it.
    """
    return members.join(bucket_list(buckets), BUCKET, "left_semi")


def bucket_counts(members: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Member count per stored bucket, plus 0 for requested buckets without rows."""
    sizes = bucket_sizes(members)
    if buckets is None:
        return sizes
    return sizes.join(buckets.select(*BUCKET).distinct(), BUCKET, "full").select(
        *BUCKET, F.coalesce("members", F.lit(0).cast("long")).alias("members")
    )


def stored_matches(members: DataFrame, values: DataFrame) -> DataFrame:
    """Stored members whose key some value names (a semi join from members).

    Members are first cut to the named buckets (a bucket-level list that
    stays small enough to broadcast), so a key-level shuffle, if the values
    are too many to broadcast, only ever moves those buckets' members.
    """
    named = members.join(bucket_list(values), BUCKET, "left_semi")
    return named.join(values.select(*KEY).distinct(), KEY, "left_semi")


def bucket_add(members: DataFrame, values: DataFrame) -> DataFrame:
    """Members plus every value not yet in its bucket; idempotent."""
    fresh = values.select(*KEY).distinct().join(stored_matches(members, values), KEY, "left_anti")
    return members.select(*KEY).unionByName(fresh)


def bucket_delete(members: DataFrame, values: DataFrame) -> DataFrame:
    """Members minus the listed values; absent values change nothing."""
    return without_values(members, bucket_list(values), values)


def bucket_replace(members: DataFrame, values: DataFrame) -> DataFrame:
    """Each named bucket becomes exactly its values; other buckets stay."""
    named = bucket_list(values)
    kept = members.select(*KEY).join(named, BUCKET, "left_anti")
    return kept.unionByName(values.select(*KEY).distinct())


def bucket_sizes(members: DataFrame) -> DataFrame:
    """Stored member count per bucket (``members``)."""
    return members.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("members"))


def _request_sizes(members: DataFrame, values: DataFrame) -> DataFrame:
    """Per request: stored size of its bucket and how many of its values are stored."""
    requests = values.select("seq", *BUCKET).distinct()
    sizes = requests.join(bucket_sizes(members), BUCKET, "left").select(
        "seq", *BUCKET, F.coalesce("members", F.lit(0).cast("long")).alias("old_size")
    )
    hits = (
        values.join(stored_matches(members, values), KEY, "left_semi")
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    listed = values.groupBy("seq").agg(F.count(F.lit(1)).alias("listed"))
    return (
        sizes.join(listed, "seq")
        .join(hits, "seq", "left")
        .withColumn("hits", F.coalesce("hits", F.lit(0).cast("long")))
    )


def add_receipts(members: DataFrame, values: DataFrame, lists: DataFrame) -> DataFrame:
    """Inserted count, size after, and every submitted value (sorted, repeats kept).

    ``lists`` holds ``seq`` and ``decoded`` (the request's decoded lines).
    """
    sizes = _request_sizes(members, values)
    return sizes.join(lists.select("seq", "decoded"), "seq").select(
        "seq", *BUCKET,
        (F.col("listed") - F.col("hits")).alias("added_count"),
        (F.col("old_size") + F.col("listed") - F.col("hits")).alias("new_values_count"),
        F.sort_array("decoded").alias("added_values"),
    )


def delete_receipts(members: DataFrame, values: DataFrame) -> DataFrame:
    """Size before, rows really removed and size after."""
    sizes = _request_sizes(members, values)
    return sizes.select(
        "seq", *BUCKET,
        F.col("old_size").alias("old_values_count"),
        (F.col("old_size") - F.col("hits")).alias("new_values_count"),
        F.col("hits").alias("deleted_count"),
    )


def replace_receipts(members: DataFrame, values: DataFrame) -> DataFrame:
    """Size before and the size of the new list."""
    sizes = _request_sizes(members, values)
    return sizes.select(
        "seq", *BUCKET,
        F.col("old_size").alias("old_values_count"),
        F.col("listed").alias("new_values_count"),
    )
