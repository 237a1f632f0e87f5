"""Jobs over the raw request log alone: loading, routing, cleaning, validation
and the operator reports built on them.

Every job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.functions import cleaning as C
from bucketry.operators import requests as R
from bucketry.operators import scans
from bucketry.session import new_run_dir
from bucketry.sources import snapshots
from bucketry.sources.tables import Tables

# Checking SQL (DuckDB, tables as views) for the jobs whose result plain SQL
# can state exactly; tests compare the jobs with them.

LOAD_REQUESTS_SQL = """
SELECT DISTINCT ON (seq) seq, ts AT TIME ZONE 'UTC' AS ts, action,
       params['bucket_id'] AS bucket_id_raw, params['isdev'] AS isdev_raw, payload
FROM action_requests
"""

ROUTE_BY_ENV_SQL = """
SELECT DISTINCT seq, CASE WHEN params['isdev'] = '1' THEN 'dev' ELSE 'prod' END AS env
FROM action_requests
"""

REDELIVERED_REQUESTS_SQL = """
SELECT seq, CAST(count(*) AS BIGINT) AS copies
FROM action_requests GROUP BY seq HAVING count(*) >= 2
"""

UNKNOWN_ACTION_TALLY_SQL = """
WITH r AS (SELECT DISTINCT seq, action FROM action_requests)
SELECT action, CAST(count(*) AS BIGINT) AS requests, min(seq) AS first_seq
FROM r WHERE lower(action) NOT IN ('bucket-add', 'bucket-delete', 'bucket-replace')
GROUP BY action
"""

LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM action_requests WHERE ts IS NOT NULL),
w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM r)
SELECT seq, ts AT TIME ZONE 'UTC' AS ts, prior AT TIME ZONE 'UTC' AS prior_max_ts,
       CAST(epoch_us(prior) - epoch_us(ts) AS BIGINT) AS lag_us
FROM w WHERE epoch_us(prior) - epoch_us(ts) > 60000000
"""


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log read with its declared schema, one row per seq."""
    return R.load_requests(Tables(spark, root).requests())


def route_by_env(spark: SparkSession, root: str) -> DataFrame:
    """Which environment's store each request targets."""
    raw = R.distinct_requests(Tables(spark, root).requests())
    return raw.select("seq", C.env_of("params").alias("env"))


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, de-duplicated lines of every request, before and after decoding."""
    return R.normalize_values(Tables(spark, root).requests())


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Resolved action, bucket id, env, status and error id per request."""
    return R.validate_requests(Tables(spark, root).requests())


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests with raw fields and error id, written as a quarantine
    table next to the accepted requests; returns the quarantine table."""
    checked = R.check_requests(R.distinct_requests(Tables(spark, root).requests()))
    run = new_run_dir(spark, "rejected_requests")
    snapshots.write_table(
        checked.where(F.col("status") == 1).select("seq", "ts", "action", "env", "bucket_id", "payload"),
        f"{run}/accepted",
    )
    snapshots.write_table(R.rejected_requests(checked), f"{run}/rejected")
    return spark.read.parquet(f"{run}/rejected")


def redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that arrived more than once, with their number of copies."""
    return (
        Tables(spark, root).requests()
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unknown_action_tally(spark: SparkSession, root: str) -> DataFrame:
    """Requests per unknown raw action text, with the first seq that used it."""
    raw = R.distinct_requests(Tables(spark, root).requests())
    return (
        raw.where(C.known_action("action").isNull())
        .groupBy("action")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("seq").alias("first_seq"))
    )


def decode_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Values that two or more distinct normalized lines of one request decode to.

    The values are grouped per request inside its row (no shuffle): the
    request's decoded values are sorted and equal neighbours counted.
    """
    raw = R.distinct_requests(Tables(spark, root).requests()).where(F.col("payload").isNotNull())
    decoded = F.filter(C.decoded_values(C.normalized_lines("payload")), lambda v: v.isNotNull())
    per_request = raw.select("seq", F.lower("action").alias("action"), decoded.alias("decoded"))
    exploded = per_request.where(F.size(F.array_distinct("decoded")) < F.size("decoded")).select(
        "seq", "action", F.explode("decoded").alias("bucket_value")
    )
    return (
        exploded.groupBy("seq", "action", "bucket_value")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )


def late_requests(spark: SparkSession, root: str, threshold_seconds: int = 60) -> DataFrame:
    """Requests whose ts lags more than ``threshold_seconds`` behind the largest
    ts of requests that arrived before them.

    The largest earlier ts is a running maximum over the whole log in seq
    order.  It is computed in seq ranges: each range's own running maximum,
    plus the maximum of all earlier ranges (a small carried table), so no task
    scans the whole log.
    """
    log = Tables(spark, root).requests()
    raw = R.distinct_requests(log).select("seq", "ts").where(F.col("ts").isNotNull())
    bounds = scans.chunk_bounds(log.select("seq"), "seq", scans.chunk_count(log.count()))
    part = scans.with_chunks(raw, "seq", bounds).withColumn("_us", F.unix_micros("ts"))
    inside = Window.partitionBy(scans.CHUNK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = part.withColumn("_prior", F.max("_us").over(inside))
    carry = (
        part.groupBy(scans.CHUNK)
        .agg(F.max("_us").alias("_chunk_max"))
        .select(
            scans.CHUNK,
            F.max("_chunk_max")
            .over(Window.orderBy(scans.CHUNK).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )
    prior = local.join(carry, scans.CHUNK).withColumn(
        "_prior_us", F.greatest("_prior", "_carry")
    )
    return prior.where(F.col("_prior_us") - F.col("_us") > threshold_seconds * 1_000_000).select(
        "seq",
        "ts",
        F.timestamp_micros("_prior_us").alias("prior_max_ts"),
        (F.col("_prior_us") - F.col("_us")).alias("lag_us"),
    )
