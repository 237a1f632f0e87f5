"""Jobs that read the stored membership for the buckets the log names, and
apply each bucket's first accepted add, delete or replace to it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry import schemas
from bucketry.functions import cleaning as C
from bucketry.operators import requests as R
from bucketry.operators import sets as S
from bucketry.operators.replay import Stash
from bucketry.session import new_run_dir
from bucketry.sources.tables import Tables

BUCKET = schemas.BUCKET_KEY

# Checking SQL (DuckDB, tables as views); tests compare the jobs with them.
_NAMED_BUCKETS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, action, params FROM action_requests),
n AS (
  SELECT CASE WHEN params['isdev'] = '1' THEN 'dev' ELSE 'prod' END AS env,
         CASE WHEN regexp_full_match(params['bucket_id'], '[+-]?[0-9]+')
              THEN try_cast(params['bucket_id'] AS BIGINT) END AS bucket_id
  FROM r WHERE lower(action) IN ('bucket-add', 'bucket-delete', 'bucket-replace'))
SELECT DISTINCT env, bucket_id FROM n WHERE bucket_id IS NOT NULL
"""

SCAN_BUCKETS_SQL = f"""
WITH named AS ({_NAMED_BUCKETS_SQL})
SELECT m.env, m.bucket_id, m.bucket_value FROM bucket_values m
WHERE (m.env, m.bucket_id) IN (SELECT (env, bucket_id) FROM named)
"""

BUCKET_COUNTS_SQL = f"""
WITH named AS ({_NAMED_BUCKETS_SQL}),
sizes AS (SELECT env, bucket_id, CAST(count(*) AS BIGINT) AS members FROM bucket_values GROUP BY ALL)
SELECT coalesce(s.env, n.env) AS env, coalesce(s.bucket_id, n.bucket_id) AS bucket_id,
       CAST(coalesce(s.members, 0) AS BIGINT) AS members
FROM sizes s FULL OUTER JOIN named n ON s.env = n.env AND s.bucket_id = n.bucket_id
"""


def _checked(tables: Tables) -> DataFrame:
    return R.check_requests(R.distinct_requests(tables.requests()))


def named_buckets(checked: DataFrame) -> DataFrame:
    """Distinct (env, bucket_id) of requests with a known action and a valid id."""
    return (
        checked.where(F.col("action").isNotNull() & F.col("bucket_id").isNotNull())
        .select(*BUCKET)
        .distinct()
    )


def scan_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Stored members of just the buckets the request log names.

    A semi join from members: the named-bucket list is the side adaptive
    execution may broadcast, so members are filtered where they are read.
    """
    t = Tables(spark, root)
    return S.scan_buckets(t.members(), named_buckets(_checked(t)))


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored member count of every stored or requested bucket (0 when empty)."""
    t = Tables(spark, root)
    return S.bucket_counts(t.members(), named_buckets(_checked(t)))


def _first_values(t: Tables, action: str) -> tuple[DataFrame, DataFrame]:
    """Validated requests and each bucket's first accepted ``action`` values.

    Both are log-sized and used several times, so they are written once to a
    run folder (which also cuts their lineage) and read back.
    """
    stash = Stash(new_run_dir(t.spark, f"first-{action}"))
    checked = stash(
        _checked(t).where((F.col("status") == 1) & (F.col("action") == action)).select(
            "seq", "ts", "action", "env", "bucket_id", "decoded", "status"
        ),
        "accepted",
    )
    values = stash(S.first_accepted(R.accepted_values(checked), action), "values")
    return checked, values


def bucket_add(spark: SparkSession, root: str) -> DataFrame:
    """Stored members plus each bucket's first accepted add."""
    t = Tables(spark, root)
    _, values = _first_values(t, C.ACTION_ADD)
    return S.bucket_add(t.members(), values)


def bucket_delete(spark: SparkSession, root: str) -> DataFrame:
    """Stored members minus each bucket's first accepted delete."""
    t = Tables(spark, root)
    _, values = _first_values(t, C.ACTION_DELETE)
    return S.bucket_delete(t.members(), values)


def bucket_replace(spark: SparkSession, root: str) -> DataFrame:
    """Stored members with each bucket's first accepted replace swapped in."""
    t = Tables(spark, root)
    _, values = _first_values(t, C.ACTION_REPLACE)
    return S.bucket_replace(t.members(), values)


def add_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted count, new size and submitted values of each bucket's first accepted add."""
    t = Tables(spark, root)
    checked, values = _first_values(t, C.ACTION_ADD)
    return S.add_receipts(t.members(), values, checked)


def delete_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Old size, removed rows and new size of each bucket's first accepted delete."""
    t = Tables(spark, root)
    _, values = _first_values(t, C.ACTION_DELETE)
    return S.delete_receipts(t.members(), values)


def replace_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Old size and new list size of each bucket's first accepted replace."""
    t = Tables(spark, root)
    _, values = _first_values(t, C.ACTION_REPLACE)
    return S.replace_receipts(t.members(), values)
