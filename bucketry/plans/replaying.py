"""Jobs that replay the request log against the stored membership.

``apply_log`` is the full job: it writes the new membership as a snapshot
(partitioned by env, marked complete last, never over its input), the
receipts table, the quarantine of failed requests, the eight counters and
one JSON envelope per request.  The other jobs reuse the same replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry import schemas
from bucketry.functions import cleaning as C
from bucketry.functions.envelopes import envelope
from bucketry.operators import audit
from bucketry.operators import counters as K
from bucketry.operators import requests as R
from bucketry.operators import scans
from bucketry.operators.replay import Replay, Stash, collated_replay_log, replay
from bucketry.session import new_run_dir
from bucketry.sources import snapshots
from bucketry.sources.tables import Tables

BUCKET = schemas.BUCKET_KEY
KEY = schemas.MEMBER_KEY


@dataclass
class LogApply:
    """Where one run of ``apply_log`` put its outputs."""

    run_dir: str
    replay: Replay

    @property
    def members_dir(self) -> str:
        return f"{self.run_dir}/members"

    @property
    def receipts_dir(self) -> str:
        return f"{self.run_dir}/receipts"


def start_replay(spark: SparkSession, members: DataFrame, raw: DataFrame, label: str) -> LogApply:
    """Validate and replay ``raw`` against ``members``, stashing intermediates in a new run folder."""
    run = new_run_dir(spark, label)
    rp = replay(members, R.check_requests(raw), stash=Stash(f"{run}/stage"))
    return LogApply(run, rp)


def write_outputs(job: LogApply, raw: DataFrame, outputs: tuple[str, ...]) -> None:
    """Write the chosen outputs of a replay to the job's run folder."""
    rp, run = job.replay, job.run_dir
    spark = raw.sparkSession
    if "members" in outputs:
        high = rp.checked.agg(F.max("seq")).first()[0]
        snapshots.write_snapshot(rp.members, job.members_dir, {"high_water_seq": high})
    if "receipts" in outputs or "counters" in outputs or "envelopes" in outputs:
        snapshots.write_table(rp.receipts, job.receipts_dir)
        receipts = spark.read.parquet(job.receipts_dir)
        if "counters" in outputs:
            snapshots.write_table(K.action_counters(receipts), f"{run}/counters")
        if "envelopes" in outputs:
            receipts.select(envelope().alias("value")).write.text(f"{run}/envelopes")
    if "rejected" in outputs:
        snapshots.write_table(R.rejected_requests(rp.checked), f"{run}/rejected")


ALL_OUTPUTS = ("members", "receipts", "rejected", "counters", "envelopes")


def apply_log(spark: SparkSession, members: DataFrame, raw: DataFrame,
              label: str = "apply_log", outputs: tuple[str, ...] = ALL_OUTPUTS) -> LogApply:
    """Replay a raw log against ``members`` and write the chosen outputs."""
    job = start_replay(spark, members, raw, label)
    write_outputs(job, raw, outputs)
    return job


def _receipt_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.RECEIPT_COLUMNS)


def apply_request_log(spark: SparkSession, root: str) -> DataFrame:
    """One receipt per request after replaying the whole log; all outputs written."""
    t = Tables(spark, root)
    job = apply_log(spark, t.members(), t.requests())
    return _receipt_columns(spark.read.parquet(job.receipts_dir))


def replay_final_members(spark: SparkSession, root: str) -> DataFrame:
    """Membership after the whole log, written as a complete snapshot and read back."""
    t = Tables(spark, root)
    job = apply_log(spark, t.members(), t.requests(), "replay_final_members", ("members",))
    return snapshots.read_snapshot(spark, job.members_dir)


def result_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One JSON response body per request, also written as a text log."""
    t = Tables(spark, root)
    job = apply_log(spark, t.members(), t.requests(), "result_envelopes", ("receipts", "envelopes"))
    receipts = spark.read.parquet(job.receipts_dir)
    return receipts.select("seq", "status", envelope().alias("body"))


def _endpoint_batch(spark: SparkSession, root: str, action: str, label: str) -> DataFrame:
    """Replay only the requests whose lower-cased action is ``action``.

    Writes the new snapshot and the endpoint's counters, returns its receipts.
    """
    t = Tables(spark, root)
    raw = t.requests().where(F.lower("action") == action)
    job = apply_log(spark, t.members(), raw, label, ("members", "receipts", "counters"))
    return spark.read.parquet(job.receipts_dir)


def add_endpoint_batch(spark: SparkSession, root: str) -> DataFrame:
    """Add requests served one after another, with a receipt each."""
    return _endpoint_batch(spark, root, C.ACTION_ADD, "add_endpoint_batch").select(
        "seq", "env", "bucket_id", "status", "new_values_count", "added_count", "added_values", "error_id"
    )


def delete_endpoint_batch(spark: SparkSession, root: str) -> DataFrame:
    """Delete requests served one after another, with a receipt each."""
    return _endpoint_batch(spark, root, C.ACTION_DELETE, "delete_endpoint_batch").select(
        "seq", "env", "bucket_id", "status", "old_values_count", "new_values_count", "deleted_count",
        "error_id",
    )


def replace_endpoint_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replace requests served one after another, with a receipt each."""
    return _endpoint_batch(spark, root, C.ACTION_REPLACE, "replace_endpoint_batch").select(
        "seq", "env", "bucket_id", "status", "old_values_count", "new_values_count", "error_id"
    )


def members_diff(spark: SparkSession, root: str) -> DataFrame:
    """Members the log added or removed, written as a change table."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "members_diff")
    path = f"{job.run_dir}/changes"
    snapshots.write_table(audit.members_diff(t.members(), job.replay), path)
    return spark.read.parquet(path)


def merge_member_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log's change table into the stored membership as a new snapshot."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "merge_member_changes")
    changes_dir = f"{job.run_dir}/changes"
    snapshots.write_table(audit.members_diff(t.members(), job.replay), changes_dir)
    merged = audit.merge_changes(t.members(), spark.read.parquet(changes_dir))
    snapshots.write_snapshot(merged, job.members_dir)
    return snapshots.read_snapshot(spark, job.members_dir)


def members_as_of(spark: SparkSession, root: str, cutoff_seq: int | None = None) -> DataFrame:
    """Membership after the requests with seq <= ``cutoff_seq`` (default: the median seq)."""
    t = Tables(spark, root)
    raw = t.requests()
    if cutoff_seq is None:
        seqs = raw.select("seq").distinct()
        n = seqs.count()
        cutoff_seq = scans.kth_smallest(seqs, "seq", (n + 1) // 2) if n else None
    if cutoff_seq is not None:
        raw = raw.where(F.col("seq") <= F.lit(cutoff_seq))
    job = apply_log(spark, t.members(), raw, "members_as_of", ("members",))
    return snapshots.read_snapshot(spark, job.members_dir)


def member_provenance(spark: SparkSession, root: str) -> DataFrame:
    """For every final member, the last request that inserted it (null if none)."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "member_provenance")
    return audit.member_provenance(job.replay)


def flapping_values(spark: SparkSession, root: str) -> DataFrame:
    """Members the log both inserted and removed."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "flapping_values")
    return audit.flapping_values(t.members(), job.replay)


def blank_value_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Final buckets holding the empty-string value."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "blank_value_buckets")
    return audit.blank_value_buckets(job.replay.members)


def bucket_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per touched bucket: requests, failures, first/last ts, size before and after."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "bucket_activity_summary")
    return audit.bucket_activity(t.members(), job.replay)


def daily_bucket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket and day it changed: its size after that day's last change."""
    t = Tables(spark, root)
    job = apply_log(spark, t.members(), t.requests(), "daily_bucket_sizes", ("receipts",))
    return audit.daily_sizes(spark.read.parquet(job.receipts_dir))


def bucket_size_history(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted request with its bucket's size before and after it: a
    per-change series of each list's size, finer than the daily one."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "bucket_size_history")
    return audit.size_history(job.replay)


def stale_dev_copies(spark: SparkSession, root: str) -> DataFrame:
    """Dev copies that fell behind their prod original during the log, to warn
    before trusting tests run against dev."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "stale_dev_copies")
    return audit.stale_dev_copies(job.replay)


def requests_to_unknown_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests naming a bucket that has no stored rows."""
    t = Tables(spark, root)
    checked = R.check_requests(R.distinct_requests(t.requests()))
    stored = t.members().groupBy(*BUCKET).agg(F.lit(1).alias("_n")).select(*BUCKET)
    return (
        checked.where(F.col("status") == 1)
        .join(stored, BUCKET, "left_anti")
        .select("seq", "action", "env", "bucket_id", "bucket_id_raw")
    )


def collated_replay(spark: SparkSession, root: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Membership after replaying the log as a case- and accent-insensitive
    store would (the collation is a parameter), written as a snapshot."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "collated_replay")
    rp = collated_replay_log(t.members(), t.requests(), collation, stash=Stash(f"{run}/stage"))
    plain = rp.members.withColumn("bucket_value", F.col("bucket_value").cast("string"))
    snapshots.write_snapshot(plain, f"{run}/members", {"collation": collation})
    return snapshots.read_snapshot(spark, f"{run}/members")
