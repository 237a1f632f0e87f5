"""Jobs that maintain a stored membership: patch it, record its history, compact
its log, repair wiped buckets, promote dev copies, and take all intakes at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry import schemas
from bucketry.operators import audit, scans, upkeep
from bucketry.operators import counters as K
from bucketry.operators import requests as R
from bucketry.operators.replay import Stash
from bucketry.operators.sets import bucket_list
from bucketry.plans.replaying import start_replay
from bucketry.session import new_run_dir
from bucketry.sources import feed as FD
from bucketry.sources import list_files as LF
from bucketry.sources import snapshots
from bucketry.sources.parts import PartStore
from bucketry.sources.tables import Tables

BUCKET = schemas.BUCKET_KEY
KEY = schemas.MEMBER_KEY
REQUEST_COLUMNS = [f.name for f in schemas.REQUESTS.fields]


def patch_store(store: PartStore, members: DataFrame, raw: DataFrame) -> DataFrame:
    """Replay ``raw`` on ``members``, which ``store`` holds, and swap the changed buckets into it.

    Returns the whole content of each changed bucket; one that ends empty has a
    single row with a null value.
    """
    spark = raw.sparkSession
    job = start_replay(spark, members, raw, "patch_changed_buckets")
    changed = bucket_list(audit.members_diff(members, job.replay))
    path = f"{job.run_dir}/changed"
    snapshots.write_table(job.replay.members.join(changed, BUCKET, "left_semi").select(*KEY), path)
    content = spark.read.schema(schemas.MEMBERS).parquet(path).select(*KEY)
    store.swap(changed, content)
    emptied = changed.join(content.select(*BUCKET).distinct(), BUCKET, "left_anti")
    return content.unionByName(emptied, allowMissingColumns=True)


def patch_changed_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The new content of just the buckets that the log changed, swapped into a stored copy."""
    t = Tables(spark, root)
    store = PartStore(spark, new_run_dir(spark, "membership-store"))
    store.create(t.members())
    return patch_store(store, t.members(), t.requests())


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    """From when until when each value was in its bucket, to read any past state without a replay."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "membership_history")
    history = upkeep.membership_history(t.members(), job.replay, Stash(f"{job.run_dir}/history-stage"))
    snapshots.write_table(history, f"{job.run_dir}/history")
    return spark.read.schema(history.schema).parquet(f"{job.run_dir}/history")


def compact_request_log(spark: SparkSession, root: str) -> DataFrame:
    """The log's net effect per bucket, to bring another copy of the store up to date."""
    checked = R.check_requests(R.distinct_requests(Tables(spark, root).requests()))
    return upkeep.compact_log(R.accepted_values(checked), Stash(new_run_dir(spark, "compact_request_log")))


def net_effects(spark: SparkSession, log: DataFrame, cuts: list[int], folder: str) -> list[DataFrame]:
    """The net effect of each slice of ``log`` that ends at one of ``cuts`` (seqs, ascending).

    Effects are stored below ``folder``, and a slice that is there already is
    read instead of its requests.
    """
    effects = []
    for low, high in zip([None, *cuts], cuts):
        pointer = f"{folder}/{'start' if low is None else low}_{high}.txt"
        if not snapshots.exists(spark, pointer):
            part = log.where(F.col("seq") <= high)
            part = part if low is None else part.where(F.col("seq") > low)
            values = R.accepted_values(R.check_requests(R.distinct_requests(part)))
            path = new_run_dir(spark, "net-effects")
            snapshots.write_table(upkeep.compact_log(values, Stash(f"{path}/stage")), f"{path}/effect")
            snapshots.publish_text_file(spark, pointer, f"{path}/effect")
        effects.append(spark.read.schema(EFFECT).parquet(snapshots.read_text_file(spark, pointer)))
    return effects


EFFECT = "env string, bucket_id bigint, bucket_value string, action string"


def catch_up_store_copies(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """What copies of the store must apply that have everything before a slice of the log.

    The log is cut into slices with equal numbers of requests.  From the last
    one backwards, each slice's effect joins that of all later ones.
    """
    run = new_run_dir(spark, "catch_up_store_copies")
    log = Tables(spark, root).requests()
    seqs = log.select("seq").distinct()
    n = seqs.count()
    cuts = [scans.kth_smallest(seqs, "seq", k * n // slices) if k * n // slices else None for k in range(1, slices + 1)]
    effects = iter(reversed(net_effects(spark, log, sorted({c for c in cuts if c is not None}), f"{run}/slices")))
    rest, found = None, spark.createDataFrame([], f"from_slice int, {EFFECT}")
    for k in range(slices, 0, -1):
        empty = cuts[k - 1] is None or k > 1 and cuts[k - 1] == cuts[k - 2]
        if not empty:
            both = next(effects).withColumn("seq", F.lit(1))
            if rest is not None:
                both = both.unionByName(rest.withColumn("seq", F.lit(2)))
            rest = upkeep.compact_log(both, Stash(f"{run}/from-{k}")).select("env", "bucket_id", "bucket_value", "action")
        if rest is not None:
            found = found.unionByName(rest.withColumn("from_slice", F.lit(k)))
    return found


def salvage_refused_lists(spark: SparkSession, root: str) -> DataFrame:
    """What to put in and take out so that lists refused for a few bad lines still take effect."""
    t = Tables(spark, root)
    checked = R.check_requests(R.distinct_requests(t.requests()))
    return upkeep.salvage_refused_lists(t.members(), checked, new_run_dir(spark, "salvage_refused_lists"))


def removed_but_still_listed(spark: SparkSession, root: str) -> DataFrame:
    """Values that the log took off some bucket while others of the same environment hold them."""
    t = Tables(spark, root)
    job = start_replay(spark, t.members(), t.requests(), "removed_but_still_listed")
    removed = audit.members_diff(t.members(), job.replay).where("change = 'removed'")
    return upkeep.removed_but_still_listed(removed, job.replay.members)


def undo_wiping_replaces(spark: SparkSession, root: str) -> DataFrame:
    """What to put back and take out to repair buckets that an empty replace wiped."""
    t = Tables(spark, root)
    checked = R.check_requests(R.distinct_requests(t.requests()))
    return upkeep.undo_wiping_replaces(t.members(), checked, new_run_dir(spark, "undo_wiping_replaces"))


def promote_dev_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Requests that bring each prod bucket to the content of its tested dev copy."""
    keep = Stash(new_run_dir(spark, "promote_dev_buckets"))
    return upkeep.promotion_requests(Tables(spark, root).members(), keep)


def apply_all_intakes(members: DataFrame, log: DataFrame, feed: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Membership after the request log and the JSON feed, in seq order, and then the list files.

    Where the log and the feed hold the same seq, the log's request counts.
    The new ``folder`` gets the snapshot (``members``), a receipt per request and
    accepted file with its source (``receipts``), failed requests (``rejected``),
    the eight ``counters``, bad messages (``quarantine``) and ``rejected_files``.
    """
    spark, keep = members.sparkSession, Stash(f"{folder}/stage")
    snapshots.write_table(FD.quarantine(feed), f"{folder}/quarantine")
    snapshots.write_table(LF.rejected_files(files), f"{folder}/rejected_files")
    sent = FD.typed_requests(feed).select(*REQUEST_COLUMNS).join(log.select("seq").distinct(), "seq", "left_anti")
    received = log.select(*REQUEST_COLUMNS, F.lit("log").alias("source")).unionByName(
        keep(sent, "sent").withColumn("source", F.lit("feed"))).withColumn("path", F.lit(None).cast("string"))
    uploaded = keep(LF.as_requests(LF.accepted_files(files)), "uploaded").withColumn("source", F.lit("file"))
    # Files have numbers of their own, so they are replayed on the requests' result.
    receipts, rejected = [], []
    for requests in (received, uploaded):
        job = start_replay(spark, members, requests.select(*REQUEST_COLUMNS), "update_from_all_intakes")
        members = job.replay.members
        sources = requests.select("seq", "source", "path").dropDuplicates(["seq"])
        receipts.append(job.replay.receipts.join(sources, "seq"))
        rejected.append(R.rejected_requests(job.replay.checked).join(sources, "seq"))
    snapshots.write_table(receipts[0].unionByName(receipts[1]), f"{folder}/receipts")
    snapshots.write_table(rejected[0].unionByName(rejected[1]), f"{folder}/rejected")
    snapshots.write_table(K.action_counters(spark.read.parquet(f"{folder}/receipts")), f"{folder}/counters")
    snapshots.write_snapshot(members, f"{folder}/members")
    return snapshots.read_snapshot(spark, f"{folder}/members")


def update_from_all_intakes(spark: SparkSession, root: str) -> DataFrame:
    """The stored membership brought up to date from the request log, the JSON feed and the list files."""
    t = Tables(spark, root)
    folder = new_run_dir(spark, "update_from_all_intakes")
    return apply_all_intakes(t.members(), t.requests(), t.request_feed(), t.list_files(), folder)
