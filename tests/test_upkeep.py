"""Maintenance jobs over the smallest table folder, against the sequential model."""

from __future__ import annotations

import datetime as dt

import pytest
from bucketry.plans import upkeep as jobs
from bucketry.session import new_run_dir

from . import model
from .conftest import data_dir, rows

MEMBERS = "env string, bucket_id bigint, bucket_value string"
REQUESTS = "seq bigint, ts timestamp, action string, params map<string,string>, payload string"

# Made-up requests on two small buckets: a value that comes and goes, replaces
# with and without it, a wiping replace and a bucket that is deleted empty.
STORED = {("prod", 1, "a"), ("prod", 1, "b"), ("dev", 1, "a"), ("dev", 1, "C d"), ("prod", 2, "x"), ("prod", 3, "y")}
LOG = [
    (1, "bucket-delete", {"bucket_id": "1"}, "a\nq"),
    (2, "bucket-add", {"bucket_id": "1"}, "a\nn"),
    (3, "bucket-replace", {"bucket_id": "1"}, "a\nm"),
    (4, "bucket-replace", {"bucket_id": "1"}, "m\nb"),
    (5, "bucket-add", {"bucket_id": "1"}, "a"),
    (6, "bucket-replace", {"bucket_id": "2"}, ""),
    (7, "bucket-add", {"bucket_id": "2"}, "z"),
    (8, "bucket-delete", {"bucket_id": "3"}, "y"),
    (9, "bucket-replace", {"bucket_id": "4"}, "k"),
    (10, "bucket-delete", {"bucket_id": "4"}, "k"),
    (11, "bucket-add", {"bucket_id": "nine"}, "k"),
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(sorted(STORED), MEMBERS)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([(s, None, a, p, x) for s, a, p, x in LOG], REQUESTS)


@pytest.fixture(scope="module")
def world(spark):
    root = data_dir("sf0.001")
    members = {tuple(r) for r in spark.read.parquet(f"{root}/bucket_values.parquet").collect()}
    raw = spark.read.parquet(f"{root}/action_requests.parquet").select("seq", "action", "params", "payload")
    log = [tuple(r) for r in raw.collect()]
    return root, members, log


def stays(members, log):
    """(env, bucket_id, value, from_seq, to_seq) from the model's states, one request at a time."""
    history: list = []
    final, _ = model.replay(members, log, history)
    since = {key: None for key in members}
    done = []
    for seq, env, bucket, _, before, after in history:
        done += [(env, bucket, v, since.pop((env, bucket, v)), seq) for v in before - after]
        since.update({(env, bucket, v): seq for v in after - before})
    assert set(since) == final
    return sorted(done + [(*key, seq, None) for key, seq in since.items()], key=repr)


def test_history_of_the_whole_log(spark, world):
    root, members, log = world
    got = jobs.membership_history(spark, root)
    assert rows(got, ["env", "bucket_id", "bucket_value", "from_seq", "to_seq"]) == stays(members, log)
    ts = {r["seq"]: r["ts"] for r in spark.read.parquet(f"{root}/action_requests.parquet").select("seq", "ts").collect()}
    assert all(r["from_ts"] == ts.get(r["from_seq"]) and r["to_ts"] == ts.get(r["to_seq"]) for r in got.collect())


def apply_compacted(members, compacted):
    swapped = {(e, b) for e, b, _, action in compacted if action == "bucket-replace"}
    result = {m for m in members if m[:2] not in swapped} - {
        (e, b, v) for e, b, v, action in compacted if action == "bucket-delete"}
    return result | {(e, b, v) for e, b, v, action in compacted if action != "bucket-delete" and v is not None}


def test_compacted_log_has_the_effect_of_the_log_on_any_membership(spark, world):
    root, members, log = world
    compacted = rows(jobs.compact_request_log(spark, root))
    assert len({r[:3] for r in compacted}) == len(compacted)
    for start in (members, set(), {(e, b, v + "!") for e, b, v in members} | set(list(members)[::2])):
        assert apply_compacted(start, compacted) == model.replay(start, log)[0]


def test_stored_slices_are_used_again(spark, log):
    folder = new_run_dir(spark, "stored-slices")
    first = [rows(e) for e in jobs.net_effects(spark, log, [5, 11], folder)]
    changed = log.where("seq > 5")  # without the first slice's requests
    assert [rows(e) for e in jobs.net_effects(spark, changed, [5, 11], folder)] == first


def test_copies_catch_up_from_any_slice(spark, world):
    root, members, log = world
    found, final = jobs.catch_up_store_copies(spark, root).collect(), model.replay(members, log)[0]
    seqs = sorted({r[0] for r in log})
    for k in range(1, 5):
        known = set(seqs[:(k - 1) * len(seqs) // 4])
        copy = model.replay(members, [r for r in log if r[0] in known])[0]
        assert apply_compacted(copy, [tuple(r)[1:] for r in found if r["from_slice"] == k]) == final


def test_no_repairs_without_wiping_replaces(spark, world):
    assert jobs.undo_wiping_replaces(spark, world[0]).isEmpty()


def test_promotion_makes_prod_equal_to_dev(spark, world):
    root, members, _ = world
    got = jobs.promote_dev_buckets(spark, root).collect()
    log = [(i, r["action"], {"bucket_id": str(r["bucket_id"])}, r["payload"]) for i, r in enumerate(got)]
    final, receipts = model.replay(members, log)
    assert got and all(r["status"] == 1 for r in receipts.values())
    assert all(len(model.normalized(r["payload"])) == r["value_count"] for r in got)
    content = lambda rows, env, bucket: {v for e, b, v in rows if (e, b) == (env, bucket)}
    for bucket in {b for e, b, _ in members if e == "dev"} & {b for e, b, _ in members if e == "prod"}:
        assert content(final, "prod", bucket) == content(members, "dev", bucket)


def test_patched_buckets_of_the_whole_log(spark, world):
    root, members, log = world
    got = rows(jobs.patch_changed_buckets(spark, root))
    named = {r[:2] for r in got}
    final = model.replay(members, log)[0]
    assert named == {m[:2] for m in members ^ final}
    assert {m for m in members if m[:2] not in named} | {r for r in got if r[2] is not None} == final
