"""Every job over the smallest table folder, against brute force in Python.

The expected results are computed here from the same rows with the
sequential model, one request at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from bucketry.plans import intake, membership, replaying

from . import model
from .conftest import data_dir, rows

ROOT_NAME = "sf0.001"


@pytest.fixture(scope="module")
def world(spark):
    root = data_dir(ROOT_NAME)
    members = {tuple(r) for r in spark.read.parquet(f"{root}/bucket_values.parquet").collect()}
    raw = [
        (r["seq"], r["ts"], r["action"], r["params"], r["payload"])
        for r in spark.read.parquet(f"{root}/action_requests.parquet").collect()
    ]
    first = {}
    for row in raw:
        first.setdefault(row[0], row)
    log = [(s, a, p, x) for s, _, a, p, x in first.values()]
    history: list = []
    final, receipts = model.replay(members, log, history)
    checks = {s: model.check(a, p or {}, x) for s, a, p, x in log}
    ts = {s: row[1] for s, row in first.items()}
    return {
        "root": root, "members": members, "raw": raw, "first": first, "log": log,
        "final": final, "receipts": receipts, "history": history, "checks": checks, "ts": ts,
    }


def _sizes(members):
    sizes = Counter((e, b) for e, b, _ in members)
    return sizes


# ---- intake ------------------------------------------------------------------

def test_load_and_route(spark, world):
    got = {r["seq"]: r for r in intake.load_requests(spark, world["root"]).collect()}
    assert set(got) == set(world["first"])
    for seq, (_, ts, action, params, payload) in world["first"].items():
        assert got[seq]["action"] == action and got[seq]["payload"] == payload
        assert got[seq]["bucket_id_raw"] == (params or {}).get("bucket_id")
        assert got[seq]["isdev_raw"] == (params or {}).get("isdev")
    env = dict(rows(intake.route_by_env(spark, world["root"])))
    assert env == {s: world["checks"][s]["env"] for s in world["first"]}


def test_validate_and_normalize(spark, world):
    got = {r["seq"]: r for r in intake.validate_requests(spark, world["root"]).collect()}
    for seq, c in world["checks"].items():
        for k in ("action", "env", "bucket_id", "status", "error_id"):
            assert got[seq][k] == c[k], (seq, k)
    norm = rows(intake.normalize_values(spark, world["root"]), ["seq", "normalized", "bucket_value"])
    expected = sorted(
        ((s, line, model.form_decode(line)) for s, _, _, x in world["log"] if x is not None
         for line in model.normalized(x)),
        key=repr,
    )
    assert norm == expected


def test_rejected_redelivered_unknown(spark, world):
    rejected = {r["seq"]: r["error_id"] for r in intake.rejected_requests(spark, world["root"]).collect()}
    assert rejected == {s: c["error_id"] for s, c in world["checks"].items() if c["status"] == 0}
    copies = Counter(r[0] for r in world["raw"])
    assert dict(rows(intake.redelivered_requests(spark, world["root"]))) == {
        s: n for s, n in copies.items() if n > 1
    }
    tally = {r["action"]: (r["requests"], r["first_seq"])
             for r in intake.unknown_action_tally(spark, world["root"]).collect()}
    expected = defaultdict(list)
    for s, a, _, _ in world["log"]:
        if world["checks"][s]["action"] is None:
            expected[a].append(s)
    assert tally == {a: (len(v), min(v)) for a, v in expected.items()}


def test_decode_collisions(spark, world):
    got = rows(intake.decode_collisions(spark, world["root"]), ["seq", "action", "bucket_value", "lines"])
    expected = []
    for s, a, _, x in world["log"]:
        if x is None:
            continue
        counts = Counter(v for v in (model.form_decode(line) for line in model.normalized(x)) if v is not None)
        expected += [(s, a.lower(), v, n) for v, n in counts.items() if n >= 2]
    assert got == sorted(expected, key=repr)


def test_late_requests(spark, world):
    got = {r["seq"]: r["lag_us"] for r in intake.late_requests(spark, world["root"]).collect()}
    expected, prior = {}, None
    for s in sorted(world["first"]):
        ts = world["ts"][s]
        if ts is None:
            continue
        if prior is not None and (prior - ts) > dt.timedelta(seconds=60):
            expected[s] = (prior - ts) // dt.timedelta(microseconds=1)
        prior = ts if prior is None else max(prior, ts)
    assert got == expected


# ---- first accepted request per bucket -----------------------------------------

def _first_per_bucket(world, action):
    firsts = {}
    for s in sorted(world["checks"]):
        c = world["checks"][s]
        if c["status"] == 1 and c["action"] == action:
            firsts.setdefault((c["env"], c["bucket_id"]), s)
    return firsts


@pytest.mark.parametrize("action", [model.ADD, model.DELETE, model.REPLACE])
def test_first_accepted_actions(spark, world, action):
    firsts = _first_per_bucket(world, action)
    buckets = defaultdict(set)
    for e, b, v in world["members"]:
        buckets[(e, b)].add(v)
    expected_receipts = {}
    for key, s in firsts.items():
        values = set(world["checks"][s]["decoded"])
        before = set(buckets[key])
        if action == model.ADD:
            buckets[key] = before | values
            expected_receipts[s] = (len(values - before), len(before | values),
                                    sorted(world["checks"][s]["decoded"]))
        elif action == model.DELETE:
            buckets[key] = before - values
            expected_receipts[s] = (len(before), len(before) - len(before & values), len(before & values))
        else:
            buckets[key] = values
            expected_receipts[s] = (len(before), len(world["checks"][s]["decoded"]))
    expected = {(e, b, v) for (e, b), vs in buckets.items() for v in vs}
    job = {model.ADD: membership.bucket_add, model.DELETE: membership.bucket_delete,
           model.REPLACE: membership.bucket_replace}[action]
    out = job(spark, world["root"])
    assert {tuple(r) for r in out.collect()} == expected and out.count() == len(expected)
    rec_job = {model.ADD: membership.add_receipts, model.DELETE: membership.delete_receipts,
               model.REPLACE: membership.replace_receipts}[action]
    got = {r["seq"]: tuple(r)[3:] for r in rec_job(spark, world["root"]).collect()}
    assert got == {s: tuple(v) for s, v in expected_receipts.items()}


def test_scan_and_counts(spark, world):
    named = {(c["env"], c["bucket_id"]) for c in world["checks"].values()
             if c["action"] is not None and c["bucket_id"] is not None}
    scanned = rows(membership.scan_buckets(spark, world["root"]))
    assert scanned == sorted((m for m in world["members"] if (m[0], m[1]) in named), key=repr)
    sizes = _sizes(world["members"])
    counts = {(r["env"], r["bucket_id"]): r["members"] for r in membership.bucket_counts(spark, world["root"]).collect()}
    assert counts == {k: sizes.get(k, 0) for k in set(sizes) | named}


# ---- replay-based jobs -----------------------------------------------------------

def test_apply_log_and_envelopes(spark, world):
    receipts = {r["seq"]: r for r in replaying.apply_request_log(spark, world["root"]).collect()}
    for seq, expected in world["receipts"].items():
        for k, v in expected.items():
            assert receipts[seq][k] == v, (seq, k)
        assert receipts[seq]["ts"] == world["ts"][seq]
    bodies = {r["seq"]: json.loads(r["body"]) for r in replaying.result_envelopes(spark, world["root"]).collect()}
    for seq, e in world["receipts"].items():
        body = bodies[seq]
        assert body["status"] == e["status"]
        if e["status"] == 0:
            assert list(body) == ["status", "errorId", "errorMsg"] and body["errorId"] == e["error_id"]
        elif e["action"] == model.ADD:
            assert body["data"] == {"bucketId": e["bucket_id"], "addedCount": e["added_count"],
                                    "totalCount": e["new_values_count"], "addedValues": e["added_values"]}
        elif e["action"] == model.DELETE:
            assert list(body["data"]) == ["bucketId", "oldValuesCount", "newValuesCount", "deletedCount"]
        else:
            assert body["data"] == {"bucketId": e["bucket_id"], "oldValuesCount": e["old_values_count"],
                                    "newValuesCount": e["new_values_count"]}


def test_final_members_diff_and_merge(spark, world):
    final = replaying.replay_final_members(spark, world["root"])
    assert {tuple(r) for r in final.collect()} == world["final"] and final.count() == len(world["final"])
    diff = {(r[0], r[1], r[2]): r[3] for r in replaying.members_diff(spark, world["root"]).collect()}
    expected = {m: "added" for m in world["final"] - world["members"]}
    expected.update({m: "removed" for m in world["members"] - world["final"]})
    assert diff == expected
    merged = replaying.merge_member_changes(spark, world["root"])
    assert {tuple(r) for r in merged.collect()} == world["final"] and merged.count() == len(world["final"])


def test_members_as_of_median(spark, world):
    seqs = sorted(world["first"])
    cutoff = seqs[math.ceil(len(seqs) / 2) - 1]
    expected, _ = model.replay(world["members"], [x for x in world["log"] if x[0] <= cutoff])
    got = replaying.members_as_of(spark, world["root"])
    assert {tuple(r) for r in got.collect()} == expected


def test_provenance_and_flapping(spark, world):
    last_insert, ins, rem = {}, Counter(), Counter()
    for seq, env, bid, action, before, after in world["history"]:
        inserted = (after - before) if action != model.REPLACE else after
        for v in inserted:
            last_insert[(env, bid, v)] = seq
        for v in after - before:
            ins[(env, bid, v)] += 1
        for v in before - after:
            rem[(env, bid, v)] += 1
    prov = {(r[0], r[1], r[2]): r[3] for r in replaying.member_provenance(spark, world["root"]).collect()}
    assert prov == {m: last_insert.get(m) for m in world["final"]}
    flap = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in replaying.flapping_values(spark, world["root"]).collect()}
    assert flap == {k: (ins[k], rem[k], k in world["final"]) for k in ins if rem[k] > 0}


def test_bucket_summaries(spark, world):
    sizes_after = _sizes(world["final"])
    blank = {(r[0], r[1]): (r[2], r[3]) for r in replaying.blank_value_buckets(spark, world["root"]).collect()}
    assert blank == {(e, b): (sizes_after[(e, b)], sizes_after[(e, b)] == 1) for e, b, v in world["final"] if v == ""}
    sizes_before = _sizes(world["members"])
    per = defaultdict(list)
    for s, c in world["checks"].items():
        if c["action"] is not None and c["bucket_id"] is not None:
            per[(c["env"], c["bucket_id"])].append(s)
    got = {(r["env"], r["bucket_id"]): r for r in replaying.bucket_activity_summary(spark, world["root"]).collect()}
    assert set(got) == set(per)
    for key, seqs in per.items():
        stamps = [world["ts"][s] for s in seqs if world["ts"][s] is not None]
        r = got[key]
        assert (r["requests"], r["failed"]) == (len(seqs), sum(world["checks"][s]["status"] == 0 for s in seqs))
        assert (r["first_ts"], r["last_ts"]) == ((min(stamps), max(stamps)) if stamps else (None, None))
        assert (r["size_before"], r["size_after"]) == (sizes_before.get(key, 0), sizes_after.get(key, 0))


def test_daily_sizes_and_unknown_buckets(spark, world):
    expected = {}
    for s in sorted(world["receipts"]):
        e, ts = world["receipts"][s], world["ts"][s]
        if e["status"] == 1 and ts is not None:
            key = (e["env"], e["bucket_id"], ts.date())
            size, n = expected.get(key, (None, 0))
            expected[key] = (e["new_values_count"], n + 1)
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in replaying.daily_bucket_sizes(spark, world["root"]).collect()}
    assert got == expected
    stored = {(e, b) for e, b, _ in world["members"]}
    unknown = {r["seq"] for r in replaying.requests_to_unknown_buckets(spark, world["root"]).collect()}
    assert unknown == {s for s, c in world["checks"].items()
                       if c["status"] == 1 and (c["env"], c["bucket_id"]) not in stored}


@pytest.mark.parametrize("action", [model.ADD, model.DELETE, model.REPLACE])
def test_endpoint_batches(spark, world, action):
    only = [x for x in world["log"] if x[1].lower() == action]
    _, expected = model.replay(world["members"], only)
    job = {model.ADD: replaying.add_endpoint_batch, model.DELETE: replaying.delete_endpoint_batch,
           model.REPLACE: replaying.replace_endpoint_batch}[action]
    got = {r["seq"]: r.asDict() for r in job(spark, world["root"]).collect()}
    assert set(got) == set(expected)
    for seq, e in expected.items():
        for k, v in got[seq].items():
            if k != "seq":
                assert v == e[k], (seq, k)


# ---- reports -------------------------------------------------------------------------

def _counters(checks):
    c = Counter()
    for x in checks:
        if x["action"] is not None:
            c["requests"] += 1
        if x["status"] == 0:
            c["errors"] += 1
        short = {model.ADD: "add", model.DELETE: "delete", model.REPLACE: "replace"}.get(x["action"])
        if short and x["status"] == 1:
            c[f"{short}_success"] += 1
        if short and x["error_id"] == model.SQL:
            c[f"{short}_failure"] += 1
    return c


def test_bucket_size_history(spark, world):
    got = {r["seq"]: (r["env"], r["bucket_id"], r["action"], r["size_before"], r["size_after"], r["ts"])
           for r in replaying.bucket_size_history(spark, world["root"]).collect()}
    expected = {seq: (env, bid, action, len(before), len(after), world["ts"][seq])
                for seq, env, bid, action, before, after in world["history"]}
    assert got == expected


def test_written_outputs_round_trip(spark, world):
    from bucketry.plans.replaying import apply_log
    from bucketry.sources import snapshots
    from bucketry.sources.tables import Tables

    t = Tables(spark, world["root"])
    job = apply_log(spark, t.members(), t.requests(), "test-outputs")
    bodies = [json.loads(line[0]) for line in spark.read.text(f"{job.run_dir}/envelopes").collect()]
    assert len(bodies) == len(world["receipts"])
    assert Counter(b["status"] for b in bodies) == Counter(e["status"] for e in world["receipts"].values())
    counters = dict(rows(spark.read.parquet(f"{job.run_dir}/counters")))
    expected = _counters(world["checks"].values())
    assert counters == {k: expected.get(k, 0) for k in counters}
    rejected = {r["seq"] for r in spark.read.parquet(f"{job.run_dir}/rejected").collect()}
    assert rejected == {s for s, c in world["checks"].items() if c["status"] == 0}
    members = snapshots.read_snapshot(spark, job.members_dir)
    assert {tuple(r) for r in members.collect()} == world["final"]
    emptied = {(e, b) for e, b, _ in world["members"]} - {(e, b) for e, b, _ in world["final"]}
    assert not {(r[0], r[1]) for r in members.collect()} & emptied
    assert snapshots.snapshot_meta(spark, job.members_dir)["high_water_seq"] == max(world["first"])


def test_stale_dev_copies(spark, world):
    last = {}
    for seq, env, bid, *_ in world["history"]:
        last[(env, bid)] = seq
    sizes = _sizes(world["final"])
    both = {b for e, b in sizes if e == "prod" and ("dev", b) in sizes}
    expected = {}
    for b in both:
        p, d = last.get(("prod", b)), last.get(("dev", b))
        if p is not None and (d is None or p > d):
            expected[b] = (p, d, sizes[("prod", b)], sizes[("dev", b)])
    got = {r["bucket_id"]: (r["prod_last_seq"], r["dev_last_seq"], r["prod_members"], r["dev_members"])
           for r in replaying.stale_dev_copies(spark, world["root"]).collect()}
    assert got == expected
