"""Feed parsing, list-file intake, snapshots and the database export."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from bucketry import schemas
from bucketry.session import new_run_dir
from bucketry.sources import feed as FD
from bucketry.sources import snapshots
from bucketry.sources.tables import SchemaMismatch, read_declared

from .conftest import rows

UTC = dt.timezone.utc

# Feed messages made up for the test: (partition, offset, message, expected reason).
MESSAGES = [
    (0, 1, '{"seq": 10, "ts": "2026-03-01T02:16:48+02:00", "action": "bucket-add", "params": {"bucket_id": "1"}, "payload": "a"}', None),
    (0, 2, '{"seq": "11", "action": "bucket-add", "params": {}}', "bad_schema"),
    (0, 3, '{"seq": 12.0, "action": "bucket-add", "params": {}}', "bad_schema"),
    (0, 4, '{"seq": 13, "action": "bucket-add", "params": {"bucket_id": 1}}', "bad_schema"),
    (0, 5, '{"seq": 14, "action": "bucket-add", "params": {}, "payload": ["a", "b"]}', "bad_schema"),
    (0, 6, '{"seq": 15, "action": "bucket-add"}', "bad_schema"),
    (0, 7, '{"seq": 16, "action": "bucket-add", "params": {}, "ts": "yesterday"}', "bad_schema"),
    (0, 8, '{"seq": 17, "action": "bucket-add", "params": {}, "ts": "2026-02-30T00:00:00Z"}', "bad_schema"),
    (0, 9, '{"seq": 18, "action": "bucket-add", "params": {}, "ts": "2026-03-01 00:25:06.100", "payload": null, "extra": 1}', None),
    (1, 1, '[{"seq": 19}]', "not_json"),
    (1, 2, 'plain text', "not_json"),
    (1, 3, '', "not_json"),
    (1, 4, '{"seq": 20, "action": "bucket-add", "params": {}', "not_json"),
    (1, 5, 'null', "not_json"),
    (1, 6, '{"seq": 10, "action": "bucket-delete", "params": {}, "payload": "later copy"}', None),
    (0, 0, '{"seq": 21, "action": "b\\u00e9", "params": {"isdev": "1"}, "payload": "x\\ny", "ts": "2026-03-01T00:00:00Z"}', None),
    (0, 0, '{"seq": 21, "action": "b\\u00e9", "params": {"isdev": "1"}, "payload": "x\\ny", "ts": "2026-03-01T00:00:00Z"}', None),
    (2, 7, '{"seq": 99999999999999999999, "action": "a", "params": {}}', "bad_schema"),
    (2, 8, '{"seq": 22, "action": "a", "params": {}} trailing', "not_json"),
]


def _feed(spark):
    received = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [(p, o, received, m) for p, o, m, _ in MESSAGES], schemas.REQUEST_FEED
    )


def test_feed_parsing_and_quarantine(spark):
    feed = _feed(spark)
    got = {(r["feed_partition"], r["feed_offset"]): r["reason"] for r in FD.quarantine(feed).collect()}
    expected = {(p, o): reason for p, o, _, reason in MESSAGES if reason is not None}
    assert got == expected
    typed = {r["seq"]: r for r in FD.typed_requests(feed).collect()}
    assert set(typed) == {10, 18, 21}
    assert typed[10]["action"] == "bucket-add" and (typed[10]["feed_partition"], typed[10]["feed_offset"]) == (0, 1)
    assert typed[10]["ts"] == dt.datetime(2026, 3, 1, 0, 16, 48)
    assert typed[18]["ts"] == dt.datetime(2026, 3, 1, 0, 25, 6, 100000) and typed[18]["payload"] is None
    assert typed[21]["action"] == "bé" and typed[21]["params"] == {"isdev": "1"} and typed[21]["payload"] == "x\ny"


def test_a_message_is_exactly_one_object(spark):
    one = '{"seq": 1, "action": "bucket-add", "params": {}}'
    cases = {one: None, one + "\n": None, "\t\r\n " + one + " \r\n": None, one + one: FD.NOT_JSON, f"{one}\n{one}": FD.NOT_JSON,
             f"{one},{one}": FD.NOT_JSON, one + " }": FD.NOT_JSON, f"[{one}]": FD.NOT_JSON, "": FD.NOT_JSON,
             one[:-1] + ', "x": 1, "x": 2}': FD.NOT_JSON}
    feed = spark.createDataFrame([(0, i, None, m) for i, m in enumerate(cases)], schemas.REQUEST_FEED)
    got = {r["message"]: r["reason"] for r in FD.parse_messages(feed).collect()}
    assert got == cases


# List files made up for the test: (path, modified second, content, accepted?).
FILES = [
    ("/landing/lists/prod/bucket-replace/bucket_id=7/a.txt", 5, b"A\nb\n", True),
    ("/landing/lists/dev/bucket-add/bucket_id=+7/b.txt", 5, "\ufeffx\r\ny".encode(), True),
    ("/landing/lists/prod/bucket-add/bucket_id=007/c.txt", 1, b"\n\n", True),
    ("/landing/lists/prod/bucket-add/bucket_id=abc/d.txt", 2, b"a", False),
    ("/landing/lists/prod/bucket-add/bucket_id=/e.txt", 2, b"a", False),
    ("/landing/lists/prod/bucket-add/extra/bucket_id=7/f.txt", 2, b"a", False),
    ("/landing/lists/prod/bucket-purge/bucket_id=7/g.txt", 2, b"a", False),
    ("/landing/lists/prod/bucket-add/bucket_id=7/h.csv", 2, b"a", False),
    ("/landing/lists/prod/bucket-add/bucket_id=7/i.txt", 2, b"", False),
    ("/landing/lists/prod/bucket-add/bucket_id=7/j.txt", 2, b"\xff\xfe", False),
    ("/landing/lists/Prod/bucket-add/bucket_id=7/k.txt", 2, b"a", False),
    ("/landing/lists/prod/bucket-add/bucket_id=9223372036854775808/l.txt", 2, b"a", False),
]


def test_snapshot_round_trip(spark):
    members = spark.createDataFrame(
        [("prod", 1, ""), ("prod", 1, " edge "), ("dev", 2, "é" * 3000), ("prod", 3, "A")], schemas.MEMBERS
    )
    folder = f"{new_run_dir(spark, 'test-snapshot')}/members"
    snapshots.write_snapshot(members, folder, {"note": "x"})
    back = snapshots.read_snapshot(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, members.collect()))
    assert snapshots.snapshot_meta(spark, folder) == {"note": "x"}
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(members, folder)
    half = f"{new_run_dir(spark, 'test-snapshot')}/members"
    members.write.parquet(half)
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, half)


def test_declared_schema_is_enforced(spark):
    folder = f"{new_run_dir(spark, 'test-schema')}/t"
    spark.createDataFrame([("prod", "1", "a")], "env string, bucket_id string, bucket_value string").write.parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, folder, schemas.MEMBERS)


# Made-up members: values that differ in case or in blanks at the end, quotes, and one large bucket.
IN_DATABASE = [("prod", 1, ""), ("prod", 1, "A"), ("prod", 1, "a"), ("prod", 1, "a "), ("dev", -2, "\u00e9 \u00fc"),
               ("prod", 5, "x" * 5000), *[("prod", 7, f"it's {i}") for i in range(40)], ("dev", 2**63 - 1, "last")]


def test_requests_from_json_lines(spark):
    from bucketry.sources.tables import read_requests

    rows = [(1, dt.datetime(2026, 3, 1, 0, 0, 1), "bucket-add", {"bucket_id": "7"}, "a\nb"),
            (2, None, "BUCKET-DELETE", {"bucket_id": "7", "isdev": "1"}, None)]
    folder = f"{new_run_dir(spark, 'test-json')}/requests"
    spark.createDataFrame(rows, schemas.REQUESTS).write.json(folder)
    back = read_requests(spark, folder, fmt="json")
    assert back.schema == schemas.REQUESTS
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    stream = read_requests(spark, folder, fmt="json", streaming=True)
    assert stream.isStreaming
