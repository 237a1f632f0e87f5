"""Property tests: generated logs against the sequential model, and set laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bucketry.operators import requests as R
from bucketry.operators import sets as S

from . import model

REQUEST_SCHEMA = "seq long, ts timestamp, action string, params map<string,string>, payload string"
MEMBER_SCHEMA = "env string, bucket_id long, bucket_value string"

LINES = st.sampled_from(["a", "A", " b", "c%2E", "c.", "", "%41", "100%", "x+y", "é"])
PAYLOADS = st.builds(
    lambda lines, end, sep: sep.join(lines) + end,
    st.lists(LINES, max_size=4),
    st.sampled_from(["", "\n", "\r\n"]),
    st.sampled_from(["\n", "\r\n", "\r"]),
)
REQUEST = st.tuples(
    st.sampled_from(["bucket-add", "bucket-delete", "bucket-replace", "BUCKET-ADD", "bucket-purge"]),
    st.sampled_from(["1", "2", "02", "x"]),
    st.booleans(),
    PAYLOADS,
)
MEMBERS = st.sets(st.tuples(st.sampled_from(["prod", "dev"]), st.integers(1, 3), st.sampled_from(["a", "b", "c.", "A", ""])),
                  max_size=8)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(entries):
    out = []
    for i, (action, bid, dev, payload) in enumerate(entries):
        params = {"bucket_id": bid, **({"isdev": "1"} if dev else {})}
        out.append((10 * (i + 1), action, params, payload))
    return out


def _frames(spark, members, log):
    m = spark.createDataFrame(sorted(members), MEMBER_SCHEMA)
    r = spark.createDataFrame([(s, None, a, p, x) for s, a, p, x in log], REQUEST_SCHEMA)
    return m, r


@SETTINGS
@given(members=MEMBERS, entries=st.lists(REQUEST, min_size=1, max_size=8))
def test_add_and_delete_are_idempotent_and_local(spark, members, entries):
    log = _log(entries)
    m, r = _frames(spark, members, log)
    values = R.accepted_values(R.check_requests(R.distinct_requests(r)))
    for action, apply in (("bucket-add", S.bucket_add), ("bucket-delete", S.bucket_delete)):
        firsts = S.first_accepted(values, action)
        once = apply(m, firsts)
        twice = apply(once, firsts)
        assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
        named = {(x["env"], x["bucket_id"]) for x in firsts.collect()}
        untouched = {x for x in members if (x[0], x[1]) not in named}
        assert untouched <= {tuple(x) for x in once.collect()}
        assert {tuple(x) for x in once.collect() if (x[0], x[1]) not in named} == untouched
