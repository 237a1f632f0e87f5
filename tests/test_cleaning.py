"""List cleaning, bucket-id parsing, routing and validation order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bucketry.functions import cleaning as C
from bucketry.operators import requests as R

from . import model

# Payloads and the decoded values they must give (None: the request fails).
CASES = [
    ("A\r\nb\rC", ["a", "b", "c"]),
    (" \tA\x0b", ["a"]),
    ("\xa0a", ["\xa0a"]),
    ("a\nA\n a", ["a"]),
    ("a\n", ["a"]),
    ("\na", ["", "a"]),
    ("a\n\nb", ["", "a", "b"]),
    ("a\n ", ["", "a"]),
    ("", [""]),
    ("\r\n\r\n", []),
    ("%41", ["A"]),
    ("a+b%20c", ["a b c"]),
    ("%C3%A9", ["é"]),
    ("a.b\na%2Eb", ["a.b", "a.b"]),
    ("ok\n100%", None),
    ("%zz", None),
    ("%+1", None),
    ("\r\r\n", []),
    ("x\r\r\ny", ["", "x", "y"]),
    ("%ff", ["�"]),
]


def _decode_all(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    lines = C.normalized_lines("p")
    out = df.select("i", lines.alias("lines"), C.decoded_values(lines).alias("decoded")).collect()
    return {r["i"]: (r["lines"], r["decoded"]) for r in out}


def test_cleaning_cases(spark):
    got = _decode_all(spark, [p for p, _ in CASES])
    for i, (payload, expected) in enumerate(CASES):
        lines, decoded = got[i]
        if expected is None:
            assert any(v is None for v in decoded), payload
        else:
            assert sorted(decoded) == sorted(expected), payload
        assert lines == model.normalized(payload), payload


def test_cleaning_matches_model_on_random_text(spark):
    rng = random.Random(5)
    alphabet = list("aAbB.%+2E41zZ \t\r\n\x0b\xa0éÜ")
    payloads = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    payloads += ["%2", "%", "+%2b", "%E2%82", "%E2%82%AC", "%e2%82%ac%41"]
    got = _decode_all(spark, payloads)
    for i, payload in enumerate(payloads):
        lines, decoded = got[i]
        assert lines == model.normalized(payload), repr(payload)
        assert decoded == [model.form_decode(x) for x in lines], repr(payload)


def test_bucket_id_parsing(spark):
    raws = ["7", "+7", "007", "-7", None, "", " 7", "1.5", "abc", "9223372036854775808",
            "9223372036854775807", "-9223372036854775808", "7.0", "0x7"]
    df = spark.createDataFrame([(r,) for r in raws], "r string")
    got = [row[0] for row in df.select(C.parse_bucket_id("r")).collect()]
    assert got == [model.parse_bucket_id(r) for r in raws]


def test_route_by_env(spark):
    params = [{"isdev": "1"}, {"isdev": "true"}, {"isdev": "01"}, {"isdev": " 1"}, {"isdev": ""},
              {}, {"ISDEV": "1"}, {"isdev": "0"}]
    df = spark.createDataFrame([(p,) for p in params], "params map<string,string>")
    got = [r[0] for r in df.select(C.env_of("params")).collect()]
    assert got == ["dev"] + ["prod"] * 7


def test_validation_order(spark):
    rows = [
        (1, "bucket-purge", {"bucket_id": "1"}, "a"),
        (2, " bucket-add", {"bucket_id": "1"}, "a"),
        (3, "BUCKET-ADD", {"bucket_id": "abc"}, "a"),
        (4, "bucket-add", {}, "a"),
        (5, "bucket-add", {"bucket_id": "1"}, None),
        (6, "bucket-add", {"bucket_id": "1"}, "\n\n"),
        (7, "bucket-delete", {"bucket_id": "1"}, "p\n100%"),
        (8, "bucket-replace", {"bucket_id": "1"}, "a.b\na%2Eb"),
        (9, "bucket-add", {"bucket_id": "1"}, "a.b\na%2Eb"),
        (10, "Bucket-Replace", {"bucket_id": "+3", "isdev": "1"}, ""),
        (11, "", {"bucket_id": "1"}, "a"),
        (12, "bucket-purge", {"bucket_id": "1"}, None),
    ]
    df = spark.createDataFrame(
        [(s, None, a, p, x) for s, a, p, x in rows],
        "seq long, ts timestamp, action string, params map<string,string>, payload string",
    )
    got = {r["seq"]: r.asDict() for r in R.validate_requests(df).collect()}
    for seq, action, params, payload in rows:
        expected = model.check(action, params, payload)
        for k in ("action", "bucket_id", "env", "status", "error_id"):
            assert got[seq][k] == expected[k], (seq, k)
    assert got[8]["error_id"] == model.SQL and got[9]["status"] == 1
    assert got[10]["env"] == "dev" and got[10]["bucket_id"] == 3 and got[10]["status"] == 1


def test_normalize_values_rows(spark):
    rows = [(1, "A\nb\n\n", ), (1, "A\nb\n\n"), (2, None), (3, "a.b\na%2Eb\n100%")]
    df = spark.createDataFrame(
        [(s, "bucket-add", {"bucket_id": "1"}, p) for s, p in rows],
        "seq long, action string, params map<string,string>, payload string",
    )
    got = sorted(
        (r["seq"], r["normalized"], r["bucket_value"]) for r in R.normalize_values(df).collect()
    )
    assert got == [
        (1, "a", "a"), (1, "b", "b"),
        (3, "100%", None), (3, "a%2eb", "a.b"), (3, "a.b", "a.b"),
    ]


def test_load_requests_passes_fields_through(spark):
    rows = [(5, None, " Bucket-Add", {"bucket_id": "007", "x": "y"}, "A\r\n"),
            (5, None, " Bucket-Add", {"bucket_id": "007", "x": "y"}, "A\r\n"),
            (6, None, "bucket-add", {"Bucket_Id": "1"}, None)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, action string, params map<string,string>, payload string")
    got = sorted(tuple(r) for r in R.load_requests(df).collect())
    assert got == [(5, None, " Bucket-Add", "007", None, "A\r\n"), (6, None, "bucket-add", None, None, None)]


def test_known_action_is_not_trimmed(spark):
    df = spark.createDataFrame([("bucket-add",), (" bucket-add",), ("BUCKET-DELETE",), ("",)], "a string")
    got = [r[0] for r in df.select(C.known_action("a")).collect()]
    assert got == ["bucket-add", None, "bucket-delete", None]


def test_trim_keeps_no_break_space(spark):
    df = spark.createDataFrame([("\x00\x1f a \xa0",)], "v string")
    assert df.select(C.trim_edges("v")).first()[0] == "a \xa0"
    assert df.select(F.lit(C.EDGE_CHARACTERS).alias("e")).first()[0] == "".join(map(chr, range(33)))
