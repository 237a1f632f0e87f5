"""Request intake: de-duplication, routing, list cleaning and validation.

All operators here are narrow (per-row) except ``distinct_requests``, which
shuffles the log once by ``seq`` to drop redelivered copies.  Validation never
looks at stored members, so bad requests are set aside before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.functions import cleaning as C


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are identical redelivered copies."""
    return raw.dropDuplicates(["seq"])


def load_requests(raw: DataFrame) -> DataFrame:
    """De-duplicated log with the two parameters that matter exposed.

    ts, action and payload pass through unchanged; ``bucket_id_raw`` and
    ``isdev_raw`` are looked up by their exact keys (null when missing).
    """
    return distinct_requests(raw).select(
        "seq",
        "ts",
        "action",
        C.param("params", "bucket_id").alias("bucket_id_raw"),
        C.param("params", "isdev").alias("isdev_raw"),
        "payload",
    )


def route_by_env(requests: DataFrame) -> DataFrame:
    """Add ``env``: 'dev' only when params['isdev'] is exactly '1'."""
    return requests.withColumn("env", C.env_of("params"))


def check_requests(requests: DataFrame, collation: str | None = None) -> DataFrame:
    """Resolve and validate de-duplicated requests (one row per seq).

    Adds, next to the raw columns:

    * ``action_raw`` (the text as sent) and ``action`` (lower-cased known
      action or null), ``bucket_id_raw`` and ``bucket_id`` (parsed or null),
      ``env``;
    * ``lines``: the request's distinct normalized lines, and ``decoded``:
      their URL-decoded values in the same order (null where malformed);
    * ``error_id`` by the first matching rule, and ``status`` (1 when no error).

    Rules, in order: unknown action; missing/invalid bucket id, null payload or
    an empty list; a malformed escape, or (replace only) two lines decoding to
    the same value; otherwise accepted.

    With ``collation`` (a Spark collation name such as ``UNICODE_CI_AI``) the
    decoded values carry that collation, so "the same value" and every later
    comparison follow it, as in a store with that collation.
    """
    lines = C.normalized_lines("payload")
    checked = requests.select(
        "seq",
        "ts",
        F.col("action").alias("action_raw"),
        C.known_action("action").alias("action"),
        C.param("params", "bucket_id").alias("bucket_id_raw"),
        C.parse_bucket_id(C.param("params", "bucket_id")).alias("bucket_id"),
        C.env_of("params").alias("env"),
        "payload",
        lines.alias("lines"),
    ).withColumn("decoded", C.decoded_values("lines"))
    if collation:
        kind = f"string collate {collation}"
        checked = checked.withColumn("decoded", F.transform("decoded", lambda v: v.cast(kind)))
    has_null = F.exists("decoded", lambda v: v.isNull())
    collides = _holds_equals("decoded", kind) if collation else F.size(F.array_distinct("decoded")) < F.size("decoded")
    error_id = (
        F.when(F.col("action").isNull(), F.lit(C.ERR_UNKNOWN_ACTION))
        .when(
            F.col("bucket_id").isNull() | F.col("payload").isNull() | (F.size("lines") == 0),
            F.lit(C.ERR_INVALID_PARAMETERS),
        )
        .when(has_null | ((F.col("action") == C.ACTION_REPLACE) & collides), F.lit(C.ERR_SQL))
    )
    return checked.withColumn("error_id", error_id).withColumn(
        "status", F.when(F.col("error_id").isNull(), F.lit(1)).otherwise(F.lit(0))
    )


def _holds_equals(values: str, kind: str) -> Column:
    """Whether two values of an array are equal under their collation.

    Equal values are neighbours once sorted; ``array_distinct`` would compare all pairs.
    """
    start = F.struct(F.lit(None).cast(kind).alias("last"), F.lit(False).alias("found"))
    return F.aggregate(
        F.sort_array(values), start,
        lambda seen, v: F.struct(v.alias("last"), (seen["found"] | F.coalesce(seen["last"] == v, F.lit(False))).alias("found")),
        lambda seen: seen["found"])


def validated(requests: DataFrame) -> DataFrame:
    """What the counters need of each request: (seq, ts, action, status, error_id)."""
    return check_requests(requests).select("seq", "ts", "action", "status", "error_id")


def validate_requests(raw: DataFrame) -> DataFrame:
    """One row per distinct seq: resolved action, bucket id, env, status and error id."""
    # Copies are identical, so they can go after validation, when rows are small
    # and no payload has to be shuffled.
    checked = check_requests(raw).select("seq", "action", "env", "bucket_id", "status", "error_id")
    return checked.dropDuplicates(["seq"])


def normalize_values(raw: DataFrame) -> DataFrame:
    """One row per (seq, normalized line) of every request with a payload.

    ``bucket_value`` is the line URL-decoded as form data (null when an escape
    is malformed); two rows of one request may share a ``bucket_value``.
    """
    requests = distinct_requests(raw).where(F.col("payload").isNotNull())
    pairs = F.transform(
        C.normalized_lines("payload"),
        lambda line: F.struct(line.alias("normalized"), C.decode_value(line).alias("bucket_value")),
    )
    return requests.select("seq", F.inline(pairs))


def accepted_values(checked: DataFrame) -> DataFrame:
    """Accepted requests exploded to one row per distinct decoded value.

    Input is ``check_requests`` output; output keeps ``seq, ts, action, env,
    bucket_id`` and adds ``bucket_value``.
    """
    return checked.where(F.col("status") == 1).select(
        "seq", "ts", "action", "env", "bucket_id",
        F.explode(F.array_distinct("decoded")).alias("bucket_value"),
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Failed requests with their raw fields and error id (a quarantine table)."""
    return checked.where(F.col("status") == 0).select(
        "seq", "ts", F.col("action_raw").alias("action"), "bucket_id_raw", "payload", "error_id"
    )
