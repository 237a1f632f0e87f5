"""The JSON request feed: strict parsing into typed requests, and quarantine.

Messages are parsed into Spark's VARIANT type, which keeps each JSON value's
own type, so the message schema is enforced exactly (a quoted seq is not a
number, ``1.0`` is not an integer, a params value must be a string) with
built-in expressions and no Python per row.

A message is valid when it is exactly one JSON object, white space around it
aside (a field name that occurs twice makes it ``not_json``), in which ``seq`` is a JSON
integer that fits 64 bits, ``action`` a string, ``params`` an object of string
values, ``payload`` a string, null or absent, and ``ts`` absent, null or an
ISO-8601 date-time (``T`` or a space, optional fraction, then ``Z``, an offset
``+hh:mm`` or nothing for UTC) that names a real instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON integer types a seq may have (larger integers become decimals).
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# ISO-8601 date-time accepted in ts.
TS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

NOT_JSON = "not_json"
BAD_SCHEMA = "bad_schema"


def _type_of(v: Column, path: str) -> Column:
    """Variant type name of a field ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'), null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add the parsed request fields and ``reason`` (null for a valid message)."""
    # JSON's own white space may surround the object.  The parser stops after the
    # first value, so the message must also count as one element of an array.
    text = F.btrim(F.col("message"), F.lit(" \t\r\n"))
    v = F.try_parse_json(text)
    whole_object = F.coalesce(
        v.isNotNull()
        & F.schema_of_variant(v).startswith("OBJECT<")
        & text.startswith("{")
        & text.endswith("}")
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1),
        F.lit(False),
    )
    seq_type, action_type = _type_of(v, "$.seq"), _type_of(v, "$.action")
    params_type, payload_type, ts_type = _type_of(v, "$.params"), _type_of(v, "$.payload"), _type_of(v, "$.ts")
    params_any = F.try_variant_get(v, "$.params", "map<string,variant>")
    ts_text = F.try_variant_get(v, "$.ts", "string")
    # A time without zone is UTC, whatever the session time zone.
    zoned = F.when(ts_text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), ts_text).otherwise(F.concat(ts_text, F.lit("Z")))
    ts_value = F.when(ts_text.rlike(TS_PATTERN), zoned.try_cast("timestamp"))
    good_ts = ts_type.isNull() | (ts_type == "VOID") | ((ts_type == "STRING") & ts_value.isNotNull())
    # Any unknown (null) check counts as a failed one.
    good = F.coalesce(
        seq_type.isin(*INTEGER_TYPES)
        & (action_type == "STRING")
        & params_type.startswith("OBJECT<")
        & F.forall(F.map_values(params_any), lambda x: F.schema_of_variant(x) == "STRING")
        & (payload_type.isNull() | payload_type.isin("STRING", "VOID"))
        & good_ts,
        F.lit(False),
    )
    return feed.select(
        "*",
        F.when(~whole_object, F.lit(NOT_JSON)).when(~good, F.lit(BAD_SCHEMA)).alias("reason"),
        F.try_variant_get(v, "$.seq", "bigint").alias("seq"),
        ts_value.alias("ts"),
        F.try_variant_get(v, "$.action", "string").alias("action"),
        F.try_variant_get(v, "$.params", "map<string,string>").alias("params"),
        F.try_variant_get(v, "$.payload", "string").alias("payload"),
    )


def typed_requests(feed: DataFrame) -> DataFrame:
    """One request per distinct seq among valid messages, from the earliest
    (feed_partition, feed_offset) that carried it.  The choice is a partial
    aggregate (``min_by``), so a much-retried seq costs one row per task."""
    parsed = parse_messages(feed).where(F.col("reason").isNull())
    fields = F.struct("ts", "action", "params", "payload", "feed_partition", "feed_offset")
    first = parsed.groupBy("seq").agg(
        F.min_by(fields, F.struct("feed_partition", "feed_offset")).alias("r")
    )
    return first.select(
        "seq", "r.ts", "r.action", "r.params", "r.payload", "r.feed_partition", "r.feed_offset"
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid messages, one row per (feed_partition, feed_offset), with a reason."""
    return (
        parse_messages(feed.dropDuplicates(["feed_partition", "feed_offset"]))
        .where(F.col("reason").isNotNull())
        .select("feed_partition", "feed_offset", "received", "message", "reason")
    )


def read_archive(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Requests from files of JSON lines: (seq, ts, action, params, payload, bad_line).

    A line ends at a line feed, a carriage return or both.  Lines of nothing but
    spaces and tabs are left out.  One that is no valid message keeps its text in
    ``bad_line``, with nulls elsewhere, and leaves the other lines alone.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(folder).where(~F.col("value").rlike(r"\A[ \t]*\z")).withColumnRenamed("value", "message")
    parsed = parse_messages(lines)
    good = F.col("reason").isNull()
    return parsed.select(*[F.when(good, F.col(c)).alias(c) for c in ("seq", "ts", "action", "params", "payload")],
                         F.when(~good, F.col("message")).alias("bad_line"))
