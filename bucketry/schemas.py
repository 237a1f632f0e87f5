"""Declared schemas of the inputs and outputs.

Inputs are read with these schemas, never inferred ones, and a file whose
schema disagrees is rejected (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored membership: one row per member, unique on all three columns.
MEMBERS = T.StructType([
    T.StructField("env", T.StringType()),
    T.StructField("bucket_id", T.LongType()),
    T.StructField("bucket_value", T.StringType()),
])
MEMBER_KEY = ["env", "bucket_id", "bucket_value"]
BUCKET_KEY = ["env", "bucket_id"]

# Number of members per bucket, for buckets that have any.
SIZES = T.StructType([
    T.StructField("env", T.StringType()),
    T.StructField("bucket_id", T.LongType()),
    T.StructField("stored_size", T.LongType()),
])

# Raw change requests in arrival order; rows sharing a seq are copies.
REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("payload", T.StringType()),
])

# Uploaded list files as a file listing gives them.
LIST_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Raw JSON request messages from a partitioned feed.
REQUEST_FEED = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

# One receipt per request, as the service's response would report it.
RECEIPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("bucket_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("old_values_count", T.LongType()),
    T.StructField("new_values_count", T.LongType()),
    T.StructField("added_count", T.LongType()),
    T.StructField("deleted_count", T.LongType()),
    T.StructField("added_values", T.ArrayType(T.StringType())),
    T.StructField("error_id", T.StringType()),
    T.StructField("error_msg", T.StringType()),
])
RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]

# The eight operational counters, in reporting order.
COUNTER_NAMES = [
    "requests",
    "errors",
    "add_success",
    "add_failure",
    "delete_success",
    "delete_failure",
    "replace_success",
    "replace_failure",
]
