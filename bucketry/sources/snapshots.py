"""Membership snapshots: whole tables written to new folders, marked complete last.

Parquet folders cannot be updated in place, and dynamic partition overwrite
would keep old rows of a bucket that became empty, so every change writes a
whole new snapshot folder.  A folder counts as a snapshot only once its
completion marker exists; the marker is written after Spark has committed all
data files, so readers never see a half-written snapshot.  The folder being
read is never the folder being written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from bucketry import schemas

MARKER = "_SNAPSHOT_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through the cluster's file system (overwriting)."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears complete or not at all; fail if it exists."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text_file(spark, draft, text)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) or not fs.rename(_fs(spark, draft)[1], jpath):
        raise FileExistsError(f"written by someone else: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, jpath = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MARKER}")


def write_snapshot(members: DataFrame, folder: str, meta: dict | None = None) -> str:
    """Write ``members`` to a new folder partitioned by env, then mark it complete.

    Rows are sorted by bucket and value within each file, so per-bucket reads
    skip row groups by their min/max statistics.  ``meta`` (for example a
    high-water mark) is stored in the marker.  Fails if the folder exists.
    """
    spark = members.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"snapshot folder already exists: {folder}")
    (
        members.select(*schemas.MEMBER_KEY)
        .sortWithinPartitions("bucket_id", "bucket_value")
        .write.partitionBy("env")
        .mode("errorifexists")
        .option("compression", "zstd")
        .parquet(folder)
    )
    write_text_file(spark, f"{folder}/{MARKER}", json.dumps(meta or {}, sort_keys=True))
    return folder


def snapshot_meta(spark: SparkSession, folder: str) -> dict:
    return json.loads(read_text_file(spark, f"{folder}/{MARKER}") or "{}")


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete snapshot; an unmarked folder is not a snapshot."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"not a complete snapshot (no {MARKER}): {folder}")
    return spark.read.schema(schemas.MEMBERS).parquet(folder).select(*schemas.MEMBER_KEY)


def write_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write a result table (receipts, quarantine, counters) to its own new folder."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder
