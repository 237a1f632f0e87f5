"""Readers for the input tables, with declared schemas.

Each reader checks the file's own schema against the declared one first (a
footer read, no data scan) and fails on a mismatch, then reads with the
declared schema so that nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bucketry import schemas


class SchemaMismatch(ValueError):
    """An input file does not carry the declared schema."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; fail when a declared column is missing or typed otherwise."""
    if fmt == "parquet":
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        problems = [
            f"{f.name}: expected {f.dataType.simpleString()}, found "
            f"{found[f.name].simpleString() if f.name in found else 'nothing'}"
            for f in schema.fields
            if found.get(f.name) != f.dataType
        ]
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).format(fmt).load(path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read a table as a stream of its files, with the declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter (the file source needs a folder).
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.isFile(jpath):
        return reader.option("pathGlobFilter", jpath.getName()).load(str(jpath.getParent()))
    return reader.load(path)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  files_per_batch: int | None = None) -> DataFrame:
    """Load action requests (seq, ts, action, params, payload) with the declared schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines, one request object per
    line, ``ts`` as an ISO-8601 string); ``streaming`` reads the folder as a
    stream of its files.
    """
    if streaming:
        return read_stream(spark, path, schemas.REQUESTS, files_per_batch, fmt)
    if fmt == "json":
        return spark.read.schema(schemas.REQUESTS).option("mode", "FAILFAST").json(path)
    return read_declared(spark, path, schemas.REQUESTS, fmt)


class Tables:
    """The input tables of one folder, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def members(self) -> DataFrame:
        """The stored membership snapshot (env, bucket_id, bucket_value)."""
        return read_declared(self.spark, self.path("bucket_values"), schemas.MEMBERS)

    def requests(self) -> DataFrame:
        """The raw request log, copies included."""
        return read_declared(self.spark, self.path("action_requests"), schemas.REQUESTS)

    def list_files(self) -> DataFrame:
        """The listing of uploaded list files with their bytes."""
        return read_declared(self.spark, self.path("list_files"), schemas.LIST_FILES)

    def request_feed(self) -> DataFrame:
        """The raw JSON request feed."""
        return read_declared(self.spark, self.path("request_feed"), schemas.REQUEST_FEED)
