"""Tables written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bucketry.session import new_run_dir


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later stages then reread files instead of recomputing (also after an
    executor is lost), and Spark plans joins with the table's real size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name when ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
