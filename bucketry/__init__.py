"""Bulk maintenance of keyed value sets ("buckets") on Apache Spark.

A bucket is the set of string values stored under one ``(env, bucket_id)``.
Change requests add values to a bucket, delete values from it, or replace its
whole content.  This package cleans raw value lists, validates requests,
replays whole request logs against a stored membership snapshot and reports
receipts, counters and audits, all as DataFrame / Structured Streaming jobs.

Layout:

* ``functions``  - column expressions (list cleaning, id parsing, JSON bodies)
* ``operators``  - DataFrame -> DataFrame operators (validation, set actions,
  log replay, skew-safe scans, reports)
* ``sources``    - readers and writers (tables, list files, JSON feed, JDBC,
  snapshots)
* ``plans``      - named jobs over a folder of tables
* ``streaming``  - Structured Streaming jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
