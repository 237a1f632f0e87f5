"""Write pages as WARC archives and read archives back.

Spark writes the archives as text: a record is a header and a payload, and the
line separator is the blank pair that ends a record.  Reading does not trust
the magic string, since payloads may hold it.  Each place where it occurs is a
candidate with the offset that its header declares for its successor; pointer
jumping from the start of the file then marks the candidates that the chain of
records reaches, and only those are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.storage import stash
from bucketry.session import new_run_dir

BREAK = "\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK = re.compile(rb"(?=\r\n\r\n)")
_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18}) *(?=\r\n)", re.I)
_FIELD = re.compile(rb"^([^:\r\n]+): *([^\r\n]*)\r$", re.M)
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hexadecimal digits make four of base32."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, archive_bytes: int = 64 << 20, least_bytes: int = 0,
                   date: str = "2026-01-01T00:00:00Z") -> str:
    """Write ``pages`` (page_id, url, html) to a new folder of archives and return its path.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` is a response record and the others are revisit
    records that refer to it and carry no payload.  A null page has an empty
    payload, a null URL an empty one; repeated rows give repeated records.  No
    archive has more payload than about ``archive_bytes`` or one page: pages are
    written by size class, with as many records in a file as the class allows.
    """
    spark, html = pages.sparkSession, F.coalesce("html", F.lit(""))
    known = stash(pages.select("page_id", base32_sha1(html).alias("digest"),
                               F.octet_length(html).alias("bytes")), "warc-digests")
    newest = known.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = known.join(newest, "digest").where(F.col("page_id") != F.col("first_id")).select(
        F.col("page_id").alias("id"), "first_id").distinct()
    # Written first, so that Spark knows its size when it joins the pages to it.
    revisits = stash(revisits, "warc-revisits")
    folder = new_run_dir(spark, "warc")
    size = F.octet_length(html)
    largest = known.agg(F.max("bytes")).first()[0] or 0
    below, upto = -1, 16 << 10
    while below < largest:
        part = pages.select("page_id", "url", html.alias("html")).where((size > below) & (size <= upto))
        part = part.join(revisits, F.col("page_id") == F.col("id"), "left")
        again = F.col("first_id").isNotNull()
        page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
        header = F.concat(
            F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
            F.lit(f"{BREAK}WARC-Record-ID: <urn:page:"), page,
            F.lit(f">{BREAK}WARC-Date: {date}{BREAK}WARC-Target-URI: "),
            F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20"),
            F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), base32_sha1(F.col("html")),
            F.when(again, F.concat(
                F.lit(f"{BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit(f"{BREAK}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"),
                F.lit(f">{BREAK}X-Payload-Length: "), F.octet_length("html").cast("string"))).otherwise(""),
            F.lit(f"{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
            F.when(again, "0").otherwise(F.octet_length("html").cast("string")), F.lit(BREAK * 2),
        )
        record = F.concat(header, F.when(again, "").otherwise(F.col("html")))
        part.select(record.alias("value")).write.mode("append").option("lineSep", BREAK * 2).option(
            "maxRecordsPerFile", max(1, archive_bytes // upto)).text(folder)
        below, upto = upto, upto * 4
    return folder


def successors(archive: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each candidate's offset, its payload's offset and its successor's offset (-1: none)."""
    def places(pattern: re.Pattern) -> np.ndarray:
        return np.array([m.start() for m in pattern.finditer(archive)], np.int64)

    none = len(archive)
    starts, blanks, declared = places(_MAGIC), np.append(places(_BLANK), none), np.append(places(_LENGTH), none)
    lengths = np.array([int(m[1]) for m in _LENGTH.finditer(archive)] + [0], np.int64)
    # A header ends at the next blank line and declares its length before it.
    blank, line = blanks[np.searchsorted(blanks, starts)], np.searchsorted(declared, starts)
    bodies = blank + 4
    after = bodies + lengths[line]
    sound = (declared[line] < blank) & (after < none)
    sound &= blanks[np.searchsorted(blanks, np.where(sound, after, 0))] == after
    return starts, bodies, np.where(sound, after + 4, -1)


def reachable(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the candidates on the chain from offset 0, by pointer jumping."""
    n = len(starts)
    marked = np.zeros(n + 1, bool)
    if not n or starts[0]:
        return marked[:n]
    following = np.searchsorted(starts, ends)
    following[(following == n) | (starts[np.minimum(following, n - 1)] != ends)] = n
    following = np.append(following, n)  # the last place stands for the end of the file
    marked[0] = True
    for _ in range(n.bit_length()):
        marked[following[marked]] = True
        following = following[following]
    return marked[:n] & (ends >= 0)


def _records(archive: bytes) -> Iterator[tuple]:
    starts, bodies, ends = successors(archive)
    for i in np.flatnonzero(reachable(starts, ends)):
        fields = {k.lower(): v.decode(errors="replace") for k, v in _FIELD.findall(archive[starts[i]:bodies[i]])}
        payload = archive[bodies[i]:ends[i] - 4]
        number = lambda name: int(n) if re.fullmatch(
            "[+-]?[0-9]{1,18}", n := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
        if fields.get(b"warc-type") == "revisit":
            yield (number(b"warc-record-id"), number(b"x-payload-length"),
                   fields.get(b"warc-payload-digest", "").partition(":")[2] or None, "revisit", number(b"warc-refers-to"))
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield number(b"warc-record-id"), len(payload), digest, fields.get(b"warc-type"), None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: see ``RECORDS``.

    Length and digest are taken from the payload that is read; a revisit has
    those of the payload that it refers to.  An archive is read by one task and
    has to fit its memory.  A record that is cut off ends its archive.  Ids that
    are no page numbers, as other programs write them, are null, and so is what a
    revisit does not state.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for content in batch.column(0):
                rows = list(_records(content.as_py()))
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORDS)
