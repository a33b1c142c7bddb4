"""Web archives (WARC 1.0) written and read as tables of bounded chunks.

A payload becomes rows of record identifier and chunk number.  Each row is one
record of the archive, so an oversized payload is a first record followed by
``continuation`` records, as the format defines segments.  Reading streams the
chunks of a record in order and carries its SHA-1 from chunk to chunk: no task
holds more than one chunk of a payload.  A payload that occurred before is a
``revisit`` record that names the first page with it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import map_batches, shared_path, table, text_bytes

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
#: Largest part of a payload in one record.
CHUNK_BYTES = 8 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CHUNKS = (
    "page_id long, chunk int, last boolean, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, data binary"
)


def sha1_base32(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, as archives store digests."""
    digest = F.sha1(payload)
    fives = []
    for group in range(4):  # 40 bits each
        bits = F.conv(F.substring(digest, 10 * group + 1, 10), 16, 10).cast("long")
        fives += [F.shiftright(bits, shift).bitwiseAND(F.lit(31)) for shift in range(35, -1, -5)]
    return F.concat(*(F.substring(F.lit(BASE32), (five + 1).cast("int"), F.lit(1)) for five in fives))


def chunk_rows(payload: Column, chunk_bytes: int) -> Column:
    """``payload`` as an array of parts of at most ``chunk_bytes``.

    Records are told apart by the version line, of which a payload may hold all or
    a part that its neighbours complete.  It is cut inside each version, so that no
    record has one.
    """
    text = payload.cast("string")
    parts = F.when(
        F.locate(VERSION.strip(), text) > 0,
        F.transform(F.split(text, r"(?<=WARC/)(?=1\.0)"), lambda part: part.cast("binary")),
    ).otherwise(F.array(payload))

    def cut(part: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.octet_length(part) - 1) / chunk_bytes).cast("int"))
        return F.transform(
            F.sequence(F.lit(0), last), lambda k: F.substring(part, k * chunk_bytes + 1, F.lit(chunk_bytes))
        )

    return F.flatten(F.transform(parts, cut))


def _name(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))


def _field(key: str, value: Column) -> Column:
    return F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per row of ``pages`` to compressed archive files under ``path``.

    Of equal payloads of at least ``revisit_bytes`` the one with the smallest id
    is a ``response``, the others are ``revisit`` records without a payload.  A
    null payload is empty, a null url is left out, and repeated rows are
    repeated records.  Rows without an id cannot be named and are not written.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7f]", "%20").alias("url"),
        text_bytes(payload_col).alias("payload"),
    )
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    named = rows.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "digest").distinct()
    first = named.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
    revisits = (
        named.join(first.where("pages > 1"), "digest")
        .where("page_id > first_id")
        .select("page_id", "digest", F.col("first_id").alias("refers_to"))
    )
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    chunks = rows.withColumn("size", F.octet_length("payload")).select(
        "page_id",
        "url",
        "digest",
        "refers_to",
        "size",
        F.posexplode(F.when(again, F.array(F.lit(b""))).otherwise(chunk_rows(F.col("payload"), chunk_bytes))),
    )
    kind = F.when(F.col("pos") > 0, "continuation").when(again, "revisit").otherwise("response")
    lines = F.concat(
        F.lit(VERSION),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", _name("page_id")),
        F.coalesce(_field("WARC-Target-URI", F.col("url")), F.lit("")),
        F.coalesce(_field("WARC-Refers-To", _name("refers_to")), F.lit("")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Segment-Number", (F.col("pos") + 1).cast("string")),
        _field("WARC-Segment-Total-Length", F.col("size").cast("string")),
        _field("Content-Length", F.octet_length("col").cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(lines.cast("binary"), F.col("col")).cast("string")
    chunks.select(record.alias("value")).write.text(path, compression="gzip", lineSep=RECORD_END)


def read_archive(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunks of all records under ``path``, in order within a record.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the chunk, so the ``last`` chunk has those of the whole payload.  For a
    revisit they are the ones stored with the record.  A record whose bytes do
    not match its stored length or digest raises.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, read_bytes, chunk = hashlib.sha1(), 0, 0
        for batch in batches:
            rows = []
            for value in batch.column(0):
                head, _, rest = value.as_py().removeprefix(VERSION.encode()).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                data = rest[: int(fields["Content-Length"])]
                page = int(fields["WARC-Record-ID"].rpartition(":")[2][:-1])
                refers_to = fields.get("WARC-Refers-To")
                total, stored = int(fields["WARC-Segment-Total-Length"]), fields["WARC-Payload-Digest"][5:]
                if fields["WARC-Type"] != "continuation":
                    digest, read_bytes, chunk = hashlib.sha1(), 0, 0
                digest.update(data)
                read_bytes += len(data)
                so_far, last = base64.b32encode(digest.digest()).decode(), read_bytes == total
                if refers_to:
                    row = (page, 0, True, "revisit", int(refers_to.rpartition(":")[2][:-1]), total, stored)
                else:
                    if len(data) < int(fields["Content-Length"]) or last and so_far != stored:
                        raise ValueError(f"damaged record of page {page}")
                    row = (page, chunk, last, "response", None, read_bytes, so_far)
                rows.append((*row, data if with_data else None))
                chunk += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], schema=schema
                )

    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema([(field.split()[0], kind) for field, kind in zip(CHUNKS.split(", "), kinds)])
    records = spark.read.text(path, lineSep=RECORD_END + VERSION)
    return map_batches(records.select(F.col("value").cast("binary")), read, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, read the archive back and list its records."""
    path = shared_path(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    records = read_archive(spark, path, with_data=False).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
