"""A content-addressed web archive: each payload is stored once, under its digest.

An archive is a pair of tables. ``payloads`` maps a SHA-256 digest to the bytes;
``headers`` holds the exact header block of every record and the digest of its
payload. Original records are rebuilt by joining the two. The first capture kept
of equal payloads is a ``response`` record, the others are ``revisit`` records.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import save
from furlong.session import read_table

BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: The WARC 1.1 profile of revisits whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Archive:
    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base 32, as record headers show it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def _field(name: str) -> Column:
    return F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1)


def write_archive(pages: DataFrame, smallest_revisit: int = 0) -> Archive:
    """Archive ``pages`` (page_id, url, html); a null html is an empty payload.

    Of equal payloads of at least ``smallest_revisit`` bytes the record with the
    largest page_id is the response; smaller payloads are always responses. A
    null url is archived as an empty target. A repeated page_id gives a record
    each time. A null page_id is archived without number: as a revisit of an equal
    payload that has one, else as a response.
    """
    captured = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = F.unhex(F.sha2("payload", 256)).alias("digest")
    payloads = save(
        captured.select(digests, "payload", "page_id")
        .groupBy("digest")
        .agg(F.any_value("payload").alias("payload"), F.max("page_id").alias("response_id")),
        "archive_payloads",
    )
    records = captured.select("page_id", "url", digests)
    stored = payloads.select(
        "digest", "response_id", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1")
    )
    revisit = ~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.col("size") >= smallest_revisit)
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {written}\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), F.col("response_id").cast("string"), F.lit(">")))
        .otherwise(""),
        F.lit("\r\nContent-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string"),
        F.lit("\r\n\r\n"),
    )
    headers = save(records.join(stored, "digest").select("page_id", header.alias("header"), "digest"), "archive_headers")
    return Archive(headers, payloads.select("digest", "payload"))


def read_headers(archive: Archive) -> DataFrame:
    """One row per record, parsed from its stored header, with its payload digest."""
    target = F.regexp_extract(_field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return archive.headers.select(
        F.regexp_extract(_field("WARC-Record-ID"), "<urn:page:(.*)>", 1).try_cast("long").alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        target.try_cast("long").alias("refers_to"),
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        "digest",
    )


def original_records(archive: Archive) -> DataFrame:
    """Each record's exact bytes: header, payload (none for a revisit) and end mark."""
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return archive.headers.join(archive.payloads, "digest").select(
        "page_id",
        F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
        "payload",
    )


def verified_records(archive: Archive) -> DataFrame:
    """The archive's records with size and digest taken from the stored payload.

    Every payload read back must still match the digest it is stored under and
    the one in the record's header; otherwise the read fails.
    """
    stored = archive.payloads.select(
        "digest",
        (F.unhex(F.sha2("payload", 256)) == F.col("digest")).alias("intact"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("stored_digest"),
    )
    sound = F.col("intact") & (F.col("stored_digest") == F.col("payload_digest"))
    return read_headers(archive).join(stored, "digest").select(
        "page_id",
        "payload_bytes",
        F.when(sound, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest"))).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read the archive back: size, digest and kind of every record."""
    return verified_records(write_archive(read_table(spark, root, "pages")))
