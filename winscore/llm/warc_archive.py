"""Web archives without repeated payloads.

Only headers (record, digest, length) are shuffled to find equal payloads. The record
with the largest id keeps the payload as a ``response``; the others become ``revisit``
records that refer to it. Archives are WARC 1.1 files written and read by Spark's text
source. Every record carries the archive's own random id in its first header, which no
payload can hold, so archives split safely between tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.runtime import scratch_path, written

#: Payloads below this many bytes are always stored.
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 20_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32; five hex digits make four characters."""

    def encode(digest: Column) -> Column:
        def character(k: Column) -> Column:
            group = F.conv(F.substring(digest, F.floor(k / 4).cast("int") * 5 + 1, F.lit(5)), 16, 2)
            bits = F.substring(F.lpad(group, 20, "0"), (k % 4 * 5 + 1).cast("int"), F.lit(5))
            return F.substring(F.lit(BASE32), F.conv(bits, 2, 10).cast("int") + 1, F.lit(1))

        return F.when(digest.isNotNull(), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), character), ""))

    # Inside the lambda the hash is a value, computed once and not for every character.
    return F.transform(F.array(F.sha1(payload)), encode)[0]


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload, payload_bytes, payload_digest and refers_to to pages with page_id, url, html.

    ``refers_to`` is the page_id of the record that keeps an equal payload, null for that
    record itself. Rows that share the largest page_id of their group all keep it. A null
    html is an empty payload. A null page_id never keeps the payload of a group that has
    another id.
    """
    payload = F.coalesce("html", F.lit(""))
    described = pages.select(
        "page_id", "url", payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("sha1"),
    )
    repeated = written(
        described.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.col("sha1").alias("repeated"), "original"),
        "repeated-payloads",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    resolved = described.join(repeated, F.col("sha1") == F.col("repeated"), "left").withColumn("refers_to", refers)
    return resolved.withColumn("payload_digest", sha1_base32(F.col("payload"))).drop("sha1", "repeated", "original")


def _header_value(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]+", " ")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_record(archive_id: str) -> Column:
    """A resolved page as a WARC record with new headers; the archive adds the two breaks after it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(BREAK * 2),
    )
    kept_bytes = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    reference = F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}{BREAK}WARC-Refers-To: "), _record_id(F.col("refers_to")), F.lit(BREAK)
    )
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Archive-ID: {archive_id}{BREAK}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"{BREAK}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{BREAK}WARC-Target-URI: "), _header_value(F.col("url")),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.lit(BREAK),
        F.when(revisit, reference).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}Content-Length: "),
        (F.octet_length(http) + kept_bytes).cast("string"), F.lit(BREAK * 2),
        http, F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archive(pages: DataFrame, path: str) -> str:
    """Write the pages as deduplicated WARC files to a new folder; returns the archive's id."""
    archive_id = uuid.uuid4().hex
    records = resolve_revisits(pages).select(warc_record(archive_id).alias("value"))
    records.write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return archive_id


def read_archive(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of an archive written here: headers, and the payload of responses.

    Digest and length of a response are taken from the payload itself, those of a revisit
    from its headers.
    """
    separator = f"WARC/1.1{BREAK}WARC-Archive-ID: {archive_id}{BREAK}"
    parts = F.split("value", BREAK * 2, 3)
    records = spark.read.option("lineSep", separator).text(path).where("value != ''").select(parts.alias("parts"))
    headers, http = F.col("parts")[0], F.col("parts")[1]

    def header(block: Column, name: str) -> Column:
        return F.regexp_extract(block, rf"(?m)^{name}: ([^\r\n]*)", 1)

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(header(headers, name), r"page:(-?\d+)", 1), F.lit(""))

    payload = F.when(header(headers, "WARC-Type") == "response", F.expr("left(parts[2], length(parts[2]) - 4)"))
    return records.select(
        page("WARC-Record-ID").cast("long").alias("page_id"),
        header(headers, "WARC-Type").alias("record_type"),
        header(headers, "WARC-Target-URI").alias("url"),
        page("WARC-Refers-To").cast("long").alias("refers_to"),
        payload.alias("payload"),
        F.coalesce(F.octet_length(payload).cast("long"), header(http, "Content-Length").cast("long")).alias("payload_bytes"),
        F.coalesce(sha1_base32(payload), F.substring_index(header(headers, "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of the folder without repeated payloads, and list what the archive holds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    path = scratch_path(spark, "archive")
    records = read_archive(spark, path, write_archive(pages, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
