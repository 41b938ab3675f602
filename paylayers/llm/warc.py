"""Content-addressed web archive.

Payload bytes are stored once under their SHA-256 digest. The exact headers of every record are
stored beside them, and a join of both gives back the original WARC records byte by byte.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.session import work_dir

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 digest of bytes in upper-case base32, as WARC headers write it."""
    digest = F.sha1(data)
    letters = []
    for start in range(1, 41, 5):  # 5 hex digits are 20 bits, or 4 letters
        bits = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [
            F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
            for shift in (15, 10, 5, 0)
        ]
    return F.concat(*letters)


def _header_bytes(captured: str) -> Column:
    """WARC and HTTP headers of a record, each closed by its empty line."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    is_revisit = F.col("record_type") == "revisit"
    block_bytes = F.length(http) + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    identity = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit(f"WARC-Record-ID: <{_RECORD_ID}"), identity, F.lit(">")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(is_revisit, F.lit(f"WARC-Profile: {_REVISIT_PROFILE}")),
        F.when(is_revisit, F.concat(F.lit(f"WARC-Refers-To: <{_RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")),
    )
    return F.concat(lines, F.lit("\r\n\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, archive: str, smallest_shared: int = 0) -> None:
    """Archive page_id, url and html as ``<archive>/payloads`` and ``<archive>/records``.

    Of the pages with equal payloads, the one with the smallest page_id is the response and the
    others revisit it; payloads under ``smallest_shared`` bytes are responses all. A null html is
    an empty payload, a null url has no target line. Rows that repeat the response's page_id are
    responses too. A page without id is a response unless a page with an id has its payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    contents = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    contents.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{archive}/payloads")

    described = contents.select(
        "page_id",
        "url",
        "address",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    first = described.groupBy("address").agg(F.min("page_id").alias("first_id"))
    shared = (F.col("payload_bytes") >= smallest_shared) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    captured = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    described.join(first, "address").withColumn(
        "record_type", F.when(shared, "revisit").otherwise("response")
    ).withColumn("refers_to", F.when(shared, F.col("first_id"))).select(
        "address", _header_bytes(captured).alias("header")
    ).write.parquet(f"{archive}/records")


def _verified(spark: SparkSession, archive: str) -> DataFrame:
    """Stored payloads; reading one whose bytes don't match its address is an error."""
    stored = spark.read.parquet(f"{archive}/payloads")
    intact = F.sha2("payload", 256) == F.col("address")
    return stored.select(
        "address",
        F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")))
        .alias("payload"),
    )


def _field(name: str) -> Column:
    """Value of a WARC header line, null if the record has none."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def _page_id(name: str) -> Column:
    return F.regexp_extract(_field(name), f"{_RECORD_ID}([^>]*)", 1)


def _rebuilt(spark: SparkSession, archive: str) -> DataFrame:
    """header, stored payload and complete record of every entry."""
    body = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{archive}/records")
        .join(_verified(spark, archive), "address")
        .select("header", "payload", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))
    )


def read_records(spark: SparkSession, archive: str) -> DataFrame:
    """Complete WARC records: page_id (text) and record, the exact bytes of a WARC file's record."""
    return _rebuilt(spark, archive).select(_page_id("WARC-Record-ID").alias("page_id"), "record")


def read_catalogue(spark: SparkSession, archive: str) -> DataFrame:
    """What the archive holds for every page, measured on its complete records.

    A revisit has no payload of its own, so the stored one is measured. A record whose lengths or
    digest don't match its headers is an error.
    """
    text, size = F.col("record").cast("string"), F.octet_length("record")
    warc_head, both_heads = (F.substring_index(text, "\r\n\r\n", n) for n in (1, 2))
    start = F.octet_length(both_heads) + 4
    own = F.substring(F.col("record"), start + 1, size - start - 4)
    measured = (
        _rebuilt(spark, archive)
        .select(
            "header",
            (size - F.octet_length(warc_head) - 8).alias("block_bytes"),
            F.regexp_extract(both_heads, r"Content-Length: (\d+)$", 1).alias("http_length"),
            F.when(_field("WARC-Type") == "response", own).otherwise(F.col("payload")).alias("payload"),
        )
        .select(
            "header",
            "block_bytes",
            "http_length",
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
        )
    )
    intact = (
        (_field("Content-Length") == F.col("block_bytes").cast("string"))
        & (F.col("http_length") == F.col("payload_bytes").cast("string"))
        & (_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest"))
    )
    damaged = F.raise_error(F.concat(F.lit("damaged record "), _page_id("WARC-Record-ID")))
    return measured.select(
        _page_id("WARC-Record-ID").try_cast("long").alias("page_id"),
        F.when(intact, F.col("payload_bytes")).otherwise(damaged).alias("payload_bytes"),
        "payload_digest",
        _field("WARC-Type").alias("record_type"),
        _page_id("WARC-Refers-To").try_cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    archive = work_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), archive)
    return read_catalogue(spark, archive)
