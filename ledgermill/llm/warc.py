"""Build, parse, read and write WARC 1.1 records (ISO 28500).

A record consists of a ``header``, a ``payload`` and two CRLFs. The header is everything before the
payload: the WARC fields and, if the record contains an HTTP message, its HTTP header.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.workers import map_rows
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table

RECORD_END = b"\r\n\r\n"
# Pages have no capture timestamp, and a fixed default keeps archives reproducible.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"


def page_payload() -> Column:
    """Return the ``html`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("html").cast("binary"), F.lit(b""))


def payload_key(payload: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest used as a payload's collision-resistant storage key."""
    return F.sha2(payload, 256)


def sha1_to_base32(sha1_hex: ColumnOrName) -> Column:
    """Convert a SHA-1 hex digest to the Base32 encoding used in WARC fields.

    Each group of ten hex digits maps to eight Base32 digits.
    """
    hex_groups = (F.substring(sha1_hex, start, 10) for start in range(1, 40, 10))
    base32_groups = (F.lpad(F.conv(group, 16, 32), 8, "0") for group in hex_groups)
    return F.translate(F.concat(*base32_groups), _SPARK_BASE32_DIGITS, _BASE32_DIGITS)


def build_page_headers(
    pages: DataFrame, captured_at: str = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a ``header`` and ``payload_key`` from each page's ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes the response record, and the rest become revisit records with no payload and a null
    key. Null IDs sort first, and all rows tied for the largest ID become responses. A null URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded to keep the header valid.
    """
    payload = page_payload()
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    page = F.struct(F.col("page_id").cast("long").alias("id"), url.alias("url"))
    digests = as_table(
        pages.select(
            page.alias("page"),
            payload_key(payload).alias("payload_key"),
            F.sha1(payload).alias("sha1"),
            F.octet_length(payload).alias("size"),
        )
    )
    duplicate_payloads = (
        digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.max("page").alias("latest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.isnotnull("latest") & ~F.col("page.id").eqNullSafe(
        F.col("latest.id")
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    stored_payload_size = F.when(is_revisit, 0).otherwise(F.col("size"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Page-ID": F.col("page.id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("latest")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("latest.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_payload_size,
    }
    # Fields with null values are omitted.
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return lookup_join(digests, duplicate_payloads, "payload_key", "left").select(
        header.cast("binary").alias("header"),
        F.when(~is_revisit, F.col("payload_key")).alias("payload_key"),
    )


def get_header_field(name: str, header: ColumnOrName = "header") -> Column:
    """Extract a WARC field's value from a header, or return null if the field is missing."""
    warc_fields = F.substring_index(
        as_column(header).cast("string"), RECORD_END.decode(), 1
    )
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return F.nullif(F.regexp_extract(warc_fields, pattern, 1), F.lit(""))


def split_records(records: DataFrame) -> DataFrame:
    """Split each binary ``record`` into ``header`` and ``payload``.

    The job fails if a record's length does not match its ``Content-Length``.
    """

    def offset_after_blank_line(occurrence: int) -> Column:
        prefix = F.substring_index(
            F.col("record").cast("string"), RECORD_END.decode(), occurrence
        )
        return F.octet_length(prefix) + len(RECORD_END)

    end = F.octet_length("record") - len(RECORD_END)
    is_complete = (
        offset_after_blank_line(1)
        + get_header_field("Content-Length", "record").try_cast("int")
        == end
    )
    is_http = F.lower(get_header_field("Content-Type", "record")).startswith(
        "application/http"
    )
    header_size = F.when(is_http, F.least(offset_after_blank_line(2), end)).otherwise(
        offset_after_blank_line(1)
    )
    length_error = F.raise_error(
        "A WARC record is not as long as its Content-Length says."
    )
    return records.withColumn(
        "size", F.when(is_complete, header_size).otherwise(length_error)
    ).select(
        F.substring("record", 1, "size").alias("header"),
        F.substring("record", F.col("size") + 1, end - F.col("size")).alias("payload"),
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from each ``record``, resolving revisits to their response records.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the response
    payload), ``record_type`` and ``refers_to`` (the response's ``page_id``, set only for revisits).
    """
    metadata = as_table(
        split_records(records).select(
            get_header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            get_header_field("WARC-Type").alias("record_type"),
            F.coalesce(
                get_header_field("WARC-Refers-To"), get_header_field("WARC-Record-ID")
            ).alias("response_id"),
            F.octet_length("payload").cast("long").alias("size"),
            F.sha1("payload").alias("sha1"),
        )
    )
    response_struct = F.struct("page_id", "size", "sha1").alias("response")
    responses = metadata.where(F.col("record_type") == "response").select(
        "*", response_struct
    )
    revisits = metadata.where(F.col("record_type") == "revisit")
    revisit_targets = (
        responses.select("response_id", "response")
        .distinct()
        .join(revisits.select("response_id").distinct(), "response_id")
    )
    return responses.unionByName(
        lookup_join(revisits, revisit_targets, "response_id", "left")
    ).select(
        "page_id",
        F.col("response.size").alias("payload_bytes"),
        sha1_to_base32("response.sha1").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory, preserving each ``record``'s bytes."""
    # The text writer copies bytes without validation, and lineSep restores the record terminator.
    body = F.substring("record", 1, F.octet_length("record") - len(RECORD_END)).cast(
        "string"
    )
    records.select(body).write.text(path, compression, lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame with one ``record`` per row.

    Each task holds one raw file in memory and decompresses it record by record. A corrupt file
    fails the job.
    """
    files = spark.read.load(path, "binaryFile").select("path", "content")
    return map_rows(files, _parse_warc_files, "record binary")


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID (version 8) so that task retries write the same ID."""
    digest = F.sha2(F.concat(F.to_json(page_col), "payload_key"), 256)
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _parse_warc_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        buffer = io.BytesIO(content)
        stream = gzip.open(buffer) if content.startswith(_GZIP_MAGIC) else buffer
        while fields := stream.readline():
            while not fields.endswith(RECORD_END) and (line := stream.readline()):
                fields += line
            length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", fields)
            if not fields.startswith(b"WARC/") or length_match is None:
                raise ValueError(f"{path} holds something other than WARC records.")
            block = stream.read(int(length_match[1]))
            if stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(f"{path} holds a record that is cut off.")
            yield (fields + block + RECORD_END,)
