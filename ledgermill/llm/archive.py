"""A content-addressed archive of WARC records with deduplicated payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.warc import (
    RECORD_END,
    UNKNOWN_DATE,
    build_page_headers,
    page_payload,
    payload_key,
    split_records,
)
from ledgermill.operators.joins import find_hot_keys, lookup_join
from ledgermill.settings import SHUFFLE_PARTITIONS
from ledgermill.storage.files import join_path, list_names
from ledgermill.storage.versions import VersionedFolder

_HEADERS_DIR = "headers"
_PAYLOADS_PREFIX = "payloads-"


class Archive:
    """Two Parquet tables committed atomically, so an interrupted job leaves no partial archive.

    ``headers`` has each record's exact ``header`` and its ``payload_key``, null if it has no
    payload. ``payloads-<buckets>`` has each distinct ``payload``, bucketed by that key: payloads
    are shuffled on write, but not when records are reconstructed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: str = UNKNOWN_DATE,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Overwrite the archive with one response or revisit record per row of ``pages``.

        A null ``html`` is treated as empty, duplicate rows produce separate records, extra columns
        are ignored, and empty input produces an empty archive. See ``build_page_headers`` for ids,
        URLs and tie-breaking.
        """
        headers = build_page_headers(pages, captured_at, min_revisit_bytes)
        self._store(headers, pages.select(page_payload().alias("payload")))

    def store_records(self, records: DataFrame) -> None:
        """Overwrite the archive with existing WARC records of any type."""
        parts = split_records(records)
        has_payload = F.octet_length("payload") > 0
        key = F.when(has_payload, payload_key("payload")).alias("payload_key")
        self._store(
            parts.select("header", key), parts.select("payload").where(has_payload)
        )

    def headers(self) -> DataFrame:
        return self._folder.read(_HEADERS_DIR)

    def payloads(self) -> DataFrame:
        """Return each ``payload_key`` and ``payload``. A digest mismatch on read fails the job."""
        names = list_names(self._spark, self._folder.current)
        (name,) = (name for name in names if name.startswith(_PAYLOADS_PREFIX))
        location = (
            join_path(self._folder.current, name)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (payload_key STRING, payload BINARY) USING parquet
                CLUSTERED BY (payload_key) INTO {name.removeprefix(_PAYLOADS_PREFIX)} BUCKETS
                LOCATION '{location}'"""
            )
            digest_error = F.raise_error(
                "A stored payload no longer matches its digest."
            )
            digest_matches = payload_key("payload") == F.col("payload_key")
            verified_payload = F.when(digest_matches, F.col("payload")).otherwise(
                digest_error
            )
            return self._spark.table(table).withColumn("payload", verified_payload)

    def records(self) -> DataFrame:
        """Reconstruct every ``record`` byte for byte. A missing payload fails the job."""
        headers = self.headers()
        payloads = self.payloads()
        header_only = headers.where(F.isnull("payload_key")).withColumn(
            "payload", F.lit(b"")
        )
        headers = headers.where(F.isnotnull("payload_key"))
        # Hot keys would skew their buckets, so attach their payloads with a separate lookup join.
        hot_keys = find_hot_keys(headers, ["payload_key"]).select("payload_key")
        joined = lookup_join(headers, hot_keys, "payload_key", "left_anti").join(
            payloads, "payload_key", "left"
        )
        if hot_keys.rows:
            hot_headers = lookup_join(headers, hot_keys, "payload_key", "left_semi")
            hot_payloads = lookup_join(payloads, hot_keys, "payload_key", "left_semi")
            joined = joined.union(
                lookup_join(hot_headers, hot_payloads, "payload_key", "left")
            )
        payload = F.coalesce(
            "payload", F.raise_error("The archive lacks a record's payload.")
        )
        record = F.concat("header", payload, F.lit(RECORD_END)).alias("record")
        return joined.unionByName(header_only).select(record)

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Detect digest collisions during deduplication by comparing size and two other checksums.
        fingerprint = F.struct(
            F.octet_length("payload"), F.crc32("payload"), F.xxhash64("payload")
        )
        collision_error = F.raise_error("Different payloads have the same digest.")
        verified_payload = F.when(
            F.min(fingerprint) == F.max(fingerprint), F.first("payload")
        ).otherwise(collision_error)
        deduplicated = payloads.groupBy(
            payload_key("payload").alias("payload_key")
        ).agg(verified_payload.alias("payload"))
        # Match the bucket count to the aggregation's partition count to write one file per bucket.
        num_buckets = SHUFFLE_PARTITIONS.of(self._spark)
        with self._folder.new_version() as folder, self._table_name() as table:
            headers.write.parquet(join_path(folder, _HEADERS_DIR), compression="zstd")
            path = join_path(folder, f"{_PAYLOADS_PREFIX}{num_buckets}")
            writer = deduplicated.write.bucketBy(num_buckets, "payload_key")
            writer.saveAsTable(table, "parquet", path=path, compression="zstd")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        name = f"payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
