"""Helpers for reading text and joining results back to documents with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.storage.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def row_key(*content_cols: str) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of the given columns.

    Keys sort by ``doc_id``, nulls last.
    """
    hash_inputs = [
        part for name in content_cols for part in (F.isnull(name), F.col(name))
    ]
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("digest"),
    ).alias("row_key")


def to_keyed_rows(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Return ``row_key`` and the full ``row``, nested as a struct to avoid name collisions."""
    return docs.select(row_key(*content_cols), F.struct("*").alias("row"))
