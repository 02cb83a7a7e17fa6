"""Access to exports stored as text files in an S3-compatible object store."""

from __future__ import annotations

from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.frames import union_all
from ledgermill.sources.exports import read_text_files
from ledgermill.sources.layouts import LAYOUTS
from ledgermill.storage.files import read_file
from ledgermill.storage.scratch import checkpoint


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an object store. Traffic is encrypted unless ``tls`` is disabled.

    Access keys are deliberately left to Hadoop's credential providers, so they cannot leak into
    query plans, logs or results. If ``endpoint`` is omitted, Hadoop's configured endpoint applies.
    """

    endpoint: str | None = None
    port: int | None = None
    path_style_access: bool = True
    tls: bool = True

    def __post_init__(self) -> None:
        if self.endpoint is not None and any(char in self.endpoint for char in "@/"):
            raise ValueError(
                "Give the endpoint as a host name, without scheme or credentials."
            )
        if self.port is not None and self.endpoint is None:
            raise ValueError("A port needs an endpoint.")

    def hadoop_settings(self, bucket: str) -> dict[str, str]:
        """Return S3A settings scoped to ``bucket``, so other buckets are unaffected."""
        settings = {
            "path.style.access": str(self.path_style_access).lower(),
            "connection.ssl.enabled": str(self.tls).lower(),
        }
        if self.endpoint is not None:
            port = "" if self.port is None else f":{self.port}"
            settings["endpoint"] = self.endpoint + port
        return {
            f"fs.s3a.bucket.{bucket}.{key}": value for key, value in settings.items()
        }

    def attach(self, spark: SparkSession, location: str) -> None:
        """Configure the session to use this store for the bucket in an ``s3a://`` location.

        This is a no-op for other locations, such as local directories.
        """
        scheme, _, path = str(location).partition("://")
        if scheme != "s3a":
            return
        bucket = path.partition("/")[0]
        if any(char in bucket for char in "@:"):
            raise ValueError(
                "Keep credentials out of locations; use a credential provider."
            )
        for key, value in self.hadoop_settings(bucket).items():
            spark.conf.set(key, value)


def list_export_files(
    spark: SparkSession, root: str, store: ObjectStoreConfig | None = None
) -> DataFrame:
    """Return statistics for each text file in the four exports, to verify an upload is complete.

    Columns: ``export_name``, ``file_name``, ``line_count`` (including headers and malformed lines),
    ``empty_lines`` and ``byte_count`` (UTF-8, excluding line terminators).
    """
    if store is not None:
        store.attach(spark, root)
    lines = union_all(
        read_text_files(spark, root, layout).select(
            F.lit(layout.export).alias("export_name"),
            "file_name",
            "file_path",
            F.octet_length("line").alias("bytes"),
        )
        for layout in LAYOUTS
    )
    file_stats = checkpoint(
        lines.groupBy("export_name", "file_name", "file_path").agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("bytes") == 0).alias("empty_lines"),
            F.sum("bytes").alias("byte_count"),
        )
    )
    # Spark's text reader strips the byte order mark (BOM), but we count it as part of line 1.
    has_bom = F.startswith("head", F.lit(BOM_UTF8))
    has_bom_only_line = F.col("head").isin(
        *(BOM_UTF8 + eol for eol in (b"", b"\r", b"\n"))
    )
    return (
        file_stats.join(_read_file_heads(file_stats), "file_path")
        .groupBy("export_name", "file_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            (F.sum("empty_lines") - F.count_if(has_bom_only_line)).alias("empty_lines"),
            (F.sum("byte_count") + len(BOM_UTF8) * F.count_if(has_bom)).alias(
                "byte_count"
            ),
        )
    )


def _read_file_heads(files: DataFrame) -> DataFrame:
    """Read the first bytes of each ``file_path`` into ``head``, with one small request per file."""
    spark = files.sparkSession
    paths = [path for (path,) in files.select("file_path").collect()]
    with ThreadPoolExecutor() as pool:
        heads = pool.map(
            lambda path: read_file(spark, unquote(path), len(BOM_UTF8) + 1), paths
        )
    schema = pa.schema({"file_path": pa.string(), "head": pa.binary()})
    return spark.createDataFrame(pa.table([paths, list(heads)], schema=schema))
