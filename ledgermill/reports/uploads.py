"""Find and clean result files uploaded by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.text import (
    join_fields,
    split_fields,
    strip_punctuation,
    strip_tokens,
)
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.uploads import parse_upload_paths, read_uploads


def find_latest_runs(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per bucket, job and file, by the run directory's timestamp suffix.

    A file is ``outdated`` if a later run of its job did not upload it. Directories without a valid
    timestamp suffix, such as renamed ones, are ignored.
    """
    runs = parse_upload_paths(uploads)
    job_keys = ["bucket_name", "job_name"]
    latest_files = runs.groupBy(*job_keys, "file_name").agg(
        F.count("*").alias("run_count"),
        F.max_by("object_path", "run_time").alias("object_path"),
        F.max("run_time").alias("run_time"),
    )
    latest_runs = runs.groupBy(*job_keys).agg(F.max("run_time").alias("last_run"))
    is_outdated = (F.col("run_time") < F.col("last_run")).alias("outdated")
    return lookup_join(latest_files, latest_runs, job_keys).select(
        *latest_files.columns, is_outdated
    )


def latest_old_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each result file's latest upload, flagging files missing from the job's latest run."""
    return find_latest_runs(read_uploads(spark, data_dir))


def clean_bodies(uploads: DataFrame) -> DataFrame:
    """Convert each body to plain text, even if it is invalid JSON, to recover corrupt uploads.

    ``unbracketed`` has brackets and quotes removed. ``cleaned`` has all punctuation removed except
    commas, hyphens and periods. ``first_record`` contains the leading fields of ``cleaned``.
    """
    fields = split_fields("cleaned")
    record_width = F.when(
        F.col("object_path").endswith("/categories.txt"), 4
    ).otherwise(3)
    return uploads.select(
        "object_path",
        strip_tokens("body").alias("unbracketed"),
        strip_punctuation("body").alias("cleaned"),
    ).withColumns(
        {
            "field_count": F.array_size(fields),
            "first_record": join_fields(fields, record_width),
        }
    )


def clean_upload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip brackets, quotes and punctuation from each upload and extract its first record."""
    return clean_bodies(read_uploads(spark, data_dir))
