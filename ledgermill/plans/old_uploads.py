"""Convert legacy nested-array result files into tables and compare them across runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.dates import month_start
from ledgermill.functions.numbers import safe_divide
from ledgermill.operators.asof import with_next_event
from ledgermill.operators.frames import union_all
from ledgermill.sources.uploads import (
    NUMBER_PATTERN,
    STRING_PATTERN,
    parse_body_records,
    parse_json_bigint,
    parse_upload_paths,
    is_valid_body,
    read_uploads,
    parse_json_string,
    json_tuple_pattern,
    explode_upload_records,
)
from ledgermill.storage.parallel import side_by_side
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import checkpoint

# Legacy contract rankings wrote this constant next to each total.
_CONTRACT_MARKER = "ct"


@dataclass(frozen=True)
class UploadSpec:
    """Schema of an upload type, ``<name>.txt``, whose records end with a total and a count.

    ``texts`` names the string fields: the record key, then any that precede the total. These may
    include a ``month`` field and the field named by ``label``.
    """

    name: str
    texts: tuple[str, ...]
    label: str | None = None

    def judge(self, uploads: DataFrame) -> DataFrame:
        """Validate uploads of this type, adding a rejection ``reason`` (null if valid).

        The reason is 'shape' for a malformed body, or 'count' if a count is not a 64-bit integer.
        """
        value_pattern = json_tuple_pattern(
            *[STRING_PATTERN] * (len(self.texts) - 1), NUMBER_PATTERN, NUMBER_PATTERN
        )
        counts = F.transform(
            parse_body_records(), lambda record: F.element_at(record, -1)
        )
        has_invalid_count = F.exists(
            counts, lambda count: parse_json_bigint(count).isNull()
        )
        reason = F.when(~is_valid_body(value_pattern), "shape").when(
            has_invalid_count, "count"
        )
        matching_uploads = uploads.where(
            F.col("object_path").endswith(f"/{self.name}.txt")
        )
        return matching_uploads.withColumn("reason", reason)

    def flatten(self, uploads: DataFrame) -> DataFrame:
        """Flatten the valid uploads of this type into one row per record."""
        key_col, *string_cols = self.texts
        return explode_upload_records(
            self.judge(uploads).where(F.isnull("reason"))
        ).select(
            "object_path",
            "record_no",
            F.col("record_key").alias(key_col),
            *(
                parse_json_string(F.get("items", i)).alias(name)
                for i, name in enumerate(string_cols)
            ),
            F.get("items", len(string_cols)).try_cast("double").alias("total"),
            parse_json_bigint(F.get("items", len(string_cols) + 1)).alias("tx_count"),
        )

    def with_means(self, df: DataFrame) -> DataFrame:
        """Project flattened rows to the schema shared by all upload types and add ``average``."""
        month = F.col("month") if "month" in self.texts else F.lit(None).cast("string")
        # Empty strings are read back from CSV as null, but an upload's label is never null.
        label = (
            F.coalesce(self.label, F.lit(""))
            if self.label
            else F.lit(None).cast("string")
        )
        return df.select(
            "object_path",
            "record_no",
            month_start(month).alias("month_start"),
            label.alias("label"),
            "total",
            "tx_count",
            safe_divide("total", "tx_count").alias("average"),
        )


UPLOAD_SPECS = (
    UploadSpec("categories", ("month", "category"), label="category"),
    UploadSpec("listings", ("scam_id",), label="scam_id"),
    UploadSpec("gas", ("month",)),
    UploadSpec("prices", ("month",)),
)


def old_uploads_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten uploaded scam and gas results into four CSV tables and compute averages from them.

    A fifth table, ``refused``, lists the uploads of these types that failed validation.
    """
    run = Run(spark, "old_uploads_to_csv", output_dir)
    uploads = read_uploads(spark, data_dir)
    flattened = {spec: spec.flatten(uploads) for spec in UPLOAD_SPECS}
    rejected = union_all(spec.judge(uploads) for spec in UPLOAD_SPECS).where(
        F.isnotnull("reason")
    )
    with side_by_side(spark) as submit:
        submit(run.write_csv, "refused", rejected.select("object_path", "reason"))
        for spec, df in flattened.items():
            submit(run.write_csv, spec.name, df)
    return union_all(
        spec.with_means(run.read_csv(spec.name, df.schema))
        for spec, df in flattened.items()
    )


def extract_metrics(uploads: DataFrame) -> DataFrame:
    """Return one row per numeric value in each record of every valid upload, of any type.

    ``label`` is the first string after the record key, or null if that is the contract marker.
    """

    def is_string(item: Column) -> Column:
        return item.startswith('"')

    first_string = parse_json_string(F.get(F.filter("items", is_string), 0))
    numbers = F.filter("items", lambda item: ~is_string(item))
    return (
        explode_upload_records(uploads.where(is_valid_body()))
        .withColumn("label", F.nullif(first_string, F.lit(_CONTRACT_MARKER)))
        .select("*", F.posexplode(numbers).alias("position", "number"))
        .select(
            "object_path",
            "record_no",
            (F.col("position") + 1).alias("number_no"),
            "record_key",
            "label",
            F.col("number").cast("double").alias("figure"),
        )
    )


def parse_old_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded results into typed rows and write a CSV listing the malformed uploads."""
    uploads = read_uploads(spark, data_dir)
    body_bytes = F.octet_length("body").alias("body_bytes")
    malformed = uploads.where(~is_valid_body()).select("object_path", body_bytes)
    Run(spark, "parse_old_uploads", output_dir).write_csv("unreadable", malformed)
    return extract_metrics(uploads)


def pair_consecutive_uploads(uploads: DataFrame) -> DataFrame:
    """Pair each ``object_path`` with the ``previous_path`` for the same bucket, job and file.

    Malformed and undated uploads are skipped. The first upload of a file produces no row.
    """
    join_keys = ["bucket_name", "job_name", "file_name"]
    epoch_seconds = F.unix_seconds(F.concat("run_time", F.lit("Z")).cast("timestamp"))
    runs = checkpoint(
        parse_upload_paths(uploads.where(is_valid_body())).withColumn(
            "second", epoch_seconds
        )
    )
    shifted_runs = runs.withColumn("second", F.col("second") + 1)
    return (
        with_next_event(shifted_runs, runs, join_keys, "second", ["object_path"])
        .where(F.isnotnull("next_event"))
        .select("next_event.object_path", F.col("object_path").alias("previous_path"))
    )


def compare_reruns(uploads: DataFrame) -> DataFrame:
    """Return one row per metric 'added', 'removed' or 'changed' since the previous upload.

    Metrics are keyed by ``record_key``, ``label`` (empty if missing) and ``number_no``. For
    duplicate keys within an upload, the last record is used. Values are compared as doubles.
    """
    path_cols = ["object_path", "previous_path"]
    metric_keys = ["record_key", "label", "number_no"]
    exploded_pairs = pair_consecutive_uploads(uploads).withColumn(
        "path", F.explode(F.array(*path_cols))
    )
    metrics = (
        extract_metrics(uploads)
        .withColumnRenamed("object_path", "path")
        .fillna({"label": ""})
    )

    def last_value(path_col: str) -> Column:
        return F.max_by(
            "figure", F.when(F.col("path") == F.col(path_col), F.col("record_no"))
        )

    old = F.col("old_figure")
    new = F.col("new_figure")
    outcome = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        metrics.join(exploded_pairs, "path")
        .groupBy(*path_cols, *metric_keys)
        .agg(
            last_value("previous_path").alias("old_figure"),
            last_value("object_path").alias("new_figure"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            "object_path",
            *metric_keys,
            "previous_path",
            outcome.alias("outcome"),
            old,
            new,
        )
    )


def old_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics that each rerun added, removed or changed in an uploaded result."""
    return compare_reruns(read_uploads(spark, data_dir))
