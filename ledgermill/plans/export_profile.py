"""Field-level profiling of the exports, for validating layouts against files from a new source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.numbers import parse_amount, parse_integer
from ledgermill.operators.frames import union_all
from ledgermill.sources.exports import read_lines
from ledgermill.sources.layouts import LAYOUTS, Layout
from ledgermill.sources.records import (
    get_configured_header,
    has_expected_field_count,
    is_header,
    with_fields,
)
from ledgermill.storage.runs import Run

# Size of a SHA-256 digest. Longer values are hashed to reduce shuffle size.
_DIGEST_BYTES = 32


def profile_fields(
    lines: DataFrame, layout: Layout, header: str | None = None
) -> DataFrame:
    """Return per-field counts of empty, integer, amount and distinct values, plus length stats.

    Only lines with the layout's field count are profiled, excluding the layout's own header and
    ``header``. If given, ``header`` also supplies the field names. Values are not trimmed, lengths
    are in code points, and all metrics are 0 if there are no valid lines.
    """
    spark = lines.sparkSession
    field_names = layout.names if header is None else header.split(",")
    if len(field_names) != layout.width:
        raise ValueError(
            f"A header of {layout.export} must have {layout.width} fields."
        )
    is_header_line = is_header(spark, layout) | F.col("line").eqNullSafe(header)
    text, length = F.col("text"), F.length("text")
    digest = F.unhex(F.sha2(text, 256))
    distinct_key = F.when(length > _DIGEST_BYTES, digest).otherwise(text.cast("binary"))
    stats = (
        with_fields(lines)
        .where(has_expected_field_count(layout) & ~is_header_line)
        .select(F.posexplode("fields").alias("field_no", "text"))
        .groupBy("field_no")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(text == "").alias("empty_count"),
            F.count(parse_integer(text)).alias("integer_count"),
            F.count(parse_amount(text)).alias("amount_count"),
            F.count_distinct(length, distinct_key).alias("distinct_count"),
            F.sum(length).alias("total_length"),
            F.max(length).cast("bigint").alias("max_length"),
        )
    )
    fields = spark.range(1).select(
        F.lit(layout.export).alias("export_name"),
        F.posexplode(F.lit(field_names)).alias("field_no", "field_name"),
    )
    profile = fields.join(stats, "field_no", "left").fillna(0)
    return profile.select(*fields.columns, *stats.drop("field_no").columns)


def export_profile_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write a profile of every field in the four exports, for validating their layouts.

    The profile is written as JSON to ``<output_dir>/export_profile_job_<run id>``, using the field
    names from any configured headers. Rerunning a completed run only reads its existing result.
    """
    run = Run(spark, "export_profile_job", output_dir, run_id)
    profile = union_all(
        profile_fields(
            read_lines(spark, data_dir, layout),
            layout,
            get_configured_header(spark, layout),
        )
        for layout in LAYOUTS
    )
    if not run.is_finished("profile"):
        run.write_json("profile", profile)
    return run.read_json("profile", profile.schema)
