"""Line readers for the four comma-separated exports.

An export resolves to the first of these that exists under the root directory: a line table such as
``tx_lines.parquet``, a directory of text files such as ``tx_lines/``, or a single text file such as
``transactions.csv``. All three provide the columns ``file_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.numbering import number_chunked_rows
from ledgermill.sources.layouts import Layout
from ledgermill.sources.records import ValidationRule, parse_valid_records
from ledgermill.sources.tables import Table, file_stream_reader, stream_glob
from ledgermill.storage.files import exists, join_path


def line_table(layout: Layout) -> Table:
    return Table(layout.export, "line_id bigint, file_name string, line string")


def read_lines(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read an export's lines from its line table, falling back to its text files."""
    table = line_table(layout)
    if table.exists(spark, root):
        return table.read(spark, root).select("file_name", "line")
    return read_text_files(spark, root, layout).select("file_name", "line")


def read_numbered_lines(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read an export's lines with a ``line_id`` that gives their arrival order.

    Text files are assumed to arrive in path order. Numbering their lines writes a copy to the
    shared directory, so use ``read_lines`` when order does not matter.
    """
    table = line_table(layout)
    if table.exists(spark, root):
        return table.read(spark, root)
    lines = read_text_files(spark, root, layout)
    numbered = number_chunked_rows(lines, ["file_path", "split_start"], "position")
    return numbered.select(
        (F.col("position") + 1).alias("line_id"), "file_name", "line"
    )


def stream_lines(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Stream an export's lines as new files arrive."""
    table = line_table(layout)
    if table.exists(spark, root):
        return table.stream(spark, root)
    raw_lines = file_stream_reader(spark).text(
        stream_glob(root, _resolve_export_name(spark, root, layout))
    )
    return raw_lines.select(
        _source_file_name().alias("file_name"), F.col("value").alias("line")
    )


def read_records(
    spark: SparkSession, root: str, rule: ValidationRule, *field_names: str
) -> DataFrame:
    """Read the given fields as typed columns from non-header export lines that pass ``rule``."""
    return parse_valid_records(read_lines(spark, root, rule.layout), rule, *field_names)


def read_text_files(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Read every line of an export's UTF-8 text files, with source file metadata.

    A multipart file may be stored in a ``file_name=<name>`` partition directory. Columns:
    ``file_name``, ``line``, ``file_path`` and ``split_start`` (the offset of the line's split).
    """
    path = join_path(root, _resolve_export_name(spark, root, layout))
    raw_lines = spark.read.text(path)
    file_name = _source_file_name()
    if "file_name" in raw_lines.columns:
        raw_lines = spark.read.schema("value string, file_name string").text(path)
        file_name = F.coalesce("file_name", F.lit(""))
    return raw_lines.select(
        file_name.alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _resolve_export_name(spark: SparkSession, root: str, layout: Layout) -> str:
    return (
        layout.export
        if exists(spark, join_path(root, layout.export))
        else layout.single_file
    )


def _source_file_name() -> Column:
    # Spark percent-encodes the name. Escape plus signs so they are not decoded as spaces.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
