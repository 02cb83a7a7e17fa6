"""Jobs that load the text exports into typed Parquet tables.

A load publishes its tables atomically as one version of ``<output_dir>/<name>``, so a rerun
replaces the previous load and a failed run leaves it in place. Invalid lines go to the ``rejected``
table with their ``reason``. Every input line is either loaded or rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.dates import utc_month
from ledgermill.operators.frames import union_all
from ledgermill.sources.exports import read_numbered_lines
from ledgermill.sources.layouts import (
    BLOCK,
    CONTRACT,
    HASH_COLUMNS,
    LAYOUTS,
    TRANSACTION,
    Layout,
)
from ledgermill.sources.records import (
    BLOCK_WIDTH,
    CONTRACT_WIDTH,
    TX_TIME,
    ValidationRule,
    with_rejection_reason,
    needs_quoting,
    split_valid_and_rejected,
    typed_fields,
)
from ledgermill.storage.scratch import as_table
from ledgermill.storage.versions import open_output


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction export into a typed table partitioned by month.

    A valid line has 15 fields and a parseable timestamp. Other unparseable numbers become null.
    """
    lines = read_numbered_lines(spark, data_dir, TRANSACTION)
    valid, rejected = _parse_and_split_lines(lines, TX_TIME, typed_fields(TRANSACTION))
    txs = valid.select("line_id", utc_month().alias("month"), *TRANSACTION.names)
    # Rebalance to avoid small files for low-volume months and to split skewed months across tasks.
    tables = {"transactions": txs.hint("rebalance", "month"), "rejected": rejected}
    output = open_output(spark, output_dir, "transactions")
    return output.publish(tables, partitions={"transactions": "month"})["transactions"]


def load_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the block export into a narrow typed table and a separate table of its hash columns.

    The hashes take most of a block's space and are rarely read. The join key is ``line_id``.
    """
    lines = read_numbered_lines(spark, data_dir, BLOCK)
    valid, rejected = _parse_and_split_lines(lines, BLOCK_WIDTH, typed_fields(BLOCK))
    tables = {
        "blocks": valid.drop(*HASH_COLUMNS),
        "hashes": valid.select("line_id", *HASH_COLUMNS),
        "rejected": rejected,
    }
    return open_output(spark, output_dir, "blocks").publish(tables)["blocks"]


def load_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the contract export into a typed table using quote-aware parsing.

    A contract with several methods lists them in one quoted field. A plain comma split would reject
    such lines; here they are loaded and flagged as ``recovered``.
    """
    lines = read_numbered_lines(spark, data_dir, CONTRACT)
    columns = [*typed_fields(CONTRACT), needs_quoting(CONTRACT).alias("recovered")]
    valid, rejected = _parse_and_split_lines(
        lines, CONTRACT_WIDTH, columns, quoted=True
    )
    tables = {"contracts": valid, "rejected": rejected}
    return open_output(spark, output_dir, "contracts").publish(tables)["contracts"]


def find_invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw numbered lines that any report rejects, with their first validation error."""
    _, rejected = split_valid_and_rejected(
        lines, ValidationRule("every_report", layout, layout.checked_fields)
    )
    export_name = F.lit(layout.export).alias("export_name")
    return rejected.select(export_name, "line_id", "file_name", "reason", "line")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine export lines that any report rejects, with their source and reason, for repair."""
    invalid_lines = union_all(
        find_invalid_lines(read_numbered_lines(spark, data_dir, layout), layout)
        for layout in LAYOUTS
    )
    return open_output(spark, output_dir, "quarantine").publish(
        {"lines": invalid_lines}
    )["lines"]


def _parse_and_split_lines(
    lines: DataFrame,
    rule: ValidationRule,
    columns: Sequence[Column],
    quoted: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse an export in one pass and return its valid rows (as ``columns``) and rejected lines.

    The parsed data is materialized, so all tables in a load see the same lines and each rereads
    only its own columns.
    """
    rejected = F.when(F.isnotnull("reason"), F.struct(*lines.columns, "reason")).alias(
        "rejected"
    )
    validated = with_rejection_reason(lines, rule, quoted)
    parsed = as_table(
        validated.select("line_id", *columns, rejected), compression="snappy"
    )
    is_valid = F.isnull("rejected.reason")
    return parsed.where(is_valid).drop("rejected"), parsed.where(~is_valid).select(
        "rejected.*"
    )
