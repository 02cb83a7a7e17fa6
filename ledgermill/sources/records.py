"""Split, validate and cast export lines into typed records.

Spark's CSV reader is unsuitable here: it interprets stray quotes, converts empty strings to null,
and stops validating the field count once columns are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_of
from ledgermill.functions.numbers import WEI, parse_amount, parse_integer
from ledgermill.functions.text import ascii_lower, split_fields, split_quoted_fields
from ledgermill.sources.layouts import BLOCK, CONTRACT, SCAM, TRANSACTION, Layout

_HEADER_CONF_PREFIX = "spark.ledgermill.header."


@dataclass(frozen=True)
class ValidationRule:
    """Check that a line has the layout's field count and a valid number in each required field.

    Reports require different fields, so a line with an invalid number is excluded only from the
    reports that use that field.
    """

    name: str
    layout: Layout
    needs: tuple[str, ...] = ()

    def passes(self) -> Column:
        field_checks = (
            typed_field(self.layout, name).isNotNull() for name in self.needs
        )
        return all_of(has_expected_field_count(self.layout), *field_checks)


TX_TIME = ValidationRule("tx_time", TRANSACTION, ("block_timestamp",))
TX_VALUE = ValidationRule("tx_value", TRANSACTION, ("block_timestamp", "value"))
TX_GAS_PRICE = ValidationRule(
    "tx_gas_price", TRANSACTION, ("block_timestamp", "gas_price")
)
BLOCK_WIDTH = ValidationRule("block_width", BLOCK)
BLOCK_SIZE = ValidationRule("block_size", BLOCK, ("size",))
CONTRACT_WIDTH = ValidationRule("contract_width", CONTRACT)
SCAM_WIDTH = ValidationRule("scam_width", SCAM)

RULES = (
    TX_TIME,
    TX_VALUE,
    TX_GAS_PRICE,
    BLOCK_WIDTH,
    BLOCK_SIZE,
    CONTRACT_WIDTH,
    SCAM_WIDTH,
)


def with_fields(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Add the ``fields`` array column used by this module's expressions.

    Lines are split on every comma by default. With ``quoted`` they are parsed as strict CSV, and
    malformed lines yield null.
    """
    fields = split_quoted_fields("line") if quoted else split_fields("line")
    # Catalyst would inline a plain projection into every predicate that uses it, splitting each
    # line repeatedly. Wrapping it in a generator blocks predicate pushdown.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def parse_valid_records(
    lines: DataFrame, rule: ValidationRule, *field_names: str
) -> DataFrame:
    """Parse the given fields as typed columns from non-header lines that pass ``rule``."""
    # Headers fail numeric parsing, so only rules without required fields need a header check.
    is_valid = rule.passes()
    if not rule.needs:
        is_valid &= ~is_header(lines.sparkSession, rule.layout)
    return (
        with_fields(lines)
        .where(is_valid)
        .select(*typed_fields(rule.layout, field_names))
    )


def has_expected_field_count(layout: Layout) -> Column:
    return F.array_size("fields") == layout.width


def needs_quoting(layout: Layout) -> Column:
    """Match lines that have the wrong field count when split on every comma."""
    return F.array_size(split_fields("line")) != layout.width


@contextmanager
def declaring_headers(spark: SparkSession, lines: Mapping[str, str]) -> Iterator[None]:
    """Temporarily configure the session to treat ``lines``, keyed by export name, as headers."""
    settings = {_HEADER_CONF_PREFIX + export: line for export, line in lines.items()}
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, line in settings.items():
        spark.conf.set(key, line)
    try:
        yield
    finally:
        for key, line in previous_settings.items():
            if line is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, line)


def get_configured_header(spark: SparkSession, layout: Layout) -> str | None:
    """Return an export's header line from the session config, or ``None`` if unset."""
    return spark.conf.get(_HEADER_CONF_PREFIX + layout.export, None)


def is_header(spark: SparkSession, layout: Layout) -> Column:
    """Match the configured header and any line whose header fields equal their column names."""
    matches_names = all_of(
        *(raw_field(layout, name) == name for name in layout.header_fields)
    )
    header = get_configured_header(spark, layout)
    return (
        matches_names if header is None else matches_names | (F.col("line") == header)
    )


def first_validation_error(
    spark: SparkSession, layout: Layout, required_fields: Sequence[str] = ()
) -> Column:
    """Return the first error ('quoting', 'width', 'header' or a field name), or null if valid."""
    error = (
        F.when(F.isnull("fields"), "quoting")
        .when(~has_expected_field_count(layout), "width")
        .when(is_header(spark, layout), "header")
    )
    for name in required_fields:
        error = error.when(typed_field(layout, name).isNull(), name)
    return error


def with_rejection_reason(
    lines: DataFrame, rule: ValidationRule, quoted: bool = False
) -> DataFrame:
    """Add ``fields`` and a rejection ``reason``, which is null for valid lines."""
    error = first_validation_error(lines.sparkSession, rule.layout, rule.needs)
    return with_fields(lines, quoted).withColumn("reason", error)


def split_valid_and_rejected(
    lines: DataFrame, rule: ValidationRule, quoted: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid rows, with ``fields``, and rejected rows, with a ``reason``."""
    validated = with_rejection_reason(lines, rule, quoted)
    is_valid = F.isnull("reason")
    return validated.where(is_valid).drop("reason"), validated.where(~is_valid).drop(
        "fields"
    )


def raw_field(layout: Layout, name: str) -> Column:
    return F.get("fields", layout.names.index(name))


def typed_field(layout: Layout, name: str) -> Column:
    """Parse a field as its declared type. Invalid values become null and strings are unchanged."""
    text = raw_field(layout, name)
    data_type = layout.types[name]
    return text if data_type == "string" else _PARSERS[data_type](text)


def typed_fields(
    layout: Layout, field_names: Sequence[str] = (), empty_as_null: bool = False
) -> list[Column]:
    """Return the given fields (all by default) as typed columns aliased to their field names."""
    columns = []
    for name in field_names or layout.names:
        column = typed_field(layout, name)
        if empty_as_null and layout.types[name] == "string":
            column = F.nullif(column, F.lit(""))
        columns.append(column.alias(name))
    return columns


def _parse_boolean(text: Column) -> Column:
    lowercased = ascii_lower(text)
    return F.when(lowercased.isin("true", "false"), lowercased == "true")


def _parse_list(text: Column) -> Column:
    return F.when(text != "", split_fields(text)).otherwise(F.array())


_PARSERS = {
    "bigint": parse_integer,
    WEI: parse_amount,
    "boolean": _parse_boolean,
    "array<string>": _parse_list,
}
