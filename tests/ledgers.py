"""Helpers for building small ledgers and DataFrames from inline test rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.numbers import WEI
from ledgermill.sources.exports import line_table
from ledgermill.sources.layouts import LAYOUTS
from ledgermill.sources.tables import BLOCKS, CONTRACTS, LISTINGS, TXS, UPLOADS

TABLES = {
    table.name: table
    for table in (TXS, BLOCKS, CONTRACTS, LISTINGS, UPLOADS, *map(line_table, LAYOUTS))
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
    WEI: pa.decimal128(38, 0),
}
_tx_counter = count()


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch_seconds)


def make_tx(sender, recipient, value=1, time=0, **overrides) -> dict:
    """Build a transaction row with a unique hash and ``loaded_at`` set to its block time."""
    return {
        "tx_hash": f"0x{next(_tx_counter):08x}",
        "block_hash": "0xb0",
        "block_number": 0,
        "from_address": sender,
        "to_address": recipient,
        "value": value,
        "block_timestamp": time,
        "loaded_at": utc_datetime(time or 0),
        **overrides,
    }


def make_line_rows(lines: Iterable[str], file_name: str = "export.csv") -> list[dict]:
    """Convert raw export lines to line table rows."""
    return [
        {"line_id": 2 * line_number, "file_name": file_name, "line": line}
        for line_number, line in enumerate(lines, start=1)
    ]


def write_ledger(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a ledger to ``data_dir``. Omitted tables are empty, and missing fields are null."""
    for name in TABLES:
        rows = list(tables.get(name, ()))
        for file_rows in (rows[::2], rows[1::2]):
            append_table_file(data_dir, name, file_rows)
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(TABLES[name].schema, rows), table_dir / f"{next(_tx_counter)}.parquet"
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    columns = _arrow_schema(schema).names
    return spark.createDataFrame(
        _to_arrow(schema, [dict(zip(columns, row)) for row in rows])
    )


def _arrow_schema(schema: str) -> pa.Schema:
    fields = (field.split(" ") for field in schema.split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


def _to_arrow(schema: str, rows: Sequence[Mapping]) -> pa.Table:
    arrow_schema = _arrow_schema(schema)
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        {
            key: (
                Decimal(value)
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, arrow_schema)
