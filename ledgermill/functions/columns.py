"""Small helpers for building column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this allows Parquet predicate pushdown."""
    return all_of(*(as_column(column).isNotNull() for column in columns))
