"""Date arithmetic in UTC.

These functions work directly on epoch seconds and dates. Converting through a timestamp would
make the result depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
ALL_TIME = "all"

_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def utc_day(epoch_seconds: ColumnOrName = "block_timestamp") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_seconds) / DAY_SECONDS).try_cast("int")
    )


def utc_month(epoch_seconds: ColumnOrName = "block_timestamp") -> Column:
    """Convert epoch seconds to a UTC month formatted as ``yyyy-MM``."""
    day = utc_day(epoch_seconds)
    return F.concat(
        F.year(day), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0")
    )


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of a ``yyyy-MM`` month, or null for any other string."""
    month = as_column(month)
    return F.when(month.rlike(_MONTH_PATTERN), month.try_cast("date"))


def enclosing_periods(month: ColumnOrName) -> Column:
    """Return the rollup periods for a ``yyyy-MM`` month: the month, its year and all time."""
    return F.array(month, F.substring(month, 1, 4), F.lit(ALL_TIME))
