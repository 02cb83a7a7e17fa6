"""Numeric parsing and exact arithmetic on Wei amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column

# Amounts often exceed 64 bits, and floating-point sums depend on row order.
WEI = "decimal(38,0)"
ETHER = 10**18
HUNDRED_ETHER = 10**20

_PADDED_NUMBER_TEMPLATE = r"\A[ \t]*[+-]?(?:%s)[ \t]*\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = _PADDED_NUMBER_TEMPLATE % "[0-9]++"
_AMOUNT_PATTERN = _PADDED_NUMBER_TEMPLATE % (
    _MANTISSA_PATTERN + r"(?:[eE](?:\+?[0-9]+|-0*[0-9]{1,5}))?"
)
# Values that round to zero but fail to cast (0e50) or take minutes to cast (1e-99999999).
_UNCASTABLE_ZERO_PATTERN = _PADDED_NUMBER_TEMPLATE % (
    r"(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+|" + _MANTISSA_PATTERN + "[eE]-0*+[0-9]{6,}"
)

_LIMB_DIGITS = 18
_INTEGER_LIMBS = 3


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a bigint, allowing a sign and space or tab padding. Return null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to whole Wei.

    Return null for invalid input and for amounts of more than 38 digits.
    """
    text = as_column(text)
    return F.coalesce(
        F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(WEI)),
        F.when(text.rlike(_UNCASTABLE_ZERO_PATTERN), 0),
    )


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` as a double, or null if the divisor is 0.

    Cast before dividing because decimal division would keep only six decimal places.
    """
    return F.try_divide(as_column(dividend).cast("double"), divisor)


def exact_mean(column: ColumnOrName) -> Column:
    """Compute the mean of the non-null values in a group from their exact sum."""
    return safe_divide(F.sum(column), F.count(column))


def wei_to_units(wei: ColumnOrName, wei_per_unit: int) -> Column:
    """Convert a Wei amount to the given unit, as a double."""
    return as_column(wei).cast("double") / float(wei_per_unit)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, returning a bigint."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def quotient_digits(
    dividend: ColumnOrName, divisor: Column | int, fraction: bool
) -> Column:
    """Divide a non-negative amount by a positive bigint, returning a fixed-width digit string.

    Uses long division for quotients that exceed double and decimal precision. The result is the
    integer part, followed by 54 decimal places if ``fraction`` is set. That is enough for any two
    distinct quotients to sort correctly.
    """
    integer_width = _INTEGER_LIMBS * _LIMB_DIGITS
    digits = F.lpad(as_column(dividend).cast("string"), integer_width, "0")
    limbs = [
        F.substring(digits, start, _LIMB_DIGITS).cast("bigint")
        for start in range(1, integer_width, _LIMB_DIGITS)
    ]
    if fraction:
        limbs += [F.lit(0)] * _INTEGER_LIMBS
    quotient, remainder = [], F.lit(0).cast(WEI)
    for limb in limbs:
        partial_dividend = remainder * 10**_LIMB_DIGITS + limb
        quotient.append(integer_divide(partial_dividend, divisor))
        remainder = partial_dividend % divisor
    return F.format_string(f"%0{_LIMB_DIGITS}d" * len(quotient), *quotient)
