"""Exact arithmetic on integers beyond Spark's 38-digit limit, such as 256-bit token quantities.

Values are stored as decimal strings and split into limbs (fixed-width digit groups), which are
multiplied and summed independently. Carries are propagated only when the result is formatted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.functions.numbers import WEI, integer_divide

_HEX_DIGITS = 64
_DECIMAL_DIGITS = len(str(16**_HEX_DIGITS))
# A sum of ten products of seven hex digits by nine decimal digits fits in a bigint.
_WORD_DIGITS = 7
_PRODUCT_DIGITS = 9
# Limbs of this width can be summed over any row count without overflowing 38 digits.
_SUM_DIGITS = 18


def hex_to_decimal(digits: ColumnOrName) -> Column:
    """Convert up to 64 hex digits (no ``0x`` prefix) to a decimal string without leading zeros."""
    words = [
        F.conv(word, 16, 10).cast("bigint")
        for word in _split_into_limbs(digits, _HEX_DIGITS, _WORD_DIGITS)
    ]
    weights = [16 ** (_WORD_DIGITS * position) for position in range(len(words))]
    limbs = [
        sum(
            word * (weight // 10**exponent % 10**_PRODUCT_DIGITS)
            for word, weight in zip(words, weights)
            if weight >= 10**exponent
        )
        for exponent in range(0, _DECIMAL_DIGITS, _PRODUCT_DIGITS)
    ]
    return _limbs_to_decimal(limbs, _PRODUCT_DIGITS)


def wide_sum(digits: ColumnOrName, sign: ColumnOrName) -> Column:
    """Sum a group's decimal strings of up to 78 digits, each with a ``sign`` of 1 or -1.

    The result is a decimal string, prefixed with ``-`` if negative. It is computed from built-in
    sums, so Spark can apply partial aggregation before the shuffle.
    """
    limbs = [
        F.sum((limb.cast("bigint") * as_column(sign)).cast(WEI))
        for limb in _split_into_limbs(digits, _DECIMAL_DIGITS, _SUM_DIGITS)
    ]
    total = _limbs_to_decimal(limbs, _SUM_DIGITS)
    negated = _limbs_to_decimal([-limb for limb in limbs], _SUM_DIGITS)
    return F.when(total.startswith("-"), F.concat(F.lit("-"), negated)).otherwise(total)


def _split_into_limbs(
    digits: ColumnOrName, max_digits: int, limb_digits: int
) -> list[Column]:
    """Split a digit string into limbs, least significant first."""
    width = limb_digits * math.ceil(max_digits / limb_digits)
    padded = F.lpad(digits, width, "0")
    starts = range(width - limb_digits + 1, 0, -limb_digits)
    return [F.substring(padded, start, limb_digits) for start in starts]


def _limbs_to_decimal(limbs: Sequence[Column], limb_digits: int) -> Column:
    """Propagate carries and return a decimal string. If negative, only the sign is valid."""
    base = 10**limb_digits

    def add_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc.carry
        remainder = F.pmod(total, F.lit(base))
        text = F.concat(F.lpad(remainder.cast("string"), limb_digits, "0"), acc.text)
        return F.struct(
            integer_divide(total - remainder, base).alias("carry"), text.alias("text")
        )

    initial = F.struct(F.lit(0).cast("bigint").alias("carry"), F.lit("").alias("text"))
    padded = F.aggregate(
        F.array(*limbs),
        initial,
        add_limb,
        lambda acc: F.concat(acc.carry.cast("string"), acc.text),
    )
    return F.regexp_replace(padded, r"\A0+(?=[0-9])", "")
