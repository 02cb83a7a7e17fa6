"""String parsing, cleaning and length expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on commas, without quote handling or trimming."""
    return F.split(line, ",")


def split_quoted_fields(line: ColumnOrName) -> Column:
    """Parse a strict CSV line into unquoted fields, or return null if its quoting is malformed.

    A field containing commas or quotes must be fully enclosed in double quotes, with embedded
    quotes doubled. Spark's CSV reader would repair malformed quoting instead of reporting it.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})")
    )
    return F.when(line.rlike(_CSV_LINE_PATTERN), F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def join_fields(fields: ColumnOrName, max_fields: Column | int) -> Column:
    """Join the first ``max_fields`` fields with commas, or all of them if there are fewer."""
    return F.array_join(F.slice(fields, 1, max_fields), ",")


def count_hex_digits(text: ColumnOrName) -> Column:
    """Count the hex digits after ``0x``. The prefix is assumed, so ``''`` returns -2."""
    return F.length(text) - 2


def strip_tokens(text: ColumnOrName) -> Column:
    """Remove square brackets and double quotes."""
    return F.translate(text, '[]"', "")


def strip_punctuation(text: ColumnOrName, keep: str = ",-.") -> Column:
    """Remove ASCII punctuation not listed in ``keep``, then trim whitespace.

    Hyphens and full stops are kept by default; otherwise ``9e-05`` would become ``9e05``.
    """
    chars_to_remove = "".join(char for char in string.punctuation if char not in keep)
    return F.btrim(F.translate(text, chars_to_remove, ""), F.lit(" \t\r\n"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_address(address: ColumnOrName) -> Column:
    """Trim spaces from a manually entered address and lowercase it."""
    return ascii_lower(F.trim(address))


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host, without port or leading ``www.``; empty if ``://`` is missing."""
    return F.regexp_replace(
        ascii_lower(F.regexp_extract(url, "://([^/:?#]*)", 1)), r"\Awww\.", ""
    )
