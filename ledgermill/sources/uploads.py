"""Read result files in the legacy upload format: one JSON array of ``[key, value]`` records.

Spark's JSON parsers ignore content after the first array, coerce ``"5"`` to a number, and fail on
long numbers and bodies. Each body is therefore validated and tokenized with regular expressions.
"""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import parse_amount
from ledgermill.sources.tables import UPLOADS
from ledgermill.storage.files import join_path

# Patterns for JSON whitespace, strings and numbers. Possessive quantifiers keep the regex engine
# from recursing on long bodies.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR_PATTERN = f"(?:{NUMBER_PATTERN}|{STRING_PATTERN})"
_MAX_STRING_LENGTH = str(2**31 - 1)

# <bucket>/<job><dd-MM-yyyy_HH:mm:ss>/<file>
_RUN_PATH_PATTERN = (
    r"\A(?<bucket>[^/]*)/(?<job>[^/]*)"
    r"(?<day>[0-9]{2})-(?<month>[0-9]{2})-(?<year>(?!0000)[0-9]{4})"
    r"_(?<time>(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])/(?<file>[^/]*)\z"
)


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read each upload's ``object_path`` and ``body`` from the table, falling back to raw files.

    Raw files are stored at ``old_uploads/<bucket>/<run directory>/<file>``.
    """
    if UPLOADS.exists(spark, root):
        return UPLOADS.read(spark, root)
    files = spark.read.load(
        join_path(root, UPLOADS.name), "binaryFile", recursiveFileLookup=True
    )
    uploads_dir = f"/{UPLOADS.name}/"
    bodies = files.select(
        F.substring_index("path", uploads_dir, -1).alias("object_path"),
        F.col("content").cast("string").alias("body"),
    )
    # Spark lists zero-byte files but skips them during the scan.
    paths = [unquote(path).rpartition(uploads_dir)[2] for path in files.inputFiles()]
    listed_files = spark.createDataFrame(
        pa.table({"object_path": pa.array(paths, pa.string())})
    )
    empty_files = listed_files.join(bodies, "object_path", "left_anti")
    return bodies.union(empty_files.withColumn("body", F.lit("")))


def parse_upload_paths(uploads: DataFrame) -> DataFrame:
    """Parse each ``object_path`` whose run directory ends in a valid timestamp.

    The extracted columns are ``bucket_name``, ``job_name``, ``file_name`` and ``run_time``.
    """

    def extract(template: str) -> Column:
        return F.regexp_replace("object_path", _RUN_PATH_PATTERN, template)

    # Keep timestamps as strings: this format sorts correctly and avoids time zone shifts and gaps.
    date_template = "${year}-${month}-${day}"
    return uploads.where(
        F.col("object_path").rlike(_RUN_PATH_PATTERN)
        & all_not_null(extract(date_template).try_cast("date"))
    ).select(
        extract("${bucket}").alias("bucket_name"),
        extract("${job}").alias("job_name"),
        extract("${file}").alias("file_name"),
        extract(date_template + " ${time}").alias("run_time"),
        "object_path",
    )


def json_tuple_pattern(*elements: str) -> str:
    """Build a regex for a JSON array with exactly the given element patterns."""
    return (
        rf"\[{_WHITESPACE_PATTERN}"
        + f"{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}".join(elements)
        + rf"{_WHITESPACE_PATTERN}\]"
    )


def json_list_pattern(element: str) -> str:
    """Build a regex for a JSON array of zero or more items matching ``element``."""
    return rf"\[{_WHITESPACE_PATTERN}(?:{element}(?:{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}{element})*+)?{_WHITESPACE_PATTERN}\]"


ANY_VALUE_PATTERN = f"(?:{NUMBER_PATTERN}|{json_list_pattern(_SCALAR_PATTERN)})"


def is_valid_body(value_pattern: str = ANY_VALUE_PATTERN) -> Column:
    """Check that ``body`` is one complete array of records with string keys and matching values."""
    body = F.coalesce("body", F.lit(""))
    return body.rlike(
        rf"\A{_WHITESPACE_PATTERN}{json_list_pattern(json_tuple_pattern(STRING_PATTERN, value_pattern))}{_WHITESPACE_PATTERN}\z"
    )


def parse_body_records() -> Column:
    """Parse a valid ``body`` into records, each holding the raw JSON of its key and items."""
    records = F.regexp_extract_all(
        "body", F.lit(json_tuple_pattern(STRING_PATTERN, ANY_VALUE_PATTERN)), 0
    )
    return F.transform(
        records, lambda record: F.regexp_extract_all(record, F.lit(_SCALAR_PATTERN), 0)
    )


def explode_upload_records(uploads: DataFrame) -> DataFrame:
    """Explode already validated uploads into one row per record.

    Columns: ``object_path``, ``record_no`` (1-based), ``record_key`` and ``items`` (the record's
    numbers and strings as raw JSON tokens).
    """
    records = uploads.select(
        "object_path", F.posexplode(parse_body_records()).alias("at", "record")
    )
    return records.select(
        "object_path",
        (F.col("at") + 1).alias("record_no"),
        parse_json_string(F.get("record", 0)).alias("record_key"),
        F.slice("record", 2, F.size("record")).alias("items"),
    )


def parse_json_string(token: Column) -> Column:
    """Decode a JSON string literal."""
    json_array = F.concat(F.lit("["), token, F.lit("]"))
    return F.get(
        F.from_json(json_array, "array<string>", {"maxStringLen": _MAX_STRING_LENGTH}),
        0,
    )


def parse_json_bigint(token: Column) -> Column:
    """Parse a JSON number in any notation as a bigint, or null if fractional or out of range."""
    mantissa = F.substring_index(F.lower(token), "e", 1)
    digits = F.translate(mantissa, "-.", "")
    exponent = F.regexp_extract(token, "[eE](.+)", 1).try_cast("double")
    fraction_digits = F.length(F.regexp_extract(mantissa, r"\.(.+)", 1))
    trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    is_zero = trailing_zeros == F.length(digits)
    is_integer = fraction_digits - trailing_zeros <= F.coalesce(exponent, F.lit(0))
    return F.when(is_zero | is_integer, parse_amount(token).try_cast("bigint"))
