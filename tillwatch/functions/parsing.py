"""Parse raw strings into typed values. Invalid input yields null instead of raising an error."""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    expr,
    lit,
    lower,
    regexp_like,
    sha2,
    to_json,
    try_to_timestamp,
    unhex,
    when,
)

# Strings that represent a missing value in source data. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain cast also accepts `3d`, `0x1p3`, `inf` or a bare year, so validate the format first.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_TIMEZONE_PATTERN_LETTERS = set("VzOXxZ")
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def missing_to_null(column: str) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return expr(f"if(`{column}` IN ({_MISSING_TOKENS_SQL}), NULL, `{column}`)")


def _finite_check_sql(value_sql: str) -> str:
    # The modulo maps infinities to NaN and preserves other values, evaluating `value_sql` once.
    return f"nanvl({value_sql} % double('inf'), NULL)"


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return expr(_finite_check_sql(f"double(`{column}`)"))


def parse_number(column: str) -> Column:
    """Parse a finite ASCII decimal number with optional sign, exponent and surrounding spaces."""
    quoted = f"`{column}`"
    return expr(
        _finite_check_sql(
            f"if({quoted} RLIKE r'{_NUMBER_PATTERN}', try_cast({quoted} AS double), NULL)"
        )
    )


def int_or_null(column: str) -> Column:
    """Cast a double column to a 32-bit integer, or null if fractional or out of range."""
    int_sql = f"try_cast(`{column}` AS int)"
    return expr(f"if({int_sql} = `{column}`, {int_sql}, NULL)")


def parse_time(column: str, pattern: str | None = None) -> Column:
    """Parse a timestamp as UTC, regardless of the session time zone.

    The input must match `yyyy-MM-dd HH:mm:ss` exactly, unless a datetime `pattern` is given. If the
    pattern includes a time zone or offset, the one in the input is used instead of UTC.
    """
    utc_text = concat(column, lit("Z"))
    if pattern and _TIMEZONE_PATTERN_LETTERS.intersection(
        re.sub("'[^']*'", "", pattern)
    ):
        return try_to_timestamp(column, lit(pattern))
    if pattern:
        return try_to_timestamp(utc_text, lit(f"{pattern}X"))
    return when(
        regexp_like(column, lit(_TIMESTAMP_PATTERN)), utc_text.try_cast("timestamp")
    )


def parse_columns(
    text: DataFrame, column_types: Mapping[str, str], time_pattern: str | None = None
) -> DataFrame:
    """Parse string columns into the given types: `string`, `double`, `int` or `timestamp`."""
    parsers = {
        "string": missing_to_null,
        "double": parse_number,
        "int": parse_number,
        "timestamp": partial(parse_time, pattern=time_pattern),
    }
    # Cast integers in a second projection to avoid parsing each string three times.
    parsed_df = text.withColumns(
        {name: parsers[dtype](name) for name, dtype in column_types.items()}
    )
    return parsed_df.withColumns(
        {
            name: int_or_null(name)
            for name, dtype in column_types.items()
            if dtype == "int"
        }
    )


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. `trim` would only remove spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return lower(strip(text))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of string columns, sensitive to nulls and field boundaries."""
    return unhex(sha2(to_json(array(*columns)), 256))
