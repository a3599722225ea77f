"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs unclosed quotes and drops extra fields. Malformed payment
records must be quarantined instead, so input lines are validated and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A quoted, unquoted or empty field. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields. Return null for an unclosed quote or text after a closing quote."""
    terminated = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        transform(raw_fields, _unquote),
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, ignoring stray quotes."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
    return line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )
