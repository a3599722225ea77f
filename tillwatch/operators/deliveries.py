"""Parse and validate delivered CSV files with varying headers.

The input is a table of lines (see `tillwatch.sources.lines`). Line 1 of a file is its header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    min_by,
    nullif,
    size,
    to_json,
    transform,
    transform_values,
    when,
)

from tillwatch.functions.csv_line import split_fields
from tillwatch.functions.parsing import missing_to_null
from tillwatch.operators.skew import lookup_join
from tillwatch.schema import (
    METADATA_FIELDS,
    DERIVED_FIELDS,
    HEADER_NAMES,
    SOURCE_FIELDS,
)
from tillwatch.sources.csv_tables import column_names

# Unknown columns beyond this limit are stored as a JSON object in a single string column.
MAX_EXTRA_COLUMNS = 500
OVERFLOW_COLUMN = "other_fields"

# Maps each source field to its lower-case header name.
SOURCE_HEADERS = {name: HEADER_NAMES.get(name, name) for name in SOURCE_FIELDS}

_LINE_COLUMNS = ["line_seq", "file_name", "line_no", "line_text"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into a `fields` array, which is null if the quoting is malformed."""
    return lines.withColumn("fields", split_fields(col("line_text")))


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the lower-cased `header` fields of each file that has a well-formed header."""
    first_lines = (
        lines.filter(col("line_no") == 1)
        .withColumn("line_text", ltrim("line_text", lit("\N{BYTE ORDER MARK}")))
        .filter(col("line_text") != "")
        .groupBy("file_name")
        .agg(min_by("line_text", "line_seq").alias("line_text"))
    )
    headers = first_lines.select(
        "file_name", split_fields(lower("line_text")).alias("header")
    )
    return headers.filter(col("header").isNotNull())


def discover_columns(lines: DataFrame) -> tuple[dict[str, str], bool]:
    """Return the payment files' column-to-header mapping and whether any columns overflowed.

    Only the `MAX_EXTRA_COLUMNS` most frequent unknown header names get their own column.
    """
    known = list(SOURCE_HEADERS.values())
    header_counts = (
        extract_file_headers(lines)
        .filter(arrays_overlap("header", lit(known)))
        .select(explode("header").alias("name"))
        .groupBy("name")
        .count()
        .orderBy(col("name").isin(known).desc(), desc("count"), "name")
    )
    discovered = [
        row.name for row in header_counts.take(len(known) + MAX_EXTRA_COLUMNS + 1)
    ]
    unknown = [name for name in discovered if name not in known]
    extra = sorted(unknown[:MAX_EXTRA_COLUMNS])
    reserved = [
        *SOURCE_FIELDS,
        *DERIVED_FIELDS,
        *METADATA_FIELDS,
        *_LINE_COLUMNS,
        OVERFLOW_COLUMN,
    ]
    source_columns = {
        name: header for name, header in SOURCE_HEADERS.items() if header in discovered
    }
    column_mapping = source_columns | dict(
        zip(column_names(extra, reserved), extra, strict=True)
    )
    return column_mapping, len(unknown) > len(extra)


def _header_indices(header: Column, names: Column) -> Column:
    """Return the zero-based index of each name's first match in the header, or -1 if absent."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


class ParsedDeliveries:
    """The output of `split_lines`, resolved against `columns`, a column-to-header mapping.

    With `include_overflow`, records also contain all unmapped fields in `OVERFLOW_COLUMN`.
    """

    def __init__(
        self,
        lines: DataFrame,
        columns: Mapping[str, str] = SOURCE_HEADERS,
        include_overflow: bool = False,
    ):
        self._columns = list(columns)
        self._surplus = include_overflow
        header = col("header")
        names = lit(list(columns.values()))
        unmapped = array_except(header, names)
        self._layouts = extract_file_headers(lines).select(
            "file_name",
            size("header").alias("width"),
            _header_indices(header, names).alias("places"),
            map_from_arrays(unmapped, _header_indices(header, unmapped)).alias(
                "other_places"
            ),
        )
        field_count = array_size("fields")
        header_width = col("width")
        line_kind = (
            when(col("line_no") == 1, "header")
            .when(col("line_text") == "", "empty")
            .when(field_count == header_width, "full")
            .when(field_count < header_width, "short")
            .otherwise("malformed")
        )
        lines_with_layout = lookup_join(lines, self._layouts, ["file_name"], "left")
        self._lines = lines_with_layout.withColumn("kind", line_kind)

    def records(self) -> DataFrame:
        """Return valid records as untrimmed strings. Absent fields and missing values are null."""
        field_exprs = [
            f"get(bound, {index}) AS `{name}`"
            for index, name in enumerate(self._columns)
        ]
        overflow = transform_values(
            "other_places", lambda _, index: get("fields", index)
        )
        return (
            self._lines.filter(col("kind").isin("full", "short"))
            .withColumn(OVERFLOW_COLUMN, nullif(to_json(overflow), lit("{}")))
            .withColumn(
                "bound", transform("places", lambda index: get("fields", index))
            )
            .selectExpr(
                "line_seq",
                "file_name",
                *field_exprs,
                *[OVERFLOW_COLUMN] * self._surplus,
            )
            .withColumns({name: missing_to_null(name) for name in self._columns})
        )

    def malformed_lines(self) -> DataFrame:
        """Return lines with malformed quoting, too many fields, or no valid file header."""
        malformed = self._lines.filter(col("kind") == "malformed")
        return malformed.select("file_name", "line_no", "line_text")

    def file_check(self) -> DataFrame:
        """Report each file's missing and extra columns and its line counts by kind."""
        line_kinds = {
            "empty_lines": "empty",
            "malformed_lines": "malformed",
            "short_records": "short",
            "full_records": "full",
        }
        counts = self._lines.groupBy("file_name").agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in line_kinds.items()
            )
        )
        missing_columns = F.filter(
            lit(self._columns),
            lambda _, index: coalesce(get("places", index), lit(-1)) < 0,
        )
        header_width = coalesce("width", lit(0))
        return counts.join(self._layouts, "file_name", "left").select(
            "file_name",
            header_width.alias("header_fields"),
            array_join(array_sort(missing_columns), ",").alias("missing_columns"),
            (header_width - len(self._columns) + size(missing_columns)).alias(
                "extra_columns"
            ),
            *line_kinds,
        )
