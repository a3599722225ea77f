"""Reference DuckDB SQL for the queries in `tillwatch.plans.cleaning`."""

from tillwatch.plans.common_sql import (
    CLEAN_COLUMNS,
    SOURCE_COLUMNS,
    WITH_CLEANING,
    build_cleaning_ctes,
    missing_to_null_sql,
    user_summary_sql,
)
from tillwatch.schema import SOURCE_FIELDS

TYPED_VERSIONS = f"""{WITH_CLEANING}
SELECT row_seq, {SOURCE_COLUMNS} FROM typed WHERE tx_timestamp IS NOT NULL"""

CLEAN_ROWS = f"{WITH_CLEANING} SELECT row_seq, {CLEAN_COLUMNS} FROM clean"

REJECTS = f"{WITH_CLEANING} SELECT row_seq, {SOURCE_COLUMNS} FROM rejects"

USER_SUMMARY = f"{WITH_CLEANING} {user_summary_sql('clean')}"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'
_LINE_PARSING_CTES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name, [lower(field) FOR field IN fields] AS header
    FROM split WHERE line_no = 1 AND line_text <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_seq) = 1),
lines AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty'
                   WHEN len(fields) = len(header) THEN 'full'
                   WHEN len(fields) < len(header) THEN 'short' ELSE 'malformed' END AS kind
    FROM split LEFT JOIN headers USING (file_name))"""


def _header_position_sql(column: str) -> str:
    return f"list_position(header, '{column.removeprefix('tx_')}')"


_RECORDS = f"""
SELECT line_seq, file_name,
       {", ".join(f"{missing_to_null_sql(f'fields[{_header_position_sql(c)}]')} AS {c}" for c in [*SOURCE_FIELDS, "memo"])}
FROM lines WHERE kind IN ('full', 'short')"""

DELIVERED_RECORDS = f"WITH {_LINE_PARSING_CTES} {_RECORDS}"

_MISSING_COLUMNS = ", ".join(
    f"CASE WHEN {_header_position_sql(c)} IS NULL THEN '{c}' END"
    for c in sorted(SOURCE_FIELDS)
)
_MATCHED_COLUMN_COUNT = " + ".join(
    f"({_header_position_sql(c)} IS NOT NULL)::INT" for c in SOURCE_FIELDS
)

FILE_CHECK = f"""WITH {_LINE_PARSING_CTES}
SELECT file_name, coalesce(len(header), 0)::INT AS header_fields,
       concat_ws(',', {_MISSING_COLUMNS}) AS missing_columns,
       (coalesce(len(header), 0) - ({_MATCHED_COLUMN_COUNT}))::INT AS extra_columns,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'short') AS short_records,
       count(*) FILTER (kind = 'full') AS full_records
FROM lines GROUP BY file_name, header"""

CLEANED_DELIVERIES = f"""WITH {_LINE_PARSING_CTES},
{build_cleaning_ctes(f"SELECT *, line_seq AS row_seq, NULL AS delivery_date FROM ({_RECORDS})")}
SELECT {CLEAN_COLUMNS} FROM reread"""
