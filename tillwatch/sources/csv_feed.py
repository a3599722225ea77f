"""Parallel reader for raw feed CSV files of any size, with support for multiline quoted fields.

Spark's built-in reader assigns each multiline file to a single task, because a split cannot tell
whether it starts inside quotes. This reader first summarizes every split for both quote states.
Chaining those summaries resolves the actual start states, so all splits can then identify and
number their records in parallel.
"""

from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_csv,
    get,
    lit,
    lower,
    nullif,
    rtrim,
    sort_array,
    struct,
    transform,
)

from tillwatch.frames import collect_bounded
from tillwatch.functions.csv_line import ends_inside_quotes, split_fields
from tillwatch.functions.csv_records import FileSplit, number_lines, split_outcomes
from tillwatch.sources.csv_tables import column_names
from tillwatch.sources.folders import checkpoint, materialize

_SPLIT_SUMMARY_SCHEMA = (
    "file string, split long, starts_inside boolean, ends_inside boolean, records long"
)
_NUMBERED_RECORD_SCHEMA = "row_seq long, header_of string, is_whole boolean, split long, place long, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = col("value")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        ends_inside_quotes(text).alias("opens"),
        (~text.contains('"') | ends_inside_quotes(concat(lit('"'), text))).alias(
            "stays_open"
        ),
        text.isin("", "\r").alias("is_blank"),
        text.alias("text"),
    )


def _compute_split_start_states(
    lines_df: DataFrame,
) -> dict[FileSplit, tuple[bool, int, int]]:
    """Return each split's initial quote state and record offsets. Collects two rows per split."""
    rows = (
        lines_df.drop("text")
        .mapInArrow(split_outcomes, _SPLIT_SUMMARY_SCHEMA)
        .collect()
    )
    summaries = {row[:3]: row[3:] for row in rows}
    start_states = {}
    row_offset = 0
    for file, splits in groupby(
        sorted({row[:2] for row in rows}), key=lambda split: split[0]
    ):
        in_quotes, file_record_count = False, 0
        for split in splits:
            start_states[split] = in_quotes, file_record_count, row_offset
            in_quotes, split_record_count = summaries[*split, in_quotes]
            file_record_count += split_record_count
        if in_quotes:
            raise ValueError(f"{file} ends inside a quoted field")
        row_offset += max(file_record_count - 1, 0)
    return start_states


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `text` and `row_seq`. Only multiline records are shuffled."""
    # Checkpoint so that both passes see the same splits.
    lines_df = checkpoint(_lines(spark, path))
    assign_row_numbers = partial(
        number_lines, entries=_compute_split_start_states(lines_df)
    )
    numbered_df = materialize(
        lines_df.mapInArrow(assign_row_numbers, _NUMBERED_RECORD_SCHEMA)
    )
    sorted_lines = sort_array(collect_list(struct("split", "place", "text")))
    multiline_df = (
        numbered_df.filter("NOT is_whole")
        .groupBy("row_seq", "header_of")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    records_df = (
        numbered_df.filter("is_whole").select(multiline_df.columns).union(multiline_df)
    )
    return records_df.withColumn("text", rtrim("text", lit("\r")))


def _parse_fields(record: Column, num_fields: int) -> Column:
    """Parse a record's fields, using Spark's permissive parser if text follows a closing quote."""
    names = [f"field_{i}" for i in range(num_fields)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    fallback = transform(
        array(parsed), lambda row: array(*(row[name] for name in names))
    )
    return coalesce(split_fields(record), fallback[0])


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed from a CSV file, or a folder of files with the same header.

    Returns the header columns as strings, with empty fields as null. Unless the files already have
    a `row_seq` column, it is set to the record's 1-based position across all files in path order.
    Supports LF and CRLF line endings. Blank lines and extra fields are ignored; to quarantine
    malformed lines, read the files as deliveries instead.
    """
    records_df = _read_records(spark, path)
    headers_df = records_df.filter("header_of IS NOT NULL").select(
        split_fields(lower("text"))
    )
    header_rows = collect_bounded(headers_df.distinct(), 1, f"headers in {path}")
    if not (header_rows and header_rows[0][0]):
        raise ValueError(f"{path} has no readable header")
    names = column_names(header_rows[0][0])
    payments_df = records_df.filter("header_of IS NULL").select(
        "row_seq",
        explode(array(_parse_fields(col("text"), len(names)))).alias("fields"),
    )
    columns = {name: nullif(get("fields", i), lit("")) for i, name in enumerate(names)}
    row_seq = columns.pop("row_seq", col("row_seq")).cast("bigint").alias("row_seq")
    return payments_df.select(
        row_seq, *(value.alias(name) for name, value in columns.items())
    )
