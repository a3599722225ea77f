"""Read delivered files as a table of lines: `line_seq`, `file_name`, `line_no` and `line_text`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    floor,
    lag,
    regexp_extract,
    row_number,
    sha2,
    sort_array,
    struct,
)

from tillwatch.sources.csv_tables import with_input_order
from tillwatch.sources.folders import materialize

LINES_PER_CHUNK = 250_000
_RUNS_PER_CHUNK = 256


def read_lines(
    spark: SparkSession, folder: str, line_sep: str | None = None
) -> DataFrame:
    """Read all lines under `folder` recursively. Splits on LF, CR or CRLF by default."""
    reader = spark.read.schema("line_text string")
    return with_input_order(
        reader.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    )


def _assign_chunks(archive_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Assign each line a chunk ID (`piece`) and flag the start of each consecutively numbered run.

    An archive without gaps has one run per chunk.
    """
    bucket = floor(col("line_seq") / lines_per_chunk)
    window = Window.partitionBy("file_name", bucket).orderBy("line_seq")
    consecutive = [
        lag(name).over(window) == col(name) - 1 for name in ("line_seq", "line_no")
    ]
    sub_bucket = floor(count_if("starts_run").over(window) / _RUNS_PER_CHUNK)
    return (
        archive_df.withColumn(
            "starts_run", ~(consecutive[0] & consecutive[1]).eqNullSafe(True)
        )
        .withColumn("piece", sha2(concat_ws("/", "file_name", bucket, sub_bucket), 256))
        .withColumn("place", row_number().over(window))
    )


def unpack(
    archive_df: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Write archived lines as files under `folder`, chunking large ones, and return their index.

    The index has one row per chunk, with the source file name and each run's starting line numbers.
    """
    chunked_df = _assign_chunks(archive_df, lines_per_chunk)
    sorted_df = chunked_df.sortWithinPartitions("piece", "line_seq").select(
        "piece", "line_text"
    )
    sorted_df.write.partitionBy("piece").text(folder, lineSep="\n")
    runs = sort_array(collect_list(struct("place", "line_seq", "line_no"))).alias(
        "runs"
    )
    return materialize(
        chunked_df.filter("starts_run").groupBy("piece", "file_name").agg(runs)
    )


def read_unpacked(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the lines written by `unpack`, restoring their archived file names and line numbers."""
    lines_df = read_lines(index_df.sparkSession, folder, "\n").select(
        regexp_extract("file_name", "piece=([0-9a-f]+)/[^/]+$", 1).alias("piece"),
        (col("line_no") - 1).alias("offset"),
        "line_text",
    )
    position = col("runs")[0]["place"] + col("offset")
    containing_run = element_at(
        F.filter("runs", lambda run: run["place"] <= position), -1
    )
    offset_in_run = position - col("run.place")
    return (
        lines_df.join(index_df, "piece")
        .withColumn("run", containing_run)
        .select(
            (col("run.line_seq") + offset_in_run).alias("line_seq"),
            "file_name",
            (col("run.line_no") + offset_in_run).alias("line_no"),
            "line_text",
        )
    )
