"""Readers for the five input tables, stored at `<data_dir>/<name>.parquet` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.parsing import finite_or_null
from tillwatch.schema import METADATA_FIELDS, CLEAN_FIELDS, SOURCE_FIELDS

_CLEAN_TABLE = {"row_seq": "bigint", **CLEAN_FIELDS}

TABLE_FIELDS = {
    "raw_transactions": METADATA_FIELDS | dict.fromkeys(SOURCE_FIELDS, "string"),
    "csv_lines": {
        "line_seq": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "tx_history": _CLEAN_TABLE,
    "tx_updates": _CLEAN_TABLE,
    "similarity_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "transaction_id": "string",
        "k": "int",
    },
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def conform(df: DataFrame, table_name: str) -> DataFrame:
    """Cast an input table's known columns to their declared types; NaN and infinity become null.

    Missing columns are not added, so that jobs can distinguish them from all-null columns.
    """
    actual_types = dict(df.dtypes)
    casts = {}
    for column, dtype in TABLE_FIELDS[table_name].items():
        if column in actual_types and dtype == "double":
            casts[column] = finite_or_null(column)
        elif actual_types.get(column, dtype) != dtype:
            casts[column] = col(column).cast(dtype)
    return df.withColumns(casts) if casts else df


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, table_name)), table_name)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, which holds every delivered version of every payment as strings."""
    return _read(spark, data_dir, "raw_transactions")


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return _read(spark, data_dir, "csv_lines")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical payments in the clean schema."""
    return _read(spark, data_dir, "tx_history")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new and corrected payments in the clean schema. Duplicates share the same `row_seq`."""
    return _read(spark, data_dir, "tx_updates")


def read_distinct_updates(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Read `row_seq` and the given columns of each update, deduplicating redelivered rows."""
    return read_updates(spark, data_dir).select("row_seq", *columns).distinct()


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analysts' similarity search requests."""
    return _read(spark, data_dir, "similarity_requests")
