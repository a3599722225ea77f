"""Data quality reports for the raw feed and the cleaning outputs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cleaning, quality
from tillwatch.sources.folders import checkpoint
from tillwatch.sources.tables import read_raw


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw feed."""
    return quality.count_nulls(read_raw(spark, data_dir))


def raw_flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value in the four binary flag columns."""
    return quality.count_flag_values(read_raw(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and dominant value of each raw column."""
    return quality.compute_approx_profile(read_raw(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment with its total and distinct version counts."""
    return quality.summarize_version_history(read_raw(spark, data_dir))


def numeric_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values per numeric column after deduplication."""
    raw_with_bitmask = quality.add_populated_bitmask(read_raw(spark, data_dir))
    return quality.count_numeric_nulls(cleaning.current_versions(raw_with_bitmask))


def blank_string_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace-only values per string column in valid payments."""
    valid, _ = cleaning.split_rejects(
        cleaning.current_versions(read_raw(spark, data_dir))
    )
    return quality.count_blank_strings(valid)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that fail each validation rule, and those that fail only that rule."""
    return quality.count_reject_reasons(
        cleaning.current_versions(read_raw(spark, data_dir))
    )


def etl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: invalid timestamp, superseded, rejected or clean."""
    raw = read_raw(spark, data_dir)
    return quality.build_etl_funnel(
        cleaning.cast_fields(raw), cleaning.current_versions(raw)
    )


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row outcomes and arrival delays per delivery date."""
    raw = read_raw(spark, data_dir)
    return quality.compute_daily_feed_quality(
        cleaning.cast_fields(raw), cleaning.current_versions(raw)
    )


def raw_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's cleaning outcome and the row that superseded it, if any."""
    return quality.get_row_outcomes(cleaning.cast_fields(read_raw(spark, data_dir)))


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs that collide only after normalization."""
    return quality.find_id_collisions(
        cleaning.clean_payments(read_raw(spark, data_dir))
    )


def output_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema and non-null counts of the clean and user tables."""
    latest_versions = checkpoint(cleaning.current_versions(read_raw(spark, data_dir)))
    outputs = cleaning.cleaning_outputs(latest_versions)
    return quality.summarize_table(outputs.clean, "clean").union(
        quality.summarize_table(outputs.users, "users")
    )
