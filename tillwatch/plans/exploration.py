"""Chart-ready exploratory statistics comparing fraud and non-fraud payments."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.frames import union_all
from tillwatch.functions.labels import is_labelled
from tillwatch.operators import (
    cleaning,
    distributions,
    feature_stats,
    fraud_rates,
    users,
)
from tillwatch.schema import MODEL_FEATURES, NUMERIC_FEATURES, VECTOR_FEATURES
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_tables import write_tables
from tillwatch.sources.folders import checkpoint, new_scratch_path
from tillwatch.sources.tables import read_distinct_updates, read_history, read_raw

_FLAG_CHART_COLUMNS = ("previous_fraudulent_activity", "ip_address_flag")
_GROUP_BY_COLUMNS = ("card_type", *_FLAG_CHART_COLUMNS, "tx_location")
_BOX_STATISTICS = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def run_exploration(payments: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one small CSV table per chart, and return the tables by name.

    All counts and rates share one scan. Quartiles need two scans, box plots one and density two.
    """
    group_cols = [name for name in _GROUP_BY_COLUMNS if name in payments.columns]
    compute_counts = partial(checkpoint, fraud_rates.tally_by(payments, group_cols))

    def compute_box_stats() -> tuple[DataFrame, DataFrame]:
        quartiles = distributions.class_quartiles(payments)
        return quartiles, checkpoint(
            distributions.box_stats(payments, quartiles=quartiles)
        )

    counts, (quartiles, box_stats) = run_concurrently(
        payments.sparkSession, [compute_counts, compute_box_stats]
    )
    charts = {
        "classes": fraud_rates.class_counts(payments, tallies=counts),
        "card_type": fraud_rates.class_counts(payments, "card_type", counts),
        **{
            flag: fraud_rates.fraud_rate_by_flag(payments, flag, counts)
            for flag in _FLAG_CHART_COLUMNS
        },
        **{
            name: box_stats.filter(col("measure") == name)
            for name in distributions.BOX_MEASURES
        },
        "risk_score_density": distributions.class_density(
            payments, quartiles=quartiles
        ),
    }
    if "tx_location" in group_cols:
        charts["tx_location"] = fraud_rates.top_fraud_locations(
            payments, tallies=counts
        )
    return write_tables(charts, output_dir)


def combine_chart_metrics(charts: dict[str, DataFrame]) -> DataFrame:
    """Union all chart tables except density into long format (chart, series, statistic, figure)."""

    def to_long_format(
        chart: str, series_col: str, statistic: Column, value_col: str, df=None
    ) -> DataFrame:
        return (df or charts[chart]).select(
            lit(chart).alias("chart"),
            col(series_col).alias("series"),
            statistic.alias("statistic"),
            col(value_col).cast("double").alias("figure"),
        )

    rate_label = lit("fraud_rate")
    metric_dfs = [
        to_long_format("classes", "class_name", lit("rows"), "n"),
        to_long_format("card_type", "card_type", col("class_name"), "n"),
        *(
            to_long_format(flag, "flag_name", rate_label, "fraud_rate")
            for flag in _FLAG_CHART_COLUMNS
        ),
    ]
    for measure in distributions.BOX_MEASURES:
        box_stats = charts[measure].unpivot(
            "class_name", _BOX_STATISTICS, "name", "value"
        )
        metric_dfs.append(
            to_long_format(measure, "class_name", col("name"), "value", box_stats)
        )
    if "tx_location" in charts:
        metric_dfs.append(
            to_long_format("tx_location", "tx_location", rate_label, "fraud_rate")
        )
    return union_all(metric_dfs)


def explore_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write chart tables for historical payments and return their metrics in one DataFrame."""
    charts_dir = output_dir or new_scratch_path(spark, "charts")
    return combine_chart_metrics(
        run_exploration(read_history(spark, data_dir), charts_dir)
    )


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each historical payment's label, prior-fraud flag and IP flag into readable names."""
    return fraud_rates.decode_flags(read_history(spark, data_dir)).select(
        "row_seq", "transaction_id", "class_name", "history_name", "address_name"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical fraud and non-fraud payments."""
    return fraud_rates.class_counts(read_history(spark, data_dir))


def card_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and non-fraud payments per card type."""
    return fraud_rates.class_counts(read_history(spark, data_dir), "card_type")


def fraud_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for accounts with and without prior fraud."""
    history = read_history(spark, data_dir)
    return fraud_rates.fraud_rate_by_flag(history, "previous_fraudulent_activity")


def fraud_rate_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for payments from normal and suspicious IP addresses."""
    return fraud_rates.fraud_rate_by_flag(
        read_history(spark, data_dir), "ip_address_flag"
    )


def top_fraud_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and return the 15 locations with the highest fraud rate."""
    cleaned = cleaning.clean_payments(read_raw(spark, data_dir))
    return fraud_rates.top_fraud_locations(cleaning.nullify_missing_tokens(cleaned))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plots of risk score, amount-to-balance ratio and failed attempts by class."""
    return distributions.box_stats(read_history(spark, data_dir))


def class_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments outside their class's box plot whiskers, for review."""
    return distributions.box_outliers(read_history(spark, data_dir))


def risk_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed risk score density for each class."""
    return distributions.class_density(read_history(spark, data_dir))


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of the vector features per class."""
    return distributions.approx_class_quantiles(
        read_history(spark, data_dir), VECTOR_FEATURES
    )


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day, for weekdays and weekends."""
    return fraud_rates.fraud_rate_by_hour(read_history(spark, data_dir))


def fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud for each combination of payment type, device, category, card type and method."""
    return fraud_rates.fraud_by_segment(read_history(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features, risk score and fraud label."""
    labelled = read_history(spark, data_dir).filter(is_labelled())
    return feature_stats.correlations(
        labelled, [*NUMERIC_FEATURES, "risk_score", "fraud_label"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the historical payments and the updates."""
    updates = checkpoint(read_distinct_updates(spark, data_dir, MODEL_FEATURES))
    return feature_stats.feature_drift(read_history(spark, data_dir), updates)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and defrauded users per location and day over a seven-day window."""
    return fraud_rates.approx_active_users(
        cleaning.clean_payments(read_raw(spark, data_dir))
    )


def user_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's daily count, seven-day metrics and prior frauds from the raw feed."""
    return users.rolling_activity(cleaning.clean_payments(read_raw(spark, data_dir)))
