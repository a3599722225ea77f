"""Column expressions for the fraud label and other binary flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

# Display names used in reports for each flag's 0 and 1 values.
FLAG_NAMES = {
    "fraud_label": ("Non-Fraud", "Fraud"),
    "previous_fraudulent_activity": ("No Previous Fraud", "Previous Fraud"),
    "ip_address_flag": ("Normal IP", "Suspicious IP"),
}


def flag_name(flag_col: str) -> Column:
    """Map a flag's value to its display name, or to null if it is neither 0 nor 1."""
    false_label, true_label = FLAG_NAMES[flag_col]
    return when(col(flag_col) == 0, false_label).when(col(flag_col) == 1, true_label)


def is_fraud() -> Column:
    """Check whether the fraud label is exactly 1."""
    return col("fraud_label") == 1


def is_labelled() -> Column:
    """Check whether the fraud label is 0 or 1. Cleaning does not filter out other values."""
    return col("fraud_label").isin(0, 1)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a double column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0.0))


def fraud_amount() -> Column:
    """Sum the amounts of fraudulent transactions."""
    return sum_or_zero(when(is_fraud(), col("transaction_amount")))


def fraud_aggregates(count_alias: str = "n") -> list[Column]:
    """Return aggregate expressions for the row count, fraud count (`frauds`) and `fraud_rate`."""
    row_count = count("*")
    fraud_count = count_if(is_fraud())
    return [
        row_count.alias(count_alias),
        fraud_count.alias("frauds"),
        (fraud_count / row_count).alias("fraud_rate"),
    ]
