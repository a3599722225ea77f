"""Parse, deduplicate and validate a raw feed into clean payments and rejects.

Step order affects the result. Deduplication runs before validation, so an invalid correction
removes a previously valid payment. Ids are normalised last, so `T1` and `t1` remain separate
payments with the same output id.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, try_divide, xxhash64

from tillwatch.functions.parsing import missing_to_null, normalize_text, parse_columns
from tillwatch.functions.times import utc_hour
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.users import user_summary
from tillwatch.schema import (
    METADATA_FIELDS,
    FLAG_FIELDS,
    SOURCE_FIELDS,
    order_clean_columns,
    require_columns,
)
from tillwatch.sources.folders import repartition_for_parallelism

# Fields subject to the not-null and non-negative checks, respectively.
MANDATORY_FIELDS = ["transaction_id", "user_id", "transaction_amount", "fraud_label"]
NON_NEGATIVE_FIELDS = [
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
    "card_age",
    "transaction_distance",
]

# Columns that must be in the feed's schema, even if they contain no values.
_REFERENCED_FIELDS = {
    *MANDATORY_FIELDS,
    *NON_NEGATIVE_FIELDS,
    *FLAG_FIELDS,
    "tx_timestamp",
    "tx_location",
}
REQUIRED_FIELDS = [name for name in SOURCE_FIELDS if name in _REFERENCED_FIELDS]


class ValidationRule(NamedTuple):
    """A payment validation rule. `broken` is true for failing rows and is never null."""

    column: str
    problem: str
    broken: Column


class CleaningResult(NamedTuple):
    """Cleaning outputs: clean payments, rejected rows and the user summary."""

    clean: DataFrame
    rejects: DataFrame
    users: DataFrame


def validation_rules() -> list[ValidationRule]:
    """Build the validation rules for typed rows. Null values pass the range checks."""
    conditions = [
        *((name, "null", "IS NULL") for name in MANDATORY_FIELDS),
        ("transaction_amount", "not_positive", "<= 0"),
        *((name, "negative", "< 0") for name in NON_NEGATIVE_FIELDS),
    ]
    return [
        ValidationRule(name, reason, expr(f"({name} {predicate}) IS TRUE"))
        for name, reason, predicate in conditions
    ]


def is_invalid() -> Column:
    """Return a predicate that is true when a typed row fails any validation rule."""
    return reduce(operator.or_, (rule.broken for rule in validation_rules()))


def text_columns(df: DataFrame) -> list[str]:
    """List the non-metadata string columns, including any extra columns added upstream."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in METADATA_FIELDS
    ]


def cast_fields(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Cast string columns to their schema types. Missing and unparseable values become null."""
    require_columns(raw_df, ["row_seq", *REQUIRED_FIELDS], "the payment feed")
    column_types = {
        name: SOURCE_FIELDS.get(name, "string") for name in text_columns(raw_df)
    }
    return parse_columns(raw_df, column_types, time_pattern)


def drop_null_timestamps(typed_df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, since they cannot be ordered among a payment's versions."""
    return typed_df.filter(col("tx_timestamp").isNotNull())


def dedup_latest(versions_df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep the latest version per exact key value, breaking timestamp ties by highest `row_seq`."""
    # Ids often share a prefix, so sorting by their hash first is much faster.
    keys = [xxhash64(key), key]
    return top_n_per_key(versions_df, keys, [desc("tx_timestamp"), desc("row_seq")])


def current_versions(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Parse a raw feed and return the latest version of each payment, without validation."""
    return dedup_latest(
        drop_null_timestamps(
            cast_fields(repartition_for_parallelism(raw_df), time_pattern)
        )
    )


def split_rejects(typed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames. Each row appears in exactly one."""
    invalid = is_invalid()
    return typed_df.filter(~invalid), typed_df.filter(invalid)


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim and lowercase all text columns, including ids. Blanks become empty strings."""
    return df.withColumns({name: normalize_text(name) for name in text_columns(df)})


def add_hour(df: DataFrame) -> DataFrame:
    """Add `tx_hour`, the UTC hour of the payment."""
    return df.withColumn("tx_hour", utc_hour(col("tx_timestamp")))


def add_balance_ratio(df: DataFrame) -> DataFrame:
    """Add `amount_to_balance_ratio` if `account_balance` exists. Null or zero balances give 0."""
    if "account_balance" not in df.columns:
        return df
    ratio = try_divide("transaction_amount", "account_balance")
    return df.withColumn("amount_to_balance_ratio", coalesce(ratio, lit(0.0)))


def enrich(valid_df: DataFrame) -> DataFrame:
    """Normalise valid rows and add the derived columns."""
    return add_balance_ratio(add_hour(normalize_strings(valid_df)))


def select_clean_columns(enriched_df: DataFrame) -> DataFrame:
    """Select `row_seq` and then the clean table's columns, where the hour replaces the timestamp."""
    return enriched_df.select("row_seq", *order_clean_columns(enriched_df.columns))


def clean_payments(raw_df: DataFrame) -> DataFrame:
    """Return the clean rows of a raw feed, retaining their timestamp and delivery date."""
    return enrich(current_versions(raw_df).filter(~is_invalid()))


def cleaning_outputs(current_df: DataFrame) -> CleaningResult:
    """Build the clean table, rejects and user summary from the output of `current_versions`."""
    valid_df, rejects_df = split_rejects(current_df)
    clean_df = select_clean_columns(enrich(valid_df))
    return CleaningResult(
        clean_df, rejects_df.drop("delivery_date"), user_summary(clean_df)
    )


def clean_transactions(
    raw_df: DataFrame, time_pattern: str | None = None
) -> CleaningResult:
    """Apply the full cleaning pipeline and return its three lazily evaluated DataFrames."""
    return cleaning_outputs(current_versions(raw_df, time_pattern))


def nullify_missing_tokens(clean_df: DataFrame) -> DataFrame:
    """Convert empty strings and missing-value tokens to null, as a downstream CSV read would."""
    return clean_df.withColumns(
        {name: missing_to_null(name) for name in text_columns(clean_df)}
    )
