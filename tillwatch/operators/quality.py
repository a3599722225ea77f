"""Data quality profiling for a feed, and row-level auditing of the cleaning step."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillwatch.frames import aggregate_to_rows, create_local_df, union_all
from tillwatch.functions.parsing import fingerprint, missing_to_null, parse_time, strip
from tillwatch.functions.times import utc_date
from tillwatch.operators import cleaning
from tillwatch.operators.skew import with_group_aggregates
from tillwatch.schema import METADATA_FIELDS, FLAG_FIELDS, DOUBLE_FIELDS, SOURCE_FIELDS
from tillwatch.sources.folders import materialize, repartition_for_parallelism

_NUMERIC_FIELDS = DOUBLE_FIELDS + FLAG_FIELDS
_POPULATED_BITMASKS = {name: 1 << index for index, name in enumerate(_NUMERIC_FIELDS)}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Tracking this many values bounds the top-k count error at 0.03% of the rows.
_MAX_TRACKED_VALUES = 10_000


def _get_payment_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in METADATA_FIELDS]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    row_exprs = [{"column_name": lit(name), **build_aggs(name)} for name in columns]
    return aggregate_to_rows(df, row_exprs)


def _unpivot_columns(raw_df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Unpivot `columns` into `column_name` and a value column `name`, null where missing."""
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", name)
    return unpivoted_df.withColumn(name, missing_to_null(name))


def _missing_count_exprs(name: str) -> dict[str, Column]:
    total = count("*")
    return {"missing_rows": total - count(missing_to_null(name)), "total_rows": total}


def count_nulls(raw_df: DataFrame) -> DataFrame:
    """Count missing values per column of the raw feed, including columns with none."""
    return _aggregate_per_column(
        raw_df, _get_payment_columns(raw_df), _missing_count_exprs
    )


def profile_raw_feed(
    raw_df: DataFrame, time_pattern: str | None
) -> tuple[DataFrame, DataFrame]:
    """Compute `count_nulls` and the input to `build_funnel_from_raw_counts` in a single scan."""
    bad_timestamp_agg = {
        "untimed": count_if(parse_time("tx_timestamp", time_pattern).isNull())
    }
    counts = _aggregate_per_column(
        raw_df,
        _get_payment_columns(raw_df),
        lambda name: _missing_count_exprs(name) | bad_timestamp_agg,
    )
    profile_df = create_local_df(raw_df.sparkSession, counts.collect(), counts.schema)
    raw_counts = profile_df.limit(1).selectExpr(
        "total_rows AS raw_rows", "untimed AS bad_timestamp_rows"
    )
    return profile_df.drop("untimed"), raw_counts


def count_flag_values(raw_df: DataFrame) -> DataFrame:
    """Count occurrences of each raw value in the flag columns, which should hold only 0 and 1."""
    return (
        _unpivot_columns(raw_df, FLAG_FIELDS, "flag_value")
        .groupBy("column_name", "flag_value")
        .agg(count("*").alias("n"))
    )


def compute_approx_profile(raw_df: DataFrame) -> DataFrame:
    """Count each column's non-missing rows and estimate its cardinality and most frequent value.

    Only fixed-size sketches are shuffled. If no value's frequency exceeds the sketch error, all
    values are about equally rare and an arbitrary one is reported.
    """
    value = col("value")
    column_stats = (
        _unpivot_columns(
            repartition_for_parallelism(raw_df), _get_payment_columns(raw_df), "value"
        )
        .groupBy("column_name")
        .agg(
            count(value).alias("present_rows"),
            hll_sketch_estimate(hll_sketch_agg(value, DISTINCT_SKETCH_BITS)).alias(
                "distinct"
            ),
            F.expr(
                f"get(approx_top_k(value, 1, {_MAX_TRACKED_VALUES})"
                " FILTER (WHERE value IS NOT NULL), 0)"
            ).alias("top"),
            F.min(value).alias("any_value"),
        )
    )
    columns_df = create_local_df(
        raw_df.sparkSession, zip(_get_payment_columns(raw_df)), "column_name string"
    )
    present_rows = coalesce("present_rows", lit(0))
    return columns_df.join(column_stats, "column_name", "left").select(
        "column_name",
        present_rows.alias("present_rows"),
        least("distinct", present_rows).alias("distinct_values"),
        coalesce("top.item", "any_value").alias("top_value"),
        coalesce("top.count", least(present_rows, lit(1))).alias("top_count"),
    )


def add_populated_bitmask(raw_df: DataFrame) -> DataFrame:
    """Add `_filled`, a bitmask of the numeric fields that are populated in the raw row.

    It distinguishes unparseable values from missing ones after casting. Each field takes one bit,
    whereas a separate flag column would add eight bytes to every shuffled row.
    """
    bits = [
        missing_to_null(name).isNotNull().cast("int") * mask
        for name, mask in _POPULATED_BITMASKS.items()
        if name in raw_df.columns
    ]
    return raw_df.withColumn("_filled", reduce(operator.add, bits, lit(0)))


def _was_populated(name: str) -> Column:
    return col("_filled").bitwiseAND(_POPULATED_BITMASKS[name]) != 0


def count_numeric_nulls(current_df: DataFrame) -> DataFrame:
    """For numeric columns with nulls, count all nulls and those caused by unparseable values.

    Expects typed rows with the `_filled` column from `add_populated_bitmask`.
    """
    counts = _aggregate_per_column(
        current_df,
        [name for name in _NUMERIC_FIELDS if name in current_df.columns],
        lambda name: {
            "null_rows": count_if(isnull(name)),
            "junk_rows": count_if(isnull(name) & _was_populated(name)),
        },
    )
    return counts.filter(col("null_rows") > 0)


def count_blank_strings(valid_df: DataFrame) -> DataFrame:
    """Count whitespace-only values per text column, omitting columns with none."""
    counts = _aggregate_per_column(
        valid_df,
        cleaning.text_columns(valid_df),
        lambda name: {"blank_rows": count_if(strip(name) == "")},
    )
    return counts.filter(col("blank_rows") > 0)


def count_reject_reasons(current_df: DataFrame) -> DataFrame:
    """Count the payments that fail each validation rule, and those that fail only that rule."""
    rules = cleaning.validation_rules()
    violation_count = reduce(operator.add, (rule.broken.cast("int") for rule in rules))
    return aggregate_to_rows(
        current_df.withColumn("faults", violation_count).filter(col("faults") > 0),
        [
            {
                "column_name": lit(rule.column),
                "problem": lit(rule.problem),
                "reject_rows": count_if(rule.broken),
                "only_reason_rows": count_if(rule.broken & (col("faults") == 1)),
            }
            for rule in rules
        ],
    )


def summarize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return the index, name, data type and non-null count of each payment column."""
    dtypes = dict(df.dtypes)
    return aggregate_to_rows(
        df,
        [
            {
                "table_name": lit(table_name),
                "column_index": lit(index),
                "column_name": lit(name),
                "data_type": lit(dtypes[name]),
                "non_null_rows": count(name),
                "total_rows": count("*"),
            }
            for index, name in enumerate(_get_payment_columns(df))
        ],
    )


def _count_outcomes(
    typed_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    raw_counts = typed_df.groupBy(*keys).agg(
        count("*").alias("raw_rows"),
        count_if(isnull("tx_timestamp")).alias("bad_timestamp_rows"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return build_funnel_from_raw_counts(raw_counts, current_df, keys, list(extra_aggs))


def build_funnel_from_raw_counts(
    raw_counts: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Count rows by cleaning outcome. The superseded count is derived by subtraction."""
    current_counts = current_df.groupBy(*keys).agg(
        count("*").alias("kept_rows"),
        count_if(cleaning.is_invalid()).alias("reject_rows"),
    )
    raw_rows, bad_timestamp_rows, kept_rows, reject_rows = (
        coalesce(F.max(name), lit(0))
        for name in ("raw_rows", "bad_timestamp_rows", "kept_rows", "reject_rows")
    )
    return (
        union_all([raw_counts, current_counts])
        .groupBy(*keys)
        .agg(
            raw_rows.alias("raw_rows"),
            bad_timestamp_rows.alias("bad_timestamp_rows"),
            (raw_rows - bad_timestamp_rows - kept_rows).alias("superseded_rows"),
            kept_rows.alias("kept_rows"),
            reject_rows.alias("reject_rows"),
            (kept_rows - reject_rows).alias("clean_rows"),
            *(F.max(name).alias(name) for name in extra_cols),
        )
    )


def build_etl_funnel(typed_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return one row of counts reconciling `typed_df` with its latest versions in `current_df`."""
    return _count_outcomes(typed_df, current_df, [])


def compute_daily_feed_quality(typed_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the funnel per delivery date, with metrics for late-arriving and future-dated rows."""
    delay_days = datediff("delivery_date", utc_date(col("tx_timestamp")))
    return _count_outcomes(
        typed_df,
        current_df,
        ["delivery_date"],
        late_rows=count_if(delay_days > 0),
        future_rows=count_if(delay_days < 0),
        max_delay_days=F.max(delay_days),
    ).drop("kept_rows")


def get_row_outcomes(typed_df: DataFrame) -> DataFrame:
    """Return an audit trail of each row's outcome and the row retained for its payment."""
    validation_status = when(cleaning.is_invalid(), "rejected").otherwise("clean")
    versions = typed_df.select(
        "transaction_id", "tx_timestamp", "row_seq", validation_status.alias("verdict")
    )
    # Nulls sort first, so a row with a null timestamp is selected only if no version has a timestamp.
    latest = F.max(struct("tx_timestamp", "row_seq", "verdict"))
    has_timestamp = col("tx_timestamp").isNotNull()
    outcome = (
        when(~has_timestamp, "bad_timestamp")
        .when(col("row_seq") != col("kept.row_seq"), "superseded")
        .otherwise(col("verdict"))
    )
    return with_group_aggregates(versions, ["transaction_id"], {"kept": latest}).select(
        "row_seq",
        outcome.alias("outcome"),
        when(has_timestamp, col("kept.row_seq")).alias("kept_row_seq"),
        when(has_timestamp, col("kept.verdict")).alias("kept_outcome"),
    )


def summarize_version_history(raw_df: DataFrame) -> DataFrame:
    """Return the latest row, first timestamp, and total and distinct version counts per raw ID."""
    versions = repartition_for_parallelism(raw_df).select(
        missing_to_null("transaction_id").alias("transaction_id"),
        parse_time("tx_timestamp").alias("tx_timestamp"),
        fingerprint(*(missing_to_null(name) for name in SOURCE_FIELDS)).alias(
            "content"
        ),
        "row_seq",
    )
    distinct_versions = (
        cleaning.drop_null_timestamps(versions)
        .groupBy("transaction_id", "tx_timestamp", "content")
        .agg(count("*").alias("copies"), F.max("row_seq").alias("row_seq"))
    )
    return distinct_versions.groupBy("transaction_id").agg(
        F.max(struct("tx_timestamp", "row_seq"))["row_seq"].alias("row_seq"),
        F.max("tx_timestamp").alias("tx_timestamp"),
        F.min("tx_timestamp").alias("first_timestamp"),
        F.sum("copies").alias("versions"),
        count("*").alias("distinct_versions"),
    )


def find_id_collisions(clean_df: DataFrame) -> DataFrame:
    """Find IDs shared by multiple clean rows after normalisation; the graph merges these rows."""
    payments = materialize(
        clean_df.select(
            "transaction_id", "user_id", "fraud_label", "transaction_amount", "row_seq"
        )
    )
    # Multiple distinct counts expand their input, so filter to the few duplicate IDs first.
    duplicate_ids = materialize(
        payments.groupBy("transaction_id")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return (
        payments.join(duplicate_ids, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("clean_rows"),
            count_distinct("user_id").alias("users"),
            count_distinct("fraud_label").alias("labels"),
            F.sum("transaction_amount").alias("total_amount"),
            F.max("row_seq").alias("last_row_seq"),
        )
    )


def find_invalid_records(raw_df: DataFrame) -> DataFrame:
    """Return raw rows that fail timestamp parsing or validation, unchanged, plus `faulty_fields`.

    The checks are stateless, so this also works on streaming DataFrames.
    """
    typed_df = cleaning.cast_fields(
        raw_df.withColumn("delivered", struct(*raw_df.columns))
    )
    checks = [(rule.column, rule.broken) for rule in cleaning.validation_rules()]
    checks.append(("tx_timestamp", isnull("tx_timestamp")))
    invalid_fields = [
        when(failed, name)
        for name, failed in sorted(checks, key=operator.itemgetter(0))
    ]
    checked_df = typed_df.select(
        "delivered.*", concat_ws(",", *invalid_fields).alias("faulty_fields")
    )
    # Drop valid rows by exploding an empty array: a filter would be pushed down and repeat the casts.
    errors = array_remove(array("faulty_fields"), "")
    return checked_df.withColumn("faulty_fields", explode(errors))
