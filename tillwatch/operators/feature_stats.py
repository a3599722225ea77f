"""Correlation and drift statistics for model features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from tillwatch.frames import create_local_df, union_all
from tillwatch.operators.ranking import with_running_sums
from tillwatch.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The result is null if either column is constant. This is detected by comparing min and max,
    because a variance aggregated across many tasks is rarely exactly zero.
    """
    names = sorted(columns)
    index_pairs = list(combinations(range(len(names)), 2))
    pairs = create_local_df(
        df.sparkSession,
        [(pair_id, names[a], names[b]) for pair_id, (a, b) in enumerate(index_pairs)],
        "pair int, column_a string, column_b string",
    )
    a_indices, b_indices = (
        lit(list(indices)) for indices in zip(*index_pairs, strict=True)
    )
    values, pair_id = col("values"), col("pair")
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats = (
        df.select(array(*(col(name).cast("double") for name in names)).alias("values"))
        .select(
            values, explode(sequence(lit(0), lit(len(index_pairs) - 1))).alias("pair")
        )
        .select(
            pair_id,
            values[a_indices[pair_id]].alias("a"),
            values[b_indices[pair_id]].alias("b"),
        )
        .dropna()
        .groupBy(pair_id)
        .agg(
            count("*").alias("n"), when(has_variance, coefficient).alias("correlation")
        )
    )
    return pairs.join(pair_stats, "pair", "left").fillna({"n": 0}).drop("pair")


def _value_counts(
    history: DataFrame, updates: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each non-null feature value in the history (`old`) and the updates (`new`)."""
    combined = union_all(
        df.select(*features, lit(is_new).alias("is_new"))
        for df, is_new in ((history, False), (updates, True))
    )
    return (
        combined.unpivot("is_new", list(features), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )


def feature_drift(
    history: DataFrame,
    updates: DataFrame,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    numeric: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Measure each feature's drift between `history` and `updates`, on a scale of 0 to 1.

    Categorical features use total variation distance and numeric ones the exact Kolmogorov-Smirnov
    statistic. `unseen_rows` counts updates whose category does not occur in the history.
    """

    def abs_proportion_diff(old_col: str, new_col: str) -> Column:
        return F.abs(
            try_divide(old_col, "old_total") - try_divide(new_col, "new_total")
        )

    group_keys = ["feature", "old_total", "new_total"]
    categorical_counts = _value_counts(history, updates, categorical)
    # One row per feature, so small enough to broadcast.
    totals = categorical_counts.groupBy("feature").agg(
        F.sum("old").alias("old_total"), F.sum("new").alias("new_total")
    )
    categorical_drift = (
        categorical_counts.join(broadcast(totals), "feature")
        .groupBy(*group_keys)
        .agg(
            (F.sum(abs_proportion_diff("old", "new")) / 2).alias("distance"),
            F.sum(when(col("old") == 0, col("new"))).alias("unseen"),
        )
    )
    numeric_counts = _value_counts(history, updates, numeric)
    numeric_drift = (
        with_running_sums(numeric_counts, ["feature"], ["value"], ["old", "new"])
        .groupBy(*group_keys)
        .agg(F.max(abs_proportion_diff("old_so_far", "new_so_far")).alias("distance"))
    )
    features = create_local_df(
        history.sparkSession,
        [(name, name in categorical) for name in (*categorical, *numeric)],
        "feature string, is_category boolean",
    )
    distance = col("distance")
    return features.join(
        union_all([categorical_drift, numeric_drift]), "feature", "left"
    ).select(
        "feature",
        coalesce("old_total", lit(0)).alias("history_values"),
        coalesce("new_total", lit(0)).alias("update_values"),
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        when(col("is_category"), coalesce("unseen", lit(0))).alias("unseen_rows"),
    )
