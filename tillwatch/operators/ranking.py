"""Exact ranks, running sums and quantiles that never sort a whole group in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwatch.frames import collect_bounded, create_local_df
from tillwatch.sources.folders import checkpoint

SortOrder = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PUSHDOWN_LIMIT = 1_000
_NUM_SALT_BUCKETS = 1_024

MAX_GROUPS = 10_000
_SKETCH_ACCURACY = 2_000
# The sketch's rank error is at most 1 / accuracy; allow four times that on each side of a quantile.
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def top_n_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: SortOrder, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key in the given order. Null keys form their own group.

    Spark pushes a small limit below the shuffle, so each task shuffles at most `n` rows for a hot
    key. For larger limits, a salted top-N pass reduces each key first.
    """
    partition_specs = [list(keys)]
    if n > MAX_PUSHDOWN_LIMIT:
        partition_specs.insert(
            0, [*keys, pmod(xxhash64(*df.columns), lit(_NUM_SALT_BUCKETS))]
        )
    for partition_cols in partition_specs:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")
    return df


def top(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows, with their 1-based rank in a leading `place` column.

    Only those rows are moved to a single partition.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def with_row_index(
    df: DataFrame, order_by: SortOrder, index_col: str = "position"
) -> DataFrame:
    """Add a global 0-based row index in the given order, using a single range shuffle."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_slice")) - col("size")
    # One row per shuffle partition.
    offsets = (
        partitioned_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_tick").alias("start"))
        .select("_slice", (preceding_rows - col("start")).alias("_shift"))
    )
    return (
        partitioned_df.join(broadcast(offsets), "_slice")
        .withColumn(index_col, col("_tick") + col("_shift"))
        .drop("_slice", "_tick", "_shift")
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_so_far` (inclusive running sum) and `<column>_total` per group.

    Rows are range-partitioned by `(keys, order_by)`, summed within each partition, and offset by
    the group's totals from preceding partitions. Keys and summed columns must not be null, and
    `order_by` must be unique within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that span a partition boundary need offsets: at most two per shuffle partition.
    offsets = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_slice",
            *keys,
            count("*").over(group_window).alias("_slices"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in columns)
            ).alias("_before"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in columns)
            ).alias("_all"),
        )
        .filter(col("_slices") > 1)
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in columns:
        sums[f"{name}_so_far"] = F.sum(name).over(running_window) + coalesce(
            f"_before.{name}", lit(0)
        )
        sums[f"{name}_total"] = coalesce(f"_all.{name}", F.sum(name).over(full_window))
    return (
        partitioned_df.join(broadcast(offsets), ["_slice", *keys], "left")
        .withColumns(sums)
        .drop("_slice", "_slices", "_before", "_all")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Find the exact `value` at given ranks in up to `MAX_GROUPS` large groups, without a full sort.

    `ranks` maps output column names to 1-based ranks, as expressions over the keys and the group
    size `n`. Each rank must be at or adjacent to one of `quantiles`. A sketch bounds each quantile
    with an interval. Values inside an interval are counted individually and each gap between
    intervals as one bucket, so under 1% of the distinct values are shuffled per quantile.

    Returns the keys, `n`, `min_value`, `max_value` and one column per entry in `ranks`.
    """
    keys, value = list(keys), col("value")
    percentiles = [
        min(max(q + sign * _QUANTILE_MARGIN, 0.0), 1.0)
        for q in quantiles
        for sign in (-1, 1)
    ]
    approx_df = df.groupBy(*keys).agg(
        percentile_approx(value, percentiles, _SKETCH_ACCURACY).alias("ends")
    )
    bounds_df = create_local_df(
        df.sparkSession,
        collect_bounded(approx_df, MAX_GROUPS, "groups"),
        approx_df.schema,
    )
    bounds = [
        (col("ends")[i], col("ends")[i + 1]) for i in range(0, len(percentiles), 2)
    ]
    in_bounds = reduce(operator.or_, (value.between(low, high) for low, high in bounds))
    gap_index = reduce(operator.add, ((value > high).cast("int") for _, high in bounds))
    buckets = (
        df.join(broadcast(bounds_df), keys)
        .groupBy(
            *keys, gap_index.alias("stretch"), when(in_bounds, value).alias("single")
        )
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    ranked_df = with_running_sums(buckets, keys, ["low"], ["size"]).withColumnRenamed(
        "size_total", "n"
    )
    last_rank = col("size_so_far")
    first_rank = last_rank - col("size") + 1

    def get_value_at_rank(rank: Column) -> Column:
        rank_value = (
            when(rank == last_rank, col("high"))
            .when((rank == first_rank) | (col("low") == col("high")), col("low"))
            .otherwise(
                raise_error("a requested rank lies outside the bracketed quantiles")
            )
        )
        return F.max(when(rank.between(first_rank, last_rank), rank_value))

    return ranked_df.groupBy(*keys, "n").agg(
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        *(get_value_at_rank(rank).alias(name) for name, rank in ranks.items()),
    )
