"""Skew-aware joins and group aggregations.

A guest account, a placeholder id or the most common device can make up a third of a table. These
hot keys are detected first and handled with a broadcast join, while all other rows are shuffled
as usual. The choice of hot keys affects the query plan, never the result.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

MAX_HOT_KEYS = 2_000
MIN_HOT_ROWS = 1_000
_SAMPLE_FRACTION = 0.02

HASH_RANGE_COLUMN = "_hash_range"
MAX_RANGE_ROWS = 100_000
_MIN_RANGE_ROWS = 10_000


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], row_count: Column
) -> list[int]:
    """Return the hashes of up to `MAX_HOT_KEYS` hot keys, given each key's `row_count`."""
    top_keys = (
        key_counts.filter(row_count >= MIN_HOT_ROWS)
        .orderBy(row_count.desc())
        .limit(MAX_HOT_KEYS)
    )
    return [row[0] for row in top_keys.select(xxhash64(*keys)).collect()]


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Run `find_hot_keys` on row counts estimated from a sample."""
    sample_counts = (
        rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    return find_hot_keys(sample_counts, keys, col("count") / _SAMPLE_FRACTION)


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate that tests whether a row's key hash is in `hot`. Never null."""
    if not hot:
        return lit(False)
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )


def repartition_by_hash_range(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    min_partitions: int | None = None,
) -> DataFrame:
    """Repartition roughly `row_count` rows by key hash into partitions of bounded size.

    The input must have no hot keys. Each partition holds one hash range, identified by
    `HASH_RANGE_COLUMN`, so grouping by that column and the keys needs no further shuffle. At least
    `min_partitions` partitions (default: one per core) are created, unless they would be too small.
    """
    min_partitions = min_partitions or rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / MAX_RANGE_ROWS),
        min(row_count // _MIN_RANGE_ROWS + 1, min_partitions),
    )
    high_bits = shiftright(xxhash64(*keys), 32) + 2**31
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return rows.withColumn(HASH_RANGE_COLUMN, partition_id).repartitionById(
        num_partitions, HASH_RANGE_COLUMN
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(a).eqNullSafe(col(b)) for a, b in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run a skew-aware inner or left join to a `lookup` table that has one row per join key.

    Unique keys limit the broadcast side to `MAX_HOT_KEYS` rows. Pass `hot` if the hot keys
    are known or can be found more cheaply than by evaluating `rows`.
    """
    keys = list(keys)
    hot = estimate_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, keys, how)
    is_hot = is_hot_key(keys, hot)
    # Align the join key types: equal values only have the same hash if their types match.
    lookup = lookup.withColumns(
        {key: col(key).cast(dict(rows.dtypes)[key]) for key in keys}
    )
    shuffle_joined = rows.filter(~is_hot).join(lookup, keys, how)
    broadcast_joined = rows.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), keys, how
    )
    return shuffle_joined.unionByName(broadcast_joined)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group."""
    hot = estimate_hot_keys(rows, keys) if hot is None else hot
    is_hot = is_hot_key(keys, hot)
    window = Window.partitionBy(*keys)
    windowed = rows.filter(~is_hot).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if not hot:
        return windowed
    hot_rows = rows.filter(is_hot)
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return windowed.unionByName(
        null_safe_join(hot_rows, broadcast(hot_aggregates), keys)
    )
