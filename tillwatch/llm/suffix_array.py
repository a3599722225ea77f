"""Build a generalized suffix array by prefix doubling, using only DataFrame operations.

A suffix's `rank` is its first symbol followed by lexicographic names (order-preserving ids), and
sorting by it gives the suffix array. Each iteration pairs a suffix's latest name with the rank
`offset` symbols ahead, sorts the pairs, appends each pair's name to the rank, and doubles the
offset. The first `k` names after the symbol therefore identify the first 2^k symbols, which also
bounds the longest common prefix (LCP) of two suffixes.

A suffix is excluded from later iterations once its rank is final (discarding, Dementiev et al.,
2008), which keeps those iterations small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_xor,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    desc,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.frames import union_all
from tillwatch.operators.skew import find_hot_keys, lookup_join
from tillwatch.sources.folders import materialize

SYMBOL_WIDTH = 2
# A suffix pair takes under 400 bytes, so this caps the broadcast at 10 MB.
MAX_BROADCAST_PAIRS = 25_000


def _segment_window() -> Window:
    return Window.partitionBy("sequence", "stretch").orderBy(desc("position"))


def lead_in_suffix(column: Column | str, offset: int) -> Column:
    """Return the value of `column` `offset` positions ahead, or null past the end of the suffix."""
    return lag(column, offset).over(_segment_window())


def _build_suffixes(symbols: DataFrame) -> DataFrame:
    """Add each suffix's `length` and `content`, a hash shared by identical suffixes."""
    row_number = F.row_number().over(Window.partitionBy("sequence").orderBy("position"))
    content_hash = bit_xor(xxhash64("symbol", "length"))
    return (
        symbols.withColumn("stretch", col("position") - row_number)
        .withColumn("length", F.row_number().over(_segment_window()))
        .withColumn("content", content_hash.over(_segment_window()))
        .withColumnRenamed("symbol", "rank")
    )


def _with_rank_pairs(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the sort key `pair` to unresolved suffixes and flag their segments with `is_busy`."""
    latest_name = col("rank") if offset == 1 else F.slice("rank", -1, 1)
    is_unresolved = col("is_tied") & (col("length") > offset)
    full_segment = _segment_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return suffixes.withColumns(
        {
            "pair": when(
                is_unresolved, concat(latest_name, lead_in_suffix("rank", offset))
            ),
            "is_busy": bool_or(is_unresolved).over(full_segment),
        }
    ).drop("is_tied")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Replace the `symbol` at each `sequence` and `position` with the `rank` of its suffix.

    A symbol is an array of `SYMBOL_WIDTH` longs. Gaps in the positions split a sequence into
    contiguous segments (`stretch`), and a suffix spans the `length` symbols to the end of its
    segment. Identical suffixes get equal ranks.
    """
    suffixes = _build_suffixes(symbols).withColumn("is_tied", lit(True))
    finished, offset, hot_keys = [], 1, None
    while True:
        paired = materialize(_with_rank_pairs(suffixes, offset))
        finished.append(paired.filter("NOT is_busy"))
        active = paired.filter("is_busy")
        if active.isEmpty():
            return union_all(finished).drop("pair", "is_busy", "content")
        unresolved = active.filter("pair IS NOT NULL")
        resolved = active.filter("pair IS NULL")
        pair_names = materialize(
            unresolved.groupBy("pair")
            .agg(
                (F.min("content") < F.max("content")).alias("is_tied"),
                count("*").alias("n"),
            )
            .orderBy("pair")
            .withColumn("name", monotonically_increasing_id())
        )
        # Groups only ever split, so skew detection can be skipped once there are no hot keys.
        hot_keys = (
            hot_keys
            if hot_keys == []
            else find_hot_keys(pair_names, ["pair"], col("n"))
        )
        suffixes = (
            lookup_join(unresolved, pair_names.drop("n"), ["pair"], hot=hot_keys)
            .withColumn("rank", array_append("rank", col("name")))
            .drop("name")
            .unionByName(resolved.withColumn("is_tied", lit(False)))
        )
        offset *= 2


def lcp_interval(depth: int) -> Column:
    """Return a key for the LCP interval of suffixes that share their first `depth` symbols.

    The key is null for suffixes shorter than `depth`. If `depth` is not a power of two, the key
    combines the ranks of two overlapping substrings.
    """
    level = depth.bit_length() - 1
    prefix = F.slice("rank", 1, SYMBOL_WIDTH + level)
    remainder = depth - (1 << level)
    return when(
        col("length") >= depth,
        concat(prefix, lead_in_suffix(prefix, remainder)) if remainder else prefix,
    )


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend `lcp` by the match length the two ranks guarantee, and set `is_final` if complete."""
    matches = zip_with("rank", "other_rank", lambda left, right: left.eqNullSafe(right))
    n_shared_names = array_position(matches, False) - 1 - SYMBOL_WIDTH
    increment = (
        when(col("rank") == col("other_rank"), col("length"))
        .when(n_shared_names >= 0, F.pow(lit(2), n_shared_names).cast("int"))
        .otherwise(0)
    )
    is_final = (increment == 0) | (increment == least("length", "other_length"))
    extended = pairs.withColumns({"lcp": col("lcp") + increment, "is_final": is_final})
    return extended.drop("rank", "length", "other_rank", "other_length")


def with_common_prefix(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add `lcp`, the exact length of the longest common prefix, to pairs of suffixes.

    `pairs` has `sequence`, `position`, `rank` and `length`, plus the same columns prefixed with
    `other_`. Each iteration skips at least half of the remaining common prefix and looks up the
    ranks at the new positions.
    """
    ranks = suffixes.select(
        struct("sequence", "position").alias("spot"), "rank", "length"
    )
    pending = pairs.withColumn("lcp", lit(0))
    finished = []
    while True:
        extended = materialize(_extend_lcp(pending))
        finished.append(extended.filter("is_final"))
        pending = extended.filter("NOT is_final")
        if not (n_pending := pending.count()):
            return union_all(finished).drop("is_final")
        for side in ("", "other_"):
            join_key = struct(
                col(f"{side}sequence").alias("sequence"),
                (col(f"{side}position") + col("lcp")).alias("position"),
            )
            rank_lookup = ranks.toDF("spot", f"{side}rank", f"{side}length")
            keyed_pairs = pending.withColumn("spot", join_key)
            keyed_pairs = (
                broadcast(keyed_pairs)
                if n_pending <= MAX_BROADCAST_PAIRS
                else keyed_pairs
            )
            pending = keyed_pairs.join(rank_lookup, "spot").drop("spot")
