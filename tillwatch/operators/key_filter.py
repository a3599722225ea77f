"""Pre-filter the large side of a join map-side, using a Bloom filter of the other side's keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# The filter is a table of at most 2 ** _ADDRESS_BITS 64-bit words, about 40 MB when broadcast.
_ADDRESS_BITS = 20
_BITS_PER_KEY = 3


def possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` may occur in `lookup_df`, without shuffling `df`.

    The result contains every match, including null keys, and possibly a few false positives.
    """
    # Equal values only have equal hashes if their types also match.
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return df
    key_hash = f"xxhash64({', '.join(keys)})"
    address = expr(f"shiftright({key_hash}, {64 - _ADDRESS_BITS})")
    bit_offsets = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR, (expr(f"shiftleft(1L, {offset})") for offset in bit_offsets)
    )
    bloom_filter = lookup_df.groupBy(address.alias("_address")).agg(
        bit_or(mask).alias("_word")
    )
    might_contain = (address == col("_address")) & (
        col("_word").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
