"""Column expressions and join helpers shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

from tillwatch.sources.folders import materialize

# In Java regex, this matches everything except the six ASCII whitespace characters.
NON_WHITESPACE_PATTERN = r"\S"
MAX_BROADCAST_IDS = 1_000_000


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by id. Rows with the same id and text share a key.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("version"))


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Deduplicate ids or join keys, broadcasting small sets to avoid shuffling document text."""
    ids = materialize(ids.distinct())
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df`, unique by `key`, as the struct `output_col` (null if unmatched)."""
    key_col = unique_column_name(df, f"{output_col}_key")
    struct_df = lookup_df.select(
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(output_col),
    )
    return df.join(struct_df, join_key == col(key_col), "left").drop(key_col)


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once even if `fn` uses it inside a lambda."""
    return transform(array(value), lambda x: fn(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(NON_WHITESPACE_PATTERN)


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
