"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed.
Growing from n to m shards moves a fraction 1 - n/m of the rows, all of them to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.columns import left_join_as_struct, unique_column_name

# Multiplier of the linear congruential generator used in the paper.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last jump target below `n_shards`."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shards[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def assign_shard(key: str, n_shards: int) -> Column:
    """Return the zero-based shard for each value of the `key` column. Null is a valid key.

    Keys are hashed as strings, so widening an integer column does not change shard assignments.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def find_relocated_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their `shard` and `grown_shard`."""
    shard_cols = {
        "shard": assign_shard(key, n_shards),
        "grown_shard": assign_shard(key, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("shard != grown_shard")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write all rows to the new directory `path` and read them back with `read_shards`.

    Each shard is a `shard=N` partition of Parquet files, sorted by key with nulls first. Multiple
    tasks can write one shard, and the rows of a hot key are also spread across tasks.

    Rows are stored unchanged, including duplicates, nulls and texts of any length. Input columns
    named `shard` or `slot` are overwritten, and empty input produces no shards.
    """
    partition_id_col = unique_column_name(df, "origin")
    sharded = df.withColumn("shard", assign_shard(key, n_shards))
    (
        sharded.withColumn(partition_id_col, spark_partition_id())
        .repartitionByRange("shard", key, partition_id_col)
        .sortWithinPartitions("shard", key)
        .drop(partition_id_col)
        .write.partitionBy("shard")
        .parquet(path)
    )
    return read_shards(df.sparkSession, path, sharded.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read sharded rows with their `shard` and `slot`, the zero-based position within the shard.

    The data rows are not shuffled. `schema` is required only if the dataset may be empty.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = df.metadataColumn("_metadata")
    file_key = struct("shard", metadata["file_name"].alias("name"))
    task_id = regexp_extract("key.name", r"^part-(\d+)", 1).cast("long")
    shard_window = Window.partitionBy("key.shard").orderBy(task_id, "key.name")
    # Small enough to broadcast: one row per file, and a write creates about shards + tasks files.
    manifest = (
        df.groupBy(file_key.alias("key"))
        .count()
        .select(
            "key",
            (F.sum("count").over(shard_window) - col("count")).alias("first_slot"),
        )
    )
    location_col = unique_column_name(df, "place")
    manifest_col = unique_column_name(df, "entry")
    with_location = df.withColumn(
        location_col, struct(file_key.alias("file"), metadata["row_index"].alias("row"))
    )
    return (
        left_join_as_struct(
            with_location, col(location_col)["file"], broadcast(manifest), manifest_col
        )
        .withColumn("slot", col(manifest_col)["first_slot"] + col(location_col)["row"])
        .drop(location_col, manifest_col)
    )
