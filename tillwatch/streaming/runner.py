"""Utilities for starting streaming queries and replaying stored tables as streams."""

import math
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.schema import to_ddl
from tillwatch.session import is_local, temporary_settings
from tillwatch.sources.folders import list_names, publish, scratch_step, get_size_bytes
from tillwatch.sources.tables import TABLE_FIELDS, conform, table_path

# Process all available data, then stop. Use `{"processingTime": "1 minute"}` to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

MAX_BATCH_BYTES = 64 << 30

_MIN_PIECE_ROWS = 10_000
_MAX_PIECE_ROWS = 2_000_000
# Files with equal row counts vary slightly in size; add headroom to avoid an extra micro-batch.
_SIZE_SKEW_FACTOR = 1.1
_query_start_lock = threading.Lock()

# Late data is always accepted, so state is never evicted and must be kept off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, **options
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream, using the input table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_FIELDS[table])).options(**options)
    return conform(reader.parquet(path), table)


def _stage_new_rows(
    df: DataFrame, key_col: str, staging_dir: str, num_batches: int
) -> int:
    """Write rows whose key is not yet staged to a new subdirectory, as evenly sized files.

    Returns the size in bytes of the latest subdirectory. Each one is published atomically.
    """
    spark = df.sparkSession
    staged_paths = [
        f"{staging_dir}/{name}"
        for name in list_names(spark, staging_dir)
        if name.isdigit()
    ]
    if staged_paths:
        df = df.join(
            spark.read.schema(df.schema).parquet(*staged_paths), key_col, "left_anti"
        )
    if (row_count := df.count()) or not staged_paths:
        num_tasks = min(
            row_count // num_batches // _MIN_PIECE_ROWS + 1,
            spark.sparkContext.defaultParallelism,
        )
        rows_per_file = min(
            math.ceil(row_count / num_batches / num_tasks), _MAX_PIECE_ROWS
        )
        temp_path = f"{staging_dir}/_draft-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
        staged_paths.append(f"{staging_dir}/{len(staged_paths):010d}")
        publish(spark, temp_path, staged_paths[-1])
    return get_size_bytes(spark, staged_paths[-1])


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    root: str,
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the rows of an input table that no earlier run under `root` has streamed.

    New rows are identified by the table's first column and staged in `<root>/inbox`, so the table
    can grow, be compacted or move between runs. Rows arrive in about `num_batches` micro-batches,
    or more if a batch would exceed `max_batch_bytes`. To stream a directory without staging a
    copy, use `read_parquet_stream`.
    """
    df = conform(spark.read.parquet(table_path(data_dir, table)), table)
    staging_dir = f"{root}/inbox"
    staged_bytes = _stage_new_rows(
        df, next(iter(TABLE_FIELDS[table])), staging_dir, num_batches
    )
    batch_bytes = min(
        math.ceil(staged_bytes * _SIZE_SKEW_FACTOR / num_batches), max_batch_bytes
    )
    return read_parquet_stream(
        spark, f"{staging_dir}/[0-9]*", table, maxBytesPerTrigger=batch_bytes
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on `key_cols`, emitting each key only in the first micro-batch that contains it.

    Requires the `update` output mode.

    `dropDuplicates` would send all duplicates of a row to one task; partial aggregation combines
    them before the shuffle. A row is new if its only recorded batch timestamp is the current one.

    There is deliberately no watermark: payments arrive weeks late, and a single far-future
    timestamp from a misconfigured clock would cause all other rows to be dropped as late.
    """
    agg_exprs = [
        first(name).alias(name) for name in stream_df.columns if name not in key_cols
    ]
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            *agg_exprs, (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        )
        .filter("_is_new")
        .select(stream_df.columns)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: Mapping
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint alongside its output under `root`.

    State is kept in RocksDB unless the session configures another provider. There is one state
    partition per shuffle partition and each adds overhead to every micro-batch, so local sessions
    use one partition per core.
    """
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONFIG.items()
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock, temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[str, DataFrame], object],
    root: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(load_name, batch_df)` per micro-batch. Retries reuse the load name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(batch_df.sparkSession):
            batch_handler(f"batch-{batch_id}", batch_df)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, root, trigger)
