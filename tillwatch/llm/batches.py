"""Apply a Python function to text in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a batch function's intermediate arrays to roughly fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Several copies of a batch are held off-heap and in Python, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def slice_batches(
    batches: Iterator[pa.RecordBatch], n_inputs: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their last `n_inputs` columns. Rows are never split."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(column).to_numpy() for column in batch.columns[-n_inputs:]
        )
        _, starts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
            yield batch.slice(start, end - start)


def map_bytes(
    df: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns in `schema`, computed by `batch_fn`, and remove the columns in `drop`.

    `batch_fn` takes one list of bytes per binary input and returns one sequence per new column.
    Each task has its own copy of `batch_fn`, which may keep state between calls. Also sets a small
    Arrow batch size on the session, unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    n_inputs = len(inputs)
    passthrough_cols = df.drop(*drop, *added_schema.names).columns
    # Use positional names so that the caller's column names never reach the Python worker.
    input_df = df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), *inputs
    )
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )
    output_names = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_inputs):
            results = batch_fn(
                *(column.to_pylist() for column in batch.columns[-n_inputs:])
            )
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.columns[:-n_inputs] + columns, names=output_names
            )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )
