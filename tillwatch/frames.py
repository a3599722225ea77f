"""Helpers for creating, combining and collecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(keys: Sequence[str], partial_dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum partial aggregates by key. A metric with no values for a key defaults to 0."""
    combined_df = union_all(partial_dfs)
    metric_cols = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols)
    )


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per mapping of literals and aggregates."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))
