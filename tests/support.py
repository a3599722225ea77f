"""Helpers shared by the tests."""

import math
import uuid
from collections.abc import Callable
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.frames import create_local_df
from tillwatch.plans.common_sql import WITH_PAYMENTS
from tillwatch.schema import CLEAN_FIELDS, to_ddl
from tillwatch.session import temporary_settings
from tillwatch.sources.tables import TABLE_FIELDS


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast timestamp and string columns to canonical types for comparison across engines."""

    def to_canonical_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.string() if "string" in str(dtype) else dtype

    return table.cast(
        pa.schema(
            [(field.name, to_canonical_type(field.type)) for field in table.schema]
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple):
        cells = [
            (
                is_float,
                value is None,
                float(f"{value:.6g}") if is_float and value else value,
            )
            for is_float, value in zip(float_mask, row, strict=True)
        ]
        return sorted(cells, key=lambda cell: cell[0])

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    actual, expected = (
        _normalize_types(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, left, right)), f"{left} differs from {right}"


def find_components(edges) -> list[set]:
    """Return the connected components of an edge list, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        parent[find_root(left)] = find_root(right)
    components = {}
    for node in list(parent):
        components.setdefault(find_root(node), set()).add(node)
    return list(components.values())


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of positive/negative pairs ranked correctly (AUC); ties count half."""
    labels = np.asarray(labels)
    scores = np.nan_to_num(np.asarray(scores, float), posinf=0)
    pair_signs = np.sign(scores[labels == 1, None] - scores[None, labels == 0])
    return float((pair_signs.mean() + 1) / 2)


def history(data_dir: str, table: str = "history") -> pd.DataFrame:
    """Load `history`, its `labelled` subset or the deduplicated `updates` into pandas."""
    return run_duckdb_query(
        data_dir, f"{WITH_PAYMENTS} SELECT * FROM {table}"
    ).to_pandas()


# A valid synthetic payment, used as the template for test rows.
RAW_PAYMENT = {
    "transaction_id": "T01",
    "user_id": "U1",
    "transaction_amount": "100",
    "transaction_type": "POS",
    "tx_timestamp": "2024-01-01 10:00:00",
    "account_balance": "1000",
    "device_type": "Mobile",
    "tx_location": "Tokyo",
    "merchant_category": "Travel",
    "ip_address_flag": "0",
    "previous_fraudulent_activity": "0",
    "daily_transaction_count": "1",
    "avg_transaction_amount_7d": "50",
    "failed_transaction_count_7d": "0",
    "card_type": "Debit",
    "card_age": "12",
    "transaction_distance": "5",
    "authentication_method": "PIN",
    "risk_score": "0.5",
    "is_weekend": "0",
    "fraud_label": "0",
}


def raw_rows(*overrides: dict, first_seq: int = 1) -> list[dict]:
    """Build sequentially numbered raw rows by applying each override to `RAW_PAYMENT`."""
    return [
        {"row_seq": seq, "delivery_date": date(2024, 1, 1), **RAW_PAYMENT, **override}
        for seq, override in enumerate(overrides, start=first_seq)
    ]


def make_raw_df(spark: SparkSession, *overrides: dict, first_seq: int = 1) -> DataFrame:
    """Build a DataFrame from `raw_rows`."""
    rows = [list(row.values()) for row in raw_rows(*overrides, first_seq=first_seq)]
    return create_local_df(spark, rows, to_ddl(TABLE_FIELDS["raw_transactions"]))


def clean_rows(*overrides: dict, first_seq: int = 1) -> list[dict]:
    """Build rows in the clean schema by applying each override to a cleaned `RAW_PAYMENT`."""
    parsers = {"string": str.lower, "double": float, "int": int}
    raw_values = RAW_PAYMENT | {"amount_to_balance_ratio": "0.1", "tx_hour": "10"}
    payment = {
        name: parsers[dtype](raw_values[name]) for name, dtype in CLEAN_FIELDS.items()
    }
    return [
        {"row_seq": seq, **payment, **override}
        for seq, override in enumerate(overrides, start=first_seq)
    ]


def make_clean_df(
    spark: SparkSession, *overrides: dict, first_seq: int = 1
) -> DataFrame:
    """Build a DataFrame from `clean_rows`."""
    rows = [list(row.values()) for row in clean_rows(*overrides, first_seq=first_seq)]
    return create_local_df(spark, rows, to_ddl(TABLE_FIELDS["tx_history"]))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    selected = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files during `action`."""
    stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
        "file"
    )
    before = stats.getLong("bytesRead")
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return stats.getLong("bytesRead") - before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows scanned during `action`, according to Spark's task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def count_input_scans(df: DataFrame, job: Callable[[DataFrame], object]) -> float:
    """Return the number of times `job` scans its input."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()
