"""Tests that sketch-based approximate queries stay within their stated error bounds."""

import numpy as np

from tests.support import run_duckdb_query, history
from tillwatch.functions.parsing import MISSING_TOKENS
from tillwatch.plans import exploration, quality
from tillwatch.plans.common_sql import WITH_CLEANING
from tillwatch.schema import SOURCE_FIELDS, VECTOR_FEATURES


def test_approx_quantiles_are_within_rank_error_bound(spark, tables_dir):
    payments = history(tables_dir)
    estimates = exploration.approx_class_quantiles(spark, tables_dir).collect()
    assert len(estimates) == len(VECTOR_FEATURES) * 2 * 5
    for feature, label, pct, n, estimate in estimates:
        values = payments[payments.fraud_label == label][feature].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_profile_is_close_to_exact_counts(spark, tables_dir):
    raw = run_duckdb_query(tables_dir, "SELECT * FROM raw_transactions").to_pandas()
    profile = quality.approx_raw_profile(spark, tables_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(SOURCE_FIELDS)
    for column, populated_count, distinct_count, top_value, top_count in profile:
        counts = raw[column][~raw[column].isin(MISSING_TOKENS)].value_counts()
        assert populated_count == counts.sum()
        assert abs(distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
        assert counts.max() - counts[top_value] <= 0.001 * populated_count
        assert abs(top_count - counts[top_value]) <= 0.001 * populated_count


def test_active_users_are_close_to_exact_counts(spark, tables_dir):
    sql = f"""{WITH_CLEANING},
    visits AS (
        SELECT tx_location, tx_timestamp::DATE AS day, user_id, fraud_label FROM clean
        WHERE tx_location <> '' AND user_id <> '')
    SELECT tx_location, tx_date, n, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (fraud_label = 1) AS fraud_users
    FROM (SELECT tx_location, day AS tx_date, count(*) AS n FROM visits GROUP BY ALL)
         JOIN visits USING (tx_location)
    WHERE tx_date - day BETWEEN 0 AND 6 GROUP BY ALL"""
    exact = run_duckdb_query(tables_dir, sql).to_pandas()
    estimates = exploration.approx_active_users(spark, tables_dir).toArrow().to_pandas()
    joined = exact.merge(estimates, on=["tx_location", "tx_date", "n"])
    assert len(joined) == len(exact) == len(estimates)
    for name in ("users", "fraud_users"):
        tolerance = np.where(joined[name] == 0, 0, np.maximum(2, 0.05 * joined[name]))
        assert (abs(joined[f"{name}_7d"] - joined[name]) <= tolerance).all()
