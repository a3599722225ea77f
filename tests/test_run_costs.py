"""Tests that a full run avoids unnecessary per-row work. All payments are synthetic."""

import re
import threading
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.support import make_clean_df, make_raw_df, collect_sorted
from tillwatch.operators import cleaning, quality
from tillwatch.operators.embeddings import standardize
from tillwatch.operators.graph import PaymentGraph


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_deduplication_sorts_by_transaction_id_hash(spark, plan_of):
    raw_df = make_raw_df(
        spark, *({"transaction_id": key} for key in ["T1", None, "t1", "T1", None])
    )
    latest_df = cleaning.current_versions(raw_df)
    assert re.search(
        r"Sort \[_w\d+#\d+L ASC NULLS FIRST, transaction_id#", plan_of(latest_df)
    )
    assert collect_sorted(latest_df, "row_seq") == [(3,), (4,), (5,)]


def test_populated_fields_are_tracked_in_one_int_bitmask(spark):
    rows = [
        {"card_age": "old", "fraud_label": "NA"},
        {"transaction_id": "other", "card_age": ""},
    ]
    bitmask_df = quality.add_populated_bitmask(
        make_raw_df(spark, *rows).drop("account_balance")
    )
    assert dict(bitmask_df.dtypes)["_filled"] == "int"
    counts = quality.count_numeric_nulls(cleaning.current_versions(bitmask_df))
    assert collect_sorted(counts) == [("card_age", 2, 1), ("fraud_label", 1, 0)]


def test_links_are_deduplicated_only_for_duplicate_ids(spark, plan_of):
    rows = [{"transaction_id": f"t{n}"} for n in range(20)]
    edge_cases = [
        rows[0],
        rows[1] | {"user_id": "other", "card_type": None},
        {"transaction_id": None},
    ]
    payments = make_clean_df(spark, *rows, *edge_cases)
    graph, baseline = (
        PaymentGraph.from_payments(payments, one_pass) for one_pass in (True, False)
    )
    plan = plan_of(graph.links)
    assert plan.index("Generate") < plan.index("HashAggregate")
    assert (
        collect_sorted(graph.links) == collect_sorted(baseline.links)
        and graph.links.count() == 121
    )
    assert collect_sorted(graph.transactions) == collect_sorted(baseline.transactions)
