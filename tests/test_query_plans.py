"""Tests for physical plan properties that matter on large tables."""

import re

import pytest

from tests.support import count_input_scans
from tillwatch.plans import exploration, graph, model, quality
from tillwatch.sources.tables import read_history


@pytest.fixture
def plan_of(spark, hostile_dir, capsys):
    def explain(query) -> str:
        query(spark, hostile_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_graph_ranking_scans_only_columns_for_its_edge_type(plan_of):
    plan = plan_of(graph.top_fraud_users)
    assert get_scanned_columns(plan) == {
        "row_seq",
        "transaction_id",
        "user_id",
        "fraud_label",
    }
    assert "TakeOrderedAndProject" in plan


def test_partial_deduplication_precedes_shuffle_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(exploration.top_fraud_locations)
    assert "row_number(), 1, Partial" in plan
    assert count_shuffles(plan) == 2
    assert not get_scanned_columns(plan) & {
        "device_type",
        "risk_score",
        "account_balance",
    }


def test_label_filters_are_pushed_down(plan_of):
    assert "In(fraud_label, [0,1])" in plan_of(exploration.fraud_rate_by_hour)


def test_split_and_outlier_plans_have_no_shuffle(plan_of):
    assert count_shuffles(plan_of(model.stratified_split)) == 0
    assert count_shuffles(plan_of(exploration.class_box_outliers)) == 0


def test_all_columns_are_profiled_in_one_scan(plan_of):
    assert plan_of(quality.raw_null_counts).count("ReadSchema") == 1


def test_exploration_charts_need_at_most_six_scans(spark, sample_dir, tmp_path):
    history = read_history(spark, sample_dir)
    assert (
        count_input_scans(
            history, lambda df: exploration.run_exploration(df, str(tmp_path))
        )
        <= 6
    )
