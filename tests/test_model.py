"""Tests for train/test splits, encoding and the random forest, evaluated on held-out payments."""

import math
from dataclasses import replace

import pandas as pd
import pytest

from tests.hostile import write_table
from tests.support import (
    assert_same_table,
    clean_rows,
    run_duckdb_query,
    history,
    pairwise_auc,
    collect_sorted,
)
from tillwatch.plans import model
from tillwatch.plans.common_sql import WITH_CLEANING
from tillwatch.schema import MODEL_FEATURES, NUMERIC_FEATURES
from tillwatch.sources.tables import read_history

FAILED_COUNT_COLUMN = "failed_transaction_count_7d"


def labels(spark, n_legit: int, n_fraud: int):
    return spark.range(n_legit + n_fraud).selectExpr(
        "id AS row_seq", f"int(id >= {n_legit}) AS fraud_label"
    )


def best_numeric_feature(payments) -> str:
    return max(
        NUMERIC_FEATURES,
        key=lambda col: pairwise_auc(payments.fraud_label, payments[col]),
    )


def test_retraining_serves_model_with_higher_auc_on_new_payments(
    spark, tables_dir, tmp_path
):
    historical = history(tables_dir).sort_values("row_seq")
    updates = history(tables_dir, "updates").sort_values("row_seq")
    current = pd.concat([historical, updates]).dropna(subset="transaction_id")
    current = current.drop_duplicates("transaction_id", keep="last").query(
        "fraud_label in (0, 1)"
    )
    n_test = math.ceil(
        (~current.transaction_id.isin(historical.transaction_id)).sum() / 5
    )

    report = model.forest_retrain_promote(spark, tables_dir, str(tmp_path))
    challenger, champion = report.orderBy("model_name").collect()
    assert champion.test_rows == challenger.test_rows == n_test
    assert champion.train_rows == historical.fraud_label.isin([0, 1]).sum()
    assert challenger.train_rows + n_test == len(current)
    assert challenger.train_frauds + challenger.test_frauds == current.fraud_label.sum()
    assert (
        challenger.is_serving
        == (challenger.roc_auc > champion.roc_auc)
        != champion.is_serving
    )
    assert min(champion.roc_auc, challenger.roc_auc) > 0.7
    assert (
        len(list(tmp_path.glob("forest/*/encoding.json"))) == 1 + challenger.is_serving
    )


def test_full_model_job_beats_failed_count_baseline(spark, sample_dir, tmp_path):
    payments = history(sample_dir, "labelled")
    report = model.run_model(read_history(spark, sample_dir), str(tmp_path))
    legit, fraud = report["evaluation"].orderBy("fraud_label").collect()
    assert legit.support + fraud.support == math.ceil(len(payments) / 5)
    assert fraud.train_rows + fraud.support == payments.fraud_label.sum()
    n_train = legit.train_rows + fraud.train_rows
    n_flagged = legit.predicted_1 + fraud.predicted_1
    assert fraud.class_weight == pytest.approx(n_train / 2 / fraud.train_rows)
    assert fraud.predicted_0 + fraud.predicted_1 == fraud.support
    assert fraud.recall_score == pytest.approx(fraud.predicted_1 / fraud.support)
    assert fraud.precision_score == pytest.approx(fraud.predicted_1 / n_flagged)
    n_correct = legit.predicted_0 + fraud.predicted_1
    assert legit.accuracy == pytest.approx(n_correct / (legit.support + fraud.support))
    assert (
        fraud.roc_auc
        > pairwise_auc(payments.fraud_label, payments[FAILED_COUNT_COLUMN]) + 0.03
    )

    top = report["top_importances"].toPandas().sort_values("place")
    grouped = report["grouped_importances"].toPandas().sort_values("place")
    assert len(top) == 20 and top.importance.is_monotonic_decreasing
    assert sorted(grouped.source_column) == sorted(MODEL_FEATURES)
    assert grouped.importance.sum() == pytest.approx(1)
    best_feature = best_numeric_feature(payments)
    assert best_feature in top.feature_name[:10].tolist()
    assert (
        best_feature in grouped[grouped.importance > 1 / 14].source_column[:5].tolist()
    )


def test_full_forest_queries_are_consistent_on_small_table(spark, tmp_path):
    rows = [
        {
            "card_age": None if n % 9 == 0 else n % 5,
            FAILED_COUNT_COLUMN: n % 7,
            "fraud_label": int(n % 7 > 4),
        }
        for n in range(101)
    ]
    write_table(tmp_path, "tx_history", clean_rows(*rows, {"fraud_label": 2}))
    split = model.stratified_split(spark, str(tmp_path))
    assert collect_sorted(split.groupBy("is_test").count()) == [(False, 80), (True, 21)]
    evaluation = model.forest_train_evaluate(spark, str(tmp_path))
    assert collect_sorted(evaluation, "fraud_label", "support", "roc_auc") == [
        (0, 15, 1),
        (1, 6, 1),
    ]
    columns = ["place", "source_column", "importance"]
    top = model.forest_top_importances(spark, str(tmp_path)).select(columns)
    assert_same_table(
        top, model.forest_grouped_importances(spark, str(tmp_path)).select(columns)
    )
    assert [row[1] for row in collect_sorted(top.where("importance > 0"))] == [
        FAILED_COUNT_COLUMN,
        "card_age",
    ]


def test_only_held_out_payments_are_scored(spark, hostile_dir):
    payments = history(hostile_dir, "labelled")
    scores = model.forest_holdout_scores(spark, hostile_dir).toPandas()
    assert sorted(scores.row_seq) == sorted(payments.row_seq)
    assert (scores.fraud_probability.notna() == scores.is_test).all()
    holdout = scores[scores.is_test].merge(payments[["row_seq", *MODEL_FEATURES]])
    scores_by_features = holdout.groupby(MODEL_FEATURES, dropna=False).fraud_probability
    assert (
        scores_by_features.size().max() > 1 and scores_by_features.nunique().max() == 1
    )
    assert len(holdout) == math.ceil(len(payments) / 5)
    assert (holdout.predicted_label == (holdout.fraud_probability > 0.5)).all()
    baseline = pairwise_auc(holdout.fraud_label, holdout[FAILED_COUNT_COLUMN])
    assert (
        pairwise_auc(holdout.fraud_label, holdout.fraud_probability) > baseline + 0.03
    )


def test_cross_validation_selects_highest_mean_auc(spark, sample_dir):
    payments = history(sample_dir, "labelled")
    trials = model.forest_cross_validation(spark, sample_dir).toPandas()
    by_leaf = trials.groupby("min_leaf")
    assert by_leaf.test_rows.sum().to_dict() == dict.fromkeys(
        [5, 25, 125], len(payments)
    )
    assert trials.test_frauds.max() - trials.test_frauds.min() <= 1
    mean_auc = by_leaf.roc_auc.mean()
    assert trials[trials.is_best].min_leaf.tolist() == [mean_auc.idxmax()] * 3
    assert (
        mean_auc.max()
        > pairwise_auc(payments.fraud_label, payments[FAILED_COUNT_COLUMN]) + 0.03
    )


def test_backtest_evaluates_later_weeks(spark, sample_dir):
    sql = f"""{WITH_CLEANING} SELECT *, date_trunc('week', delivery_date)::DATE AS week
              FROM clean WHERE fraud_label IN (0, 1)"""
    eval_weeks = list(run_duckdb_query(sample_dir, sql).to_pandas().groupby("week"))[4:]
    results = (
        model.forest_time_backtest(spark, sample_dir).orderBy("week_start").collect()
    )
    for row, (week, rows) in zip(results, eval_weeks, strict=True):
        assert (row.week_start, row.n, row.frauds) == (
            week,
            len(rows),
            rows.fraud_label.sum(),
        )
        assert row.risk_score_auc == pytest.approx(
            pairwise_auc(rows.fraud_label, rows.risk_score)
        )
        assert row.failed_count_auc == pytest.approx(
            pairwise_auc(rows.fraud_label, rows[FAILED_COUNT_COLUMN])
        )
        assert row.frauds < 100 or row.forest_auc > row.failed_count_auc + 0.03


def test_permuting_best_numeric_feature_reduces_auc(spark, tables_dir):
    importances = model.forest_permutation_importance(spark, tables_dir).toPandas()
    importances = importances.set_index("source_column")
    assert sorted(importances.index) == sorted(MODEL_FEATURES)
    assert importances.base_auc.nunique() == 1
    payments = history(tables_dir, "labelled")
    assert (
        importances.base_auc.min()
        > pairwise_auc(payments.fraud_label, payments[FAILED_COUNT_COLUMN]) + 0.03
    )
    assert importances.auc_drop[best_numeric_feature(payments)] >= 0.01


def test_every_alert_has_ranked_reasons(spark, sample_dir):
    reasons = (
        model.forest_alert_reasons(spark, sample_dir).toPandas().sort_values("place")
    )
    assert (reasons.fraud_probability > 0.5).all()
    for _, rows in reasons.groupby("row_seq"):
        assert rows.place.tolist() == list(range(1, len(rows) + 1))
        assert (
            rows.contribution.is_monotonic_decreasing and rows.source_column.is_unique
        )
    top_reason_counts = reasons[reasons.place == 1].source_column.value_counts()
    assert FAILED_COUNT_COLUMN in top_reason_counts.index[:3]
