"""Tests for the payment graph's structure, storage and algorithms."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import (
    make_clean_df,
    find_components,
    run_duckdb_query,
    history,
    collect_sorted,
)
from tillwatch.operators import proximity
from tillwatch.operators.clusters import PATTERN_COLUMNS
from tillwatch.operators.components import connected_components
from tillwatch.operators.graph import PaymentGraph
from tillwatch.operators.proximity import fraud_proximity
from tillwatch.operators.similarity import look_up_neighbours
from tillwatch.plans import graph as plans
from tillwatch.plans.common_sql import WITH_GRAPH
from tillwatch.session import temporary_settings


def get_file_mtimes(root: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file() and plans.EXPORT_FOLDER not in path.parts
    }


def test_connected_components_merges_long_chains_and_stars_across_batches(spark):
    chain = spark.range(3000).where("id != 1999").selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(5000, 8000).selectExpr("9000L AS a", "id AS b")
    edges = chain.union(star).repartition(7)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        components = connected_components(edges, edges_per_task=150).toPandas()
    assert components.node.is_unique
    assert set(components.groupby("component").node.agg(frozenset)) == {
        frozenset(range(2000)),
        frozenset(range(2000, 3001)),
        frozenset([*range(5000, 8000), 9000]),
    }


def test_fraud_rings_match_user_pattern_components(spark, tables_dir):
    frauds = (
        history(tables_dir)
        .query("fraud_label == 1")[["user_id", *PATTERN_COLUMNS]]
        .dropna()
    )
    expected = []
    for component in find_components(
        (row[0], row[1:]) for row in frauds.itertuples(index=False)
    ):
        users = sorted(node for node in component if isinstance(node, str))
        if len(users) > 1:
            expected += [
                (user, users[0], len(users), len(component) - len(users))
                for user in users
            ]
    assert collect_sorted(plans.fraud_rings(spark, tables_dir)) == sorted(expected)


def assert_close_to_power_iteration(scores: pd.DataFrame, links: pd.DataFrame) -> None:
    index = pd.MultiIndex.from_frame(scores[["vertex_label", "vertex_key"]])
    payment_idx = index.get_indexer(
        [("Transaction", key) for key in links.transaction_id]
    )
    entity_idx = index.get_indexer(
        list(zip(links.vertex_label, links.vertex_key, strict=True))
    )
    src = np.concatenate([payment_idx, entity_idx])
    dst = np.concatenate([entity_idx, payment_idx])
    degree = np.bincount(src)
    restart = np.zeros(len(index))
    restart[payment_idx[links.fraud_label == 1]] = 1
    expected = restart = restart / restart.sum()
    for _ in range(400):
        propagated = np.bincount(dst, expected[src] / degree[src], len(index))
        expected = 0.15 * restart + 0.85 * propagated
    np.testing.assert_allclose(scores.score, expected, rtol=0.01, atol=0)


def test_proximity_is_within_one_percent_for_every_vertex(spark, tables_dir):
    scores = plans.fraud_proximity_rank(spark, tables_dir).toPandas()
    assert (
        len(scores)
        == run_duckdb_query(tables_dir, f"{WITH_GRAPH} SELECT * FROM vertices").num_rows
    )
    sql = f"{WITH_GRAPH} SELECT links.*, fraud_label FROM links JOIN nodes USING (transaction_id)"
    assert_close_to_power_iteration(
        scores, run_duckdb_query(tables_dir, sql).to_pandas()
    )


def test_proximity_reaches_end_of_chain_but_not_disconnected_vertices(spark):
    null_pattern = dict.fromkeys(PATTERN_COLUMNS)
    chain = [
        null_pattern
        | {
            "transaction_id": f"t{n}",
            "user_id": f"u{n + step}",
            "fraud_label": int(n == 0),
        }
        for n in range(6)
        for step in (0, 1)
    ]
    disconnected = [
        {"transaction_id": "apart", "user_id": "alone"},
        null_pattern
        | {"transaction_id": "no edges", "user_id": None, "fraud_label": 1},
    ]
    graph = PaymentGraph.from_payments(make_clean_df(spark, *chain, *disconnected))
    links = graph.with_properties(graph.links, "fraud_label").toPandas()
    assert_close_to_power_iteration(fraud_proximity(graph).toPandas(), links)


def test_proximity_is_zero_without_fraud(spark):
    scores = fraud_proximity(PaymentGraph.from_payments(make_clean_df(spark, {})))
    assert tuple(scores.agg(count("*"), F.max("score")).first()) == (7, 0)


def test_diffusion_colocates_single_user_payments_with_their_user(spark, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_HUBS", 5)
    rows = [
        {"transaction_id": f"t{n}", "user_id": f"u{n % 10}", "fraud_label": int(n < 3)}
        for n in range(40)
    ]
    edge_cases = [
        rows[0] | {"user_id": "u7"},
        {"transaction_id": "no user", "user_id": None},
    ]
    graph = PaymentGraph.from_payments(
        make_clean_df(spark, *rows, *edge_cases), in_one_pass=True
    )
    diffusion = proximity._Diffusion(graph, 0.85)
    assert (diffusion._homed.count(), diffusion._tangled.count()) == (40, 7)
    diffusion.close()
    links = graph.with_properties(graph.links, "fraud_label").toPandas()
    assert_close_to_power_iteration(fraud_proximity(graph).toPandas(), links)


def test_degrees_are_computed_over_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("tillwatch.operators.skew.MAX_RANGE_ROWS", 10)
    rows = [
        {"transaction_id": f"t{n // 2}", "user_id": f"u{n % 4}"} for n in range(170)
    ]
    make_clean_df(spark, *rows).write.parquet(f"{tmp_path}/tx_history.parquet")
    degrees = plans.graph_vertices(spark, str(tmp_path))
    degrees.explain()
    assert ", 17), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert collect_sorted(degrees.groupBy("degree").count()) == [
        (7, 85),
        (42, 2),
        (43, 2),
        (85, 5),
    ]


def test_edges_per_partition_are_bounded_by_range_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwatch.operators.skew.MAX_RANGE_ROWS", 50)
    payments = make_clean_df(spark, *({"transaction_id": f"t{n}"} for n in range(1000)))
    payments.write.parquet(f"{tmp_path}/tx_history.parquet")
    edges = plans.graph_edges(spark, str(tmp_path))
    partition_sizes = edges.select(spark_partition_id()).toPandas().value_counts()
    assert partition_sizes.sum() == 6 * 1000 and partition_sizes.max() < 6 * 100
