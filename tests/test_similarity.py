"""Test neighbour search, clustering and segmentation, with brute-force NumPy baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    make_clean_df,
    find_components,
    run_duckdb_query,
    collect_sorted,
)
from tillwatch.frames import create_local_df
from tillwatch.operators import clusters, segments, similarity
from tillwatch.operators.embeddings import FeatureScaler, standardize
from tillwatch.operators.graph import transaction_nodes
from tillwatch.plans.common_sql import WITH_GRAPH


def unit(vectors) -> np.ndarray:
    vectors = np.stack(list(vectors))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def load_candidates(
    data_dir: str, graph_cte: str = WITH_GRAPH
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the searchable payments, ordered by ID, and their unit vectors."""
    sql = f"""{graph_cte} SELECT * FROM nodes
        WHERE list_min(embedding) <> 0 OR list_max(embedding) <> 0 ORDER BY transaction_id"""
    nodes = run_duckdb_query(data_dir, sql).to_pandas().set_index("transaction_id")
    return nodes, unit(nodes.embedding)


def check_and_compute_recall(
    results: pd.DataFrame, key: str, requests: dict, nodes, unit_vectors
) -> float:
    """Validate search results and return their recall. `requests` maps each key to (ID, k)."""
    sizes = {name: min(k, len(nodes)) - 1 for name, (_, k) in requests.items()}
    assert results.groupby(key).size().to_dict() == {
        n: s for n, s in sizes.items() if s > 0
    }
    results = results.assign(position=nodes.index.get_indexer(results.neighbour_id))
    hits = 0
    for name, rows in results.sort_values("place").groupby(key):
        query_idx = nodes.index.get_loc(requests[name][0])
        neighbours = rows.position.to_numpy()
        scores = (1 + unit_vectors @ unit_vectors[query_idx]) / 2
        assert rows.place.tolist() == list(range(1, len(rows) + 1))
        assert len(set(neighbours) - {query_idx, -1}) == len(neighbours)
        assert np.abs(rows.score.to_numpy() - scores[neighbours]).max() < 1e-12
        assert rows.score.is_monotonic_decreasing
        scores[query_idx] = -1
        hits += (
            scores[neighbours] >= np.partition(scores, -len(rows))[-len(rows)] - 1e-9
        ).sum()
    return hits / len(results)


def load_requests(data_dir: str, nodes: pd.DataFrame) -> dict:
    sql = "SELECT request_id, transaction_id, coalesce(k, 10) AS k FROM similarity_requests"
    rows = run_duckdb_query(data_dir, sql).to_pandas().itertuples(index=False)
    return {
        request_id: (tx_id, k) for request_id, tx_id, k in rows if tx_id in nodes.index
    }


def make_entries_df(spark, vectors):
    rows = [(f"p{n:05d}", v.tolist(), 1.0, 0.5, 1) for n, v in enumerate(unit(vectors))]
    schema = """neighbour_id string, unit array<double>, transaction_amount double,
                risk_score double, fraud_label int"""
    return create_local_df(spark, rows, schema)


def test_standardize_uses_population_stddev_and_zeroes_constant_features(spark):
    rows = [{"transaction_amount": value, "card_age": 0.1} for value in (1.0, 2.0, 3.0)]
    scaled_df = standardize(
        make_clean_df(spark, *rows, {"transaction_amount": None, "card_age": 0.1})
    )
    amounts, ages = zip(
        *scaled_df.orderBy("row_seq").select("emb_0", "emb_5").collect(), strict=True
    )
    assert amounts[:3] == pytest.approx([-1.224745, 0, 1.224745])
    assert amounts[3] is None
    assert ages == (0, 0, 0, 0)


def test_query_transaction_counts_towards_k(spark):
    points = [(1, 0), (1, 1), (0, 1), (-1, 0)]
    entries_df = make_entries_df(
        spark, [np.array([*point, 0, 0, 0, 0, 0, 0.0]) for point in points]
    )
    neighbours = collect_sorted(
        similarity.find_similar_transactions(entries_df, "p00000", k=3),
        "neighbour_id",
        "score",
    )
    assert neighbours == [
        ("p00001", pytest.approx(0.853553)),
        ("p00002", pytest.approx(0.5)),
    ]
    assert similarity.find_similar_transactions(entries_df, "unknown").isEmpty()


def test_index_ignores_duplicate_and_stale_updates(spark, tmp_path):
    def make_payment(tx_id, amount, **overrides):
        return {"transaction_id": tx_id, "transaction_amount": amount, **overrides}

    history_df = make_clean_df(
        spark, make_payment("a", 1.0), make_payment("b", 2.0), make_payment("c", 9.0)
    )
    scaler = FeatureScaler.fit(history_df)
    index = similarity.StoredIndex(spark, str(tmp_path))
    assert index.ensure(transaction_nodes(scaler.standardize(history_df)), scaler)
    updates_df = make_clean_df(
        spark,
        make_payment("a", 1.0, card_age=None),
        make_payment("d", 7.0),
        first_seq=5,
    )
    assert index.refresh("first", updates_df)

    index = similarity.StoredIndex(spark, str(tmp_path))
    assert not index.ensure(transaction_nodes(scaler.standardize(history_df)), scaler)
    assert not index.refresh("first", updates_df)
    assert index.refresh(
        "again", updates_df.union(make_clean_df(spark, make_payment("c", 0.5)))
    )
    assert index.refresh(
        "stale", make_clean_df(spark, make_payment("a", 3.0), first_seq=4)
    )
    directions_df = index.open().entries.select(
        "neighbour_id", col("unit")[0].alias("sign")
    )
    assert collect_sorted(directions_df) == [("b", -1), ("c", -1), ("d", 1)]


def brute_force_clusters(unit_vectors: np.ndarray, ids) -> set[frozenset]:
    pairs = np.argwhere(
        np.triu((1 + unit_vectors @ unit_vectors.T) / 2 >= 0.9999, 1)
    ).tolist()
    return {
        frozenset(ids[member] for member in component)
        for component in find_components(pairs)
    }


def test_similarity_clusters_are_transitive_and_separate_dense_blobs(spark):
    rng = np.random.default_rng(2)
    angles = np.delete(np.arange(0, 3, 0.019), 100)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (5, 1)])
    centre, offset_axis = np.eye(8)[0], np.eye(8)[1]
    blobs = [
        centre + offset * offset_axis + rng.normal(size=(size, 8)) * stddev
        for offset, size, stddev in [
            (0, 500, 1e-4),
            (0.019, 300, 0),
            (0.041, 300, 1e-5),
        ]
    ]
    noise = centre + 0.2 * offset_axis + rng.normal(size=(400, 8)) * 0.012
    vectors = np.vstack([chain, *blobs, noise])
    clusters_df = clusters.find_similarity_clusters(
        make_entries_df(spark, vectors), crowd=3, cell_rows=30
    )
    groups = clusters_df.toPandas().groupby("cluster_id").transaction_id.agg(frozenset)
    assert set(groups) == brute_force_clusters(
        unit(vectors), [f"p{n:05d}" for n in range(len(vectors))]
    )


def test_segment_count_is_capped_by_distinct_embeddings(spark):
    rows = [{"transaction_id": f"t{n}", "card_age": 0.1 * (n % 3)} for n in range(10)]
    segments_df = segments.cluster_embeddings(
        transaction_nodes(standardize(make_clean_df(spark, *rows)))
    )
    assert collect_sorted(segments_df, "transaction_id", "segment") == [
        (f"t{n}", n % 3 + 1) for n in range(10)
    ]


def test_kmeans_recovers_from_poor_initial_centroids(spark):
    rows = [
        {"transaction_id": f"t{age:02d}", "card_age": age}
        for age in (0, 1, 30, 31, 90, 91)
    ]
    poor_centroids = [[0.0] * 8, [99.0] * 8, [-99.0] * 8]
    segments_df = segments.refine_kmeans(
        standardize(make_clean_df(spark, *rows)), poor_centroids, segments=3
    )
    assert [
        row[1] for row in collect_sorted(segments_df, "transaction_id", "segment")
    ] == [1, 1, 2, 2, 3, 3]
