"""Jobs that load and query the payment graph."""

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillwatch.frames import union_all
from tillwatch.operators import clusters, graph_reports, proximity, reach
from tillwatch.operators.embeddings import FeatureScaler, unpack_embedding, standardize
from tillwatch.operators.graph import (
    PROPERTIES,
    TRANSACTION,
    USER,
    PaymentGraph,
    transaction_nodes,
)
from tillwatch.operators.graph_lookup import find_neighbours_with_shared_labels
from tillwatch.operators.graph_store import GraphStore, graph_input
from tillwatch.operators.neighbours import CellIndex
from tillwatch.operators.similarity import get_search_candidates
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_tables import write_csv
from tillwatch.sources.folders import new_scratch_path, repartition_for_parallelism
from tillwatch.sources.store import derive_load_name
from tillwatch.sources.tables import read_history, read_requests, read_updates

log = logging.getLogger(__name__)

# Directory for the CSV export written during an import, alongside the graph tables.
EXPORT_FOLDER = "transaction_vectors"


def export_vectors(
    payments: DataFrame,
    scaler: FeatureScaler,
    output_dir: str,
    codec: str | None = None,
) -> DataFrame:
    """Write payments and their z-scores to `output_dir` as CSV, then read the export back."""
    return write_csv(
        scaler.standardize(repartition_for_parallelism(payments)),
        output_dir,
        EXPORT_FOLDER,
        codec,
    )


def run_import(payments: DataFrame, store: GraphStore) -> bool:
    """Export standardized payments, load the graph from that export, and index its embeddings.

    The export is always written, but the load is skipped if the store already has transactions.
    Returns True if the graph was loaded. Rerunning completes an interrupted import.
    The export is gzipped because it would otherwise be larger than the entire graph.
    """
    spark = payments.sparkSession
    root = store.store.root
    scaler = FeatureScaler.fit(payments)
    exported = export_vectors(payments, scaler, root, "gzip")
    was_populated = store.has_transactions()
    loaded = not was_populated and _load_export(exported, scaler, store)
    graph = store.graph()
    if was_populated or store.has_transactions():
        tasks = [
            partial(
                store.index().ensure, graph.transactions, store.scaling(), ranged=loaded
            )
        ]
        run_concurrently(
            spark, [*tasks, partial(_log_examples, store)] if loaded else tasks
        )
    log.info("graph load into %s: %s", root, "done" if loaded else "skipped")
    return loaded


def open_index(store: GraphStore) -> CellIndex:
    """Open the cosine index built by `run_import`. An empty graph needs no persisted index."""
    index = store.index()
    log.info(
        "cosine index of %s: %s",
        store.store.root,
        "ready" if index.exists() else "absent",
    )
    if index.exists():
        return index.open()
    if store.has_transactions():
        raise LookupError(
            f"the graph in {store.store.root} has no index yet; run its import again"
        )
    return CellIndex.build(get_search_candidates(store.graph().transactions))


def _load_export(exported: DataFrame, scaler: FeatureScaler, store: GraphStore) -> bool:
    """Load the graph, counting payments in the same pass that parses the export."""
    observation = Observation()
    input_df = graph_input(
        exported.observe(observation, count("transaction_id").alias("size"))
    )
    return store.load_once(input_df, scaler, observation.get["size"])


def _log_examples(store: GraphStore, limit: int = 5) -> None:
    for row in graph_reports.example_payments(
        store.excerpt(USER, limit), limit
    ).collect():
        log.info("stored: %s", row)


def _build_history_graph(
    spark: SparkSession, data_dir: str, in_one_pass: bool = False
) -> PaymentGraph:
    return PaymentGraph.from_payments(read_history(spark, data_dir), in_one_pass)


def store_history_graph(
    spark: SparkSession, data_dir: str, store: GraphStore
) -> GraphStore:
    """Load the history graph if the store is empty, without exporting or indexing it."""
    if not store.has_transactions():
        history = read_history(spark, data_dir)
        scaler = FeatureScaler.fit(history)
        store.load_once(scaler.standardize(history), scaler)
    return store


def graph_import(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the history and count the stored vertices and edges by type."""
    store = GraphStore(spark, store_dir or new_scratch_path(spark, "graph"))
    run_import(read_history(spark, data_dir), store)
    return store.graph().census()


class _InterruptedStore(GraphStore):
    """A store that simulates a failure after staging transactions but before writing edges."""

    def _commit(self, load_name, delta, ranged=(), **metadata) -> None:
        self.store.stage({"transactions": delta.changes()["transactions"]}, ranged)
        raise InterruptedError(f"{load_name} was stopped on purpose")


def graph_import_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Exercise failure recovery: interrupt an import, retry it, then try to import the updates.

    Returns the outcome of the second and third runs, and the graph size after each.
    """
    root = store_dir or new_scratch_path(spark, "graph")
    history = read_history(spark, data_dir)
    with suppress(InterruptedError):
        run_import(history, _InterruptedStore(spark, root))

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")))

    run_summaries = []
    for run_no, payments in ((2, history), (3, read_updates(spark, data_dir))):
        store = GraphStore(spark, root)
        outcome = "loaded" if run_import(payments, store) else "skipped"
        counts = store.graph().census()
        run_summaries.append(
            counts.agg(
                lit(run_no).alias("run_no"),
                lit(outcome).alias("outcome"),
                sum_counts_where(col("name") == TRANSACTION).alias("transactions"),
                sum_counts_where(col("kind") == "vertex").alias("vertices"),
                sum_counts_where(col("kind") == "edge").alias("edges"),
            )
        )
    return union_all(run_summaries)


def graph_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize the stored graph: sample neighbours, vertex counts and three fraud rankings."""
    store = GraphStore(spark, store_dir or new_scratch_path(spark, "graph"))
    graph = store_history_graph(spark, data_dir, store).graph()
    index = store.index()
    return graph_reports.graph_report(graph, index.open() if index.exists() else None)


def graph_index_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import and index the history, then find each request's neighbours and shared labels."""
    store = GraphStore(spark, store_dir or new_scratch_path(spark, "graph"))
    run_import(read_history(spark, data_dir), store)
    return find_neighbours_with_shared_labels(
        store, open_index(store), read_requests(spark, data_dir)
    )


def graph_merge_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into the stored history graph and return each transaction's status."""
    store = GraphStore(spark, store_dir or new_scratch_path(spark, "graph"))
    updates = read_updates(spark, data_dir)
    store_history_graph(spark, data_dir, store).merge(
        derive_load_name("updates", updates), updates
    )
    return store.transaction_status().select(
        "transaction_id",
        "status",
        "transaction_amount",
        "risk_score",
        "fraud_label",
        unpack_embedding()[0],
        "degree",
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices in the history graph with their degrees."""
    return _build_history_graph(spark, data_dir, in_one_pass=True).degrees()


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges in the history graph."""
    return _build_history_graph(spark, data_dir, in_one_pass=True).edges()


def graph_transaction_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction vertices with their properties and embeddings."""
    nodes = transaction_nodes(standardize(read_history(spark, data_dir)))
    return nodes.select("transaction_id", *PROPERTIES, *unpack_embedding()).withColumn(
        "fraud_label", col("fraud_label").cast("bigint")
    )


def vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices per label, in descending order of count."""
    return graph_reports.vertex_counts(_build_history_graph(spark, data_dir))


def pick_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample transaction ID for a similarity search."""
    return graph_reports.pick_transaction(read_history(spark, data_dir))


def user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's payments with amount, risk score and fraud label."""
    return graph_reports.user_transactions(_build_history_graph(spark, data_dir))


def top_failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 payments by failed attempts in the preceding seven days."""
    return graph_reports.top_failed_transactions(_build_history_graph(spark, data_dir))


def top_fraud_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by fraud count."""
    return graph_reports.top_fraud_users(_build_history_graph(spark, data_dir))


def fraud_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device types by fraud rate."""
    return graph_reports.fraud_rate_by_device(_build_history_graph(spark, data_dir))


def attribute_fraud_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud and affected users per location, device, category, card type and auth method."""
    return reach.compute_attribute_fraud_reach(_build_history_graph(spark, data_dir))


def user_location_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of other users' payments at the locations where each user pays."""
    return reach.compute_user_location_exposure(_build_history_graph(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by fraudulent payments that share all five attributes."""
    return clusters.find_fraud_rings(read_history(spark, data_dir))


def fraud_proximity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vertex by its proximity to known fraudulent transactions."""
    return proximity.fraud_proximity(
        _build_history_graph(spark, data_dir, in_one_pass=True)
    )
