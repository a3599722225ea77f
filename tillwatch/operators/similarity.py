"""Nearest-neighbour search over payment embeddings using cosine similarity."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillwatch.frames import create_local_df, union_all
from tillwatch.functions.labels import is_fraud
from tillwatch.functions.vectors import (
    AXES,
    gap,
    distance_to_similarity,
    with_unit_vector,
)
from tillwatch.operators.cells import CellTree
from tillwatch.operators.embeddings import FeatureScaler, build_embedding
from tillwatch.operators.graph import transaction_nodes
from tillwatch.operators.key_filter import possible_matches
from tillwatch.operators.neighbours import CellIndex
from tillwatch.operators.ranking import MAX_PUSHDOWN_LIMIT, top
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.folders import checkpoint, materialize
from tillwatch.sources.store import Store, Table

RESULT_PROPERTIES = ["transaction_amount", "risk_score", "fraud_label"]

# k includes the query payment itself, so a search returns k - 1 neighbours.
DEFAULT_K = 10
EXACT_EFFORT = 1.0
APPROXIMATE_EFFORT = 0.5


def _to_index_entries(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    return with_unit_vector(nodes).select(
        col("transaction_id").alias("neighbour_id"),
        "unit",
        *RESULT_PROPERTIES,
        *extra_cols
    )


def get_search_candidates(nodes: DataFrame) -> DataFrame:
    """Return index entries for the transaction vertices that have a non-zero embedding."""
    return _to_index_entries(nodes).filter(col("unit").isNotNull())


def find_similar_transactions(
    candidates: DataFrame, transaction_id: str | None, k: int = DEFAULT_K
) -> DataFrame:
    """Find a payment's nearest neighbours with a full scan. An unknown id returns no rows."""
    is_probe = col("neighbour_id") == lit(transaction_id)
    probe = candidates.filter(is_probe).select("unit").first()
    others = candidates.filter(~is_probe if probe else lit(False))
    scored = others.withColumn(
        "gap", gap(col("unit"), probe.unit if probe else list(AXES))
    )
    return top(scored.drop("unit"), ["gap", "neighbour_id"], max(k - 1, 0)).select(
        "place",
        "neighbour_id",
        *RESULT_PROPERTIES,
        distance_to_similarity(col("gap")).alias("score")
    )


def _get_indexed_vectors(index: CellIndex) -> DataFrame:
    return index.entries.select(col("neighbour_id").alias("transaction_id"), "unit")


def _entries_to_probes(index: CellIndex, k: int) -> DataFrame:
    return _get_indexed_vectors(index).withColumns(
        {"probe_id": col("transaction_id"), "k": lit(k)}
    )


def search_requested_neighbours(
    index: CellIndex, requests: DataFrame, effort: float = EXACT_EFFORT
) -> DataFrame:
    """Return neighbours ranked by similarity for each request (`request_id`, `transaction_id`, `k`).

    Requests with a very large `k` get full results but run separately to avoid slowing the rest.
    """
    k = col("k")
    valid_requests = requests.select(
        col("request_id").alias("probe_id"),
        "transaction_id",
        coalesce(k, lit(DEFAULT_K)).alias("k"),
    ).filter(k > 1)
    vectors = possible_matches(
        _get_indexed_vectors(index), valid_requests, ["transaction_id"]
    )
    probes = checkpoint(
        lookup_join(valid_requests, vectors, ["transaction_id"]).distinct()
    )
    is_large_k = k > MAX_PUSHDOWN_LIMIT
    max_small_k, max_large_k = valid_requests.agg(
        F.max(when(~is_large_k, k)), F.max(when(is_large_k, k))
    ).first()
    neighbours = union_all(
        index.nearest(probes.filter(condition), max_k, effort, own_id="transaction_id")
        for condition, max_k in (
            (~is_large_k, max_small_k or DEFAULT_K),
            (is_large_k, max_large_k),
        )
        if max_k
    )
    return neighbours.select(
        col("probe_id").alias("request_id"),
        "place",
        "neighbour_id",
        *RESULT_PROPERTIES,
        "score"
    )


def look_up_neighbours(
    index: CellIndex, transaction_id: str | None, k: int = DEFAULT_K
) -> DataFrame:
    """Return the same result as `find_similar_transactions`, searching only nearby index cells."""
    schema = "request_id bigint, transaction_id string, k int"
    request = create_local_df(
        index.entries.sparkSession, [(0, transaction_id, k)], schema
    )
    return search_requested_neighbours(index, request).drop("request_id")


def summarize_request_outcomes(
    requests: DataFrame, neighbours: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return each request's status and a summary of its `search_requested_neighbours` results."""
    status = (
        when(isnull("searchable"), "unknown")
        .when(~col("searchable"), "no_embedding")
        .when(col("k") < 1, "bad_k")
        .otherwise("ok")
    )
    summaries = neighbours.groupBy("request_id").agg(
        count("*").cast("int").alias("neighbours"),
        count_if(is_fraud()).cast("int").alias("fraud_neighbours"),
        min_by("neighbour_id", "place").alias("nearest_id"),
        F.max("score").alias("nearest_score"),
    )
    known_ids = possible_matches(known_ids, requests, ["transaction_id"])
    return (
        lookup_join(requests, known_ids, ["transaction_id"], "left")
        .select("request_id", status.alias("status"))
        .join(summaries, "request_id", "left")
        .fillna({"neighbours": 0, "fraud_neighbours": 0})
    )


def build_knn_graph(
    index: CellIndex, k: int = DEFAULT_K, effort: float = APPROXIMATE_EFFORT
) -> DataFrame:
    """Build edges from every entry to its `k - 1` nearest neighbours."""
    vector_index = CellIndex(index.tree, index.entries.drop(*RESULT_PROPERTIES))
    matches = vector_index.nearest(
        _entries_to_probes(index, k), k, effort, own_id="transaction_id"
    )
    return matches.select("transaction_id", "place", "neighbour_id", "score")


def compute_fraud_votes(
    index: CellIndex, standardized: DataFrame, num_neighbours: int = 10
) -> DataFrame:
    """Compute the fraud count and mean similarity over each new payment's nearest neighbours.

    Any earlier version of the payment itself is excluded.
    """
    probes = with_unit_vector(
        standardized.withColumn("embedding", build_embedding())
    ).select(
        col("row_seq").alias("probe_id"),
        "transaction_id",
        "unit",
        lit(num_neighbours + 1).alias("k"),
    )
    searchable = checkpoint(probes.distinct()).filter(col("unit").isNotNull())
    return (
        index.nearest(searchable, num_neighbours + 1, own_id="transaction_id")
        .groupBy(col("probe_id").alias("row_seq"), "transaction_id")
        .agg(
            count_if(is_fraud()).cast("int").alias("fraud_neighbours"),
            avg("score").alias("mean_score"),
        )
    )


def find_knn_outliers(
    index: CellIndex, limit: int = 100, k: int = DEFAULT_K
) -> DataFrame:
    """Return the entries least similar to their k-th nearest neighbour (counting themselves).

    The result is exact. A cheap first pass computes an upper bound on each entry's k-th neighbour
    distance. An exact search of the entries with the largest bounds gives a lower bound on the
    outlier distances. Only entries whose upper bound meets that threshold need an exact search.
    """
    pruned_index = index.without_surplus_copies(k)
    bounded_probes = pruned_index.with_reach(_entries_to_probes(index, k))

    def find_top_outliers(probes: DataFrame) -> DataFrame:
        kth_neighbours = pruned_index.nearest_within_reach(probes, k).filter(
            col("place") == k
        )
        sort_cols = ["score", "transaction_id"]
        return top(
            kth_neighbours.select("transaction_id", "gap", "score"), sort_cols, limit
        )

    candidates = materialize(bounded_probes.orderBy(desc("reach")).limit(20 * limit))
    threshold = find_top_outliers(candidates).agg(F.min("gap")).first()[0] or 0.0
    outliers = find_top_outliers(bounded_probes.filter(col("reach") >= threshold))
    properties = index.entries.withColumnRenamed("neighbour_id", "transaction_id")
    return properties.join(broadcast(outliers), "transaction_id").select(
        "place", "transaction_id", "score", *RESULT_PROPERTIES
    )


def _build_entry_tables(entries: DataFrame, tree: CellTree) -> dict[str, DataFrame]:
    """Build the index tables, clustering entries by cell so small searches read few row groups."""
    version_cols = ["generation", "row_seq"]
    assigned_entries = tree.with_home_cell(entries.drop(*version_cols))
    return {
        "entries": assigned_entries.hint("rebalance", "cell").sortWithinPartitions(
            "cell"
        ),
        "versions": entries.select("neighbour_id", *version_cols),
    }


class StoredIndex:
    """A persisted, incrementally updated cosine similarity index and its feature scaler.

    Cells are fitted once. New entries are assigned to existing cells, so a refresh writes only
    changed rows. Rebuild the index once the table has grown severalfold.
    """

    # Entries are clustered by cell for searches; versions are clustered by id for refreshes.
    _TABLES = {
        "entries": Table(keys=["neighbour_id"], codec="zstd"),
        "versions": Table(keys=["neighbour_id"], lookup=["neighbour_id"], codec="zstd"),
        "pages": Table(),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, self._TABLES)

    def exists(self) -> bool:
        """Return whether the initial index build has been committed."""
        return bool(self.store.loads)

    def ensure(
        self,
        nodes: DataFrame,
        scaler: FeatureScaler,
        ranged: bool = False,
        **tree_options
    ) -> bool:
        """Build the index from transaction vertices. Return False (no-op) if it already exists.

        Set `ranged` if the vertices are already range-partitioned by id hash, as in a stored
        graph, to avoid a shuffle when writing the versions table.
        """
        if self.exists():
            return False
        entries = checkpoint(
            _to_index_entries(nodes, "row_seq").withColumn("generation", lit(0))
        )
        tree = CellTree.fit(entries.filter(col("unit").isNotNull()), **tree_options)
        self.store.commit(
            "build",
            _build_entry_tables(entries, tree) | {"pages": tree.pages},
            ranged=["versions"] if ranged else [],
            scaling=asdict(scaler),
            layers=tree.layers,
            cell_rows=tree.cell_rows,
        )
        return True

    def refresh(self, load_id: str, payments: DataFrame, generation: int = 1) -> bool:
        """Upsert and delete entries. Return False (no-op) if this load is already committed.

        A payment whose latest version has no usable embedding is kept as a tombstone with a null
        vector, so that an older version cannot restore it.
        """
        if load_id in self.store.loads:
            return False
        nodes = transaction_nodes(
            FeatureScaler(**self.store.notes["scaling"]).standardize(payments)
        )
        entries = materialize(
            _to_index_entries(nodes, "row_seq").withColumn(
                "generation", lit(generation)
            )
        )
        version = struct("generation", "row_seq")
        stored = self.store.read("versions", matching=entries)
        stored_versions = stored.select("neighbour_id", version.alias("old"))
        upserts = checkpoint(
            entries.join(stored_versions, "neighbour_id", "left")
            .filter(isnull("old") | (version > col("old")))
            .drop("old")
        )
        tree = self._tree()
        self.store.commit(
            load_id, _build_entry_tables(upserts, tree) | {"pages": tree.pages.limit(0)}
        )
        return True

    def open(self) -> CellIndex:
        """Load the current entries as a searchable index."""
        entries = self.store.read("entries").filter(col("unit").isNotNull())
        return CellIndex(
            self._tree(), checkpoint(entries) if self.store.loads[1:] else entries
        )

    def known_ids(self) -> DataFrame:
        """Return every indexed `transaction_id` with a `searchable` flag."""
        return self.store.read("entries").selectExpr(
            "neighbour_id AS transaction_id", "unit IS NOT NULL AS searchable"
        )

    def _tree(self) -> CellTree:
        metadata = self.store.notes
        return CellTree(
            self.store.read("pages"), tuple(metadata["layers"]), metadata["cell_rows"]
        )
