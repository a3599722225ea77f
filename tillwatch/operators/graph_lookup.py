"""Find a payment's nearest neighbours in the graph's index and the labels of shared vertices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
)

from tillwatch.operators.graph import VERTEX_COLUMNS
from tillwatch.operators.graph_store import GraphStore
from tillwatch.operators.neighbours import CellIndex
from tillwatch.operators.similarity import (
    RESULT_PROPERTIES,
    search_requested_neighbours,
)
from tillwatch.operators.skew import estimate_hot_keys, lookup_join
from tillwatch.sources.folders import pack

_PAIR_COLUMNS = ["transaction_id", "neighbour_id"]


def shared_labels(pairs: DataFrame, store: GraphStore) -> DataFrame:
    """Return the sorted labels of shared vertices for each payment pair that has any.

    Each pair is traversed from its lower-degree endpoint, which avoids a join fan-out when a
    placeholder id has many users.
    """
    endpoint_ids = pairs.select(explode(array(*_PAIR_COLUMNS)).alias("transaction_id"))
    links = pack(
        store.store.read("links", matching=endpoint_ids).select(
            "transaction_id", *VERTEX_COLUMNS
        )
    )
    degrees = links.groupBy("transaction_id").count()
    endpoints = [
        struct(col(f"{id_col}_degree").alias("n"), col(id_col).alias("id"))
        for id_col in _PAIR_COLUMNS
    ]
    by_degree = sort_array(array(*endpoints))
    for id_col in _PAIR_COLUMNS:
        pairs = pairs.join(degrees.toDF(id_col, f"{id_col}_degree"), id_col)
    return (
        pairs.select(
            *_PAIR_COLUMNS,
            by_degree[0]["id"].alias("start"),
            by_degree[1]["id"].alias("goal"),
        )
        .join(links.toDF("start", *VERTEX_COLUMNS), "start")
        .join(
            links.toDF("goal", *VERTEX_COLUMNS), ["goal", *VERTEX_COLUMNS], "left_semi"
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(
            array_join(sort_array(collect_set("vertex_label")), ",").alias(
                "shared_labels"
            )
        )
    )


def find_neighbours_with_shared_labels(
    store: GraphStore, index: CellIndex, requests: DataFrame
) -> DataFrame:
    """Return the neighbours for each similarity request, with each pair's `shared_labels`.

    The index only finds and scores the neighbours. Their properties are read from the graph.
    """
    neighbours = search_requested_neighbours(index, requests)
    request_keys = requests.select("request_id", "transaction_id")
    pairs = pack(neighbours.drop(*RESULT_PROPERTIES).join(request_keys, "request_id"))
    labels = pack(shared_labels(pairs.select(_PAIR_COLUMNS).distinct(), store))
    neighbour_ids = pairs.selectExpr("neighbour_id AS transaction_id")
    properties = store.store.read("transactions", matching=neighbour_ids).select(
        col("transaction_id").alias("neighbour_id"), *RESULT_PROPERTIES
    )
    labelled = lookup_join(pairs, labels, _PAIR_COLUMNS, "left").fillna(
        {"shared_labels": ""}
    )
    hot_keys = estimate_hot_keys(pairs, ["neighbour_id"])
    enriched = lookup_join(labelled, properties, ["neighbour_id"], hot=hot_keys)
    return enriched.select(*neighbours.columns, "shared_labels")
