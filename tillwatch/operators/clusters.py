"""Fraud clustering: rings of linked accounts and clusters of near-identical fraudulent payments."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    monotonically_increasing_id,
)

from tillwatch.functions.labels import is_fraud
from tillwatch.functions.vectors import AXES
from tillwatch.operators.cells import CellTree
from tillwatch.operators.components import connected_components
from tillwatch.operators.graph import RELATIONS, USER
from tillwatch.operators.neighbours import CellIndex
from tillwatch.operators.skew import lookup_join, with_group_aggregates
from tillwatch.sources.folders import checkpoint, materialize

PATTERN_COLUMNS = [relation.column for relation in RELATIONS if relation.label != USER]

_NO_CORE = -1


def find_fraud_rings(
    payments: DataFrame, pattern: Sequence[str] = PATTERN_COLUMNS
) -> DataFrame:
    """Group users transitively connected by fraudulent payments matching on all `pattern` columns.

    Users that share a pattern are linked to its minimum `user_id` rather than pairwise.
    """
    frauds = payments.filter(is_fraud()).select("user_id", *pattern).dropna()
    user_patterns = checkpoint(frauds.distinct())
    edges = with_group_aggregates(
        user_patterns, pattern, {"b": F.min("user_id")}
    ).select(col("user_id").alias("a"), "b")
    components = connected_components(edges.filter(col("a") != col("b")))
    members = components.withColumnRenamed("node", "user_id")
    pattern_counts = (
        lookup_join(user_patterns, members, ["user_id"])
        .groupBy("component")
        .agg(count_distinct(*pattern).alias("ring_patterns"))
    )
    rings = (
        members.groupBy("component")
        .agg(F.min("user_id").alias("ring_id"), count("*").alias("ring_users"))
        .join(pattern_counts, "component")
    )
    return lookup_join(members, materialize(rings), ["component"]).drop("component")


def _with_dense_cores(
    points: DataFrame, max_sq_distance: float, crowd: int, tree_options: dict
) -> DataFrame:
    """Add a `core` id for dense regions and a `stands_in` flag for points used to fit the tree.

    Points are bucketed into cubes whose diagonal is below the link distance, so all points in a
    cube are linked. Dense cubes (at least `crowd` points) whose leaders are linked form one core,
    which is known to be connected without pairwise comparisons. Other points get `_NO_CORE`.
    """
    side_length = math.sqrt(max_sq_distance / len(AXES)) * 0.999
    cube = array(*(floor(col("unit")[axis] / side_length) for axis in AXES))
    bucketed = points.withColumn("cube", cube)
    dense_cubes = materialize(
        bucketed.groupBy("cube")
        .agg(count("*").alias("size"), F.min("node").alias("leader"))
        .filter(col("size") >= crowd)
        .drop("size")
    )
    if dense_cubes.isEmpty():
        return points.withColumns({"core": lit(_NO_CORE), "stands_in": lit(True)})
    leaders = points.join(dense_cubes.select(col("leader").alias("node")), "node")
    components = connected_components(
        CellIndex.build(leaders, **tree_options).links_within(max_sq_distance)
    )
    cores = dense_cubes.join(
        components.withColumnRenamed("node", "leader"), "leader", "left"
    )
    return checkpoint(
        lookup_join(bucketed, cores, ["cube"], "left").select(
            *points.columns,
            coalesce("component", "leader", lit(_NO_CORE)).alias("core"),
            (coalesce("leader", "node") == col("node")).alias("stands_in"),
        )
    )


def find_similarity_clusters(
    candidates: DataFrame, min_score: float = 0.9999, crowd: int = 16, **tree_options
) -> DataFrame:
    """Compute exact single-linkage clusters of search candidates, linking scores >= `min_score`."""
    max_sq_distance = 4 * (1 - min_score)
    payments = checkpoint(candidates.withColumn("node", monotonically_increasing_id()))
    points = _with_dense_cores(
        payments.select("node", "unit"), max_sq_distance, crowd, tree_options
    )
    tree = CellTree.fit(points.filter("stands_in"), **tree_options)
    index = CellIndex(tree, checkpoint(tree.with_home_cell(points)), group="core")
    core_edges = points.filter(col("core") != _NO_CORE).selectExpr(
        "node AS a", "bigint(core) AS b"
    )
    members = connected_components(
        index.links_within(max_sq_distance).union(core_edges).distinct()
    )
    clustered = checkpoint(payments.drop("unit").join(members, "node"))
    aggregates = {
        "cluster_id": F.min("neighbour_id"),
        "cluster_size": count("*"),
        "cluster_amount": F.sum("transaction_amount"),
    }
    return with_group_aggregates(clustered, ["component"], aggregates).select(
        col("neighbour_id").alias("transaction_id"), *aggregates
    )
