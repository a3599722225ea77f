"""Connected components by iterative graph contraction."""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tillwatch.functions.kernels import local_roots
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.folders import checkpoint

EDGES_PER_TASK = 500_000


def _find_local_roots(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Return each node's local `root` for every block of edges it appears in.

    Nodes are ranked by a hash that is reseeded on each iteration, so a constant fraction of them
    is contracted regardless of their ids.
    """
    node_type = dict(edges.dtypes)["a"]
    edges = checkpoint(edges)
    ranked = edges.coalesce(math.ceil(edges.count() / edges_per_task) or 1).select(
        "a",
        "b",
        *(
            xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in ("a", "b")
        ),
    )
    find_roots = partial(local_roots, block_size=edges_per_task)
    return checkpoint(
        ranked.mapInArrow(find_roots, f"node {node_type}, root {node_type}")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its `component`, a member node's id.

    Each task first merges connected nodes within a block of its own edges, like a map-side
    combine. A node with several local roots links them, and those links form the next, smaller
    graph. The number of iterations is logarithmic in the graph's size, regardless of its diameter.
    """
    levels = []
    for seed in count():
        roots = _find_local_roots(edges, seed, edges_per_task)
        parents = checkpoint(
            roots.groupBy("node").agg(
                min_by("root", xxhash64(lit(seed), "root")).alias("parent"),
                (F.min("root") < F.max("root")).alias("is_bridge"),
            )
        )
        levels.append(parents.drop("is_bridge"))
        bridges = parents.filter("is_bridge")
        if bridges.isEmpty():
            break
        star_edges = lookup_join(roots, bridges, ["node"]).selectExpr(
            "root AS a", "parent AS b"
        )
        # Range partitioning co-locates each star's edges but splits stars too large for one task.
        edges = star_edges.filter("a != b").distinct().orderBy("b", "a")

    components = levels.pop().withColumnRenamed("parent", "component")
    for level in reversed(levels):
        parent_components = components.withColumnRenamed("node", "parent")
        components = checkpoint(
            lookup_join(level, parent_components, ["parent"], "left").select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return components
