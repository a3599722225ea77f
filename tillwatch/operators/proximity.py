"""Proximity to known fraud, using personalised PageRank on the undirected payment graph.

The iteration works on degree-normalised scores, called *levels*. A vertex's level is its restart
term plus `damping` times the mean level of its neighbours. The graph is bipartite, so transactions
can be eliminated, leaving one level per entity (user or attribute) to carry between iterations.
Chebyshev acceleration needs about a third as many iterations as plain power iteration.

The highest-degree entities are *hubs*, whose levels are sent to every task as literals. A payment
usually has only one non-hub entity, its user, and is partitioned by that entity, so iterations
do not shuffle these payments.
"""

from collections.abc import Iterator
from itertools import cycle
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from tillwatch.frames import union_all
from tillwatch.functions.labels import is_fraud
from tillwatch.operators.graph import TRANSACTION, VERTEX_COLUMNS, PaymentGraph
from tillwatch.operators.ranking import top
from tillwatch.operators.skew import find_hot_keys, is_hot_key, lookup_join
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import checkpoint, pack, new_scratch_path

_EDGES_PER_TASK = 5_000_000
MAX_HUBS = 2_000
_PAYMENT_COLUMNS = ["payment", "is_source"]


def _repartition_and_cache(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition, sort and cache `df` so joins and aggregations on `key` do not shuffle it."""
    return df.repartition(num_partitions, key).sortWithinPartitions(key).persist()


class _Diffusion:
    """Graph edges with numeric vertex IDs, partitioned and cached for PageRank iterations.

    IDs below `MAX_HUBS` are reserved for hubs.
    """

    def __init__(self, graph: PaymentGraph, damping: float):
        self._damping = damping
        spark = graph.links.sparkSession
        join_keys = ["transaction_id"]
        row_id = monotonically_increasing_id()
        degree = col("degree")
        hub_id = col("hub")
        payments = graph.transactions.select(
            *join_keys, is_fraud().alias("is_source"), row_id.alias("payment")
        )
        degrees = graph.links.groupBy(VERTEX_COLUMNS).agg(count("*").alias("degree"))
        pack_jobs = [partial(pack, degrees), partial(pack, payments)]
        degrees, self.payments, hot_ids = run_concurrently(
            spark, [*pack_jobs, lambda: graph.busy_ids]
        )
        top_entities = top(degrees, [degree.desc(), *VERTEX_COLUMNS], MAX_HUBS)
        hubs = broadcast(
            checkpoint(top_entities.selectExpr(*VERTEX_COLUMNS, "place - 1L AS hub"))
        )
        entity_id = coalesce(hub_id, row_id + MAX_HUBS).alias("entity")
        self.entities = pack(
            degrees.join(hubs, VERTEX_COLUMNS, "left").select(
                *VERTEX_COLUMNS, degree, entity_id
            )
        )
        self._hot = find_hot_keys(self.entities, ["entity"], degree)

        is_hot = is_hot_key(join_keys, hot_ids)
        non_hub = when(hub_id.isNull(), struct(*VERTEX_COLUMNS))
        adjacency = pack(
            graph.links.filter(~is_hot)
            .join(hubs, VERTEX_COLUMNS, "left")
            .groupBy(join_keys)
            .agg(
                collect_list(hub_id).alias("hubs"),
                collect_list(non_hub).alias("others"),
            )
            .join(self.payments, join_keys)
            .drop(*join_keys)
        )
        edge_count, self._sources = adjacency.selectExpr(
            "coalesce(sum(size(hubs) + size(others)), 0)", "count_if(is_source)"
        ).first()
        num_partitions = max(
            spark.sparkContext.defaultParallelism, edge_count // _EDGES_PER_TASK
        )
        self._homed = _repartition_and_cache(
            self._with_homes(adjacency), "entity", num_partitions
        )
        self._tangled = _repartition_and_cache(
            self._edges(adjacency.filter("size(others) > 1")), "payment", num_partitions
        )
        # To avoid skew, leave the edges of the few hot payments in place and broadcast their levels.
        self._busy = None
        if hot_ids:
            links = graph.links.filter(is_hot).join(
                broadcast(self.payments.filter(is_hot)), join_keys
            )
            self._busy = checkpoint(
                links.join(self.entities, VERTEX_COLUMNS).select(
                    *_PAYMENT_COLUMNS, "entity"
                )
            )
            self._sources += (
                self._busy.filter("is_source").select("payment").distinct().count()
            )

    def close(self) -> None:
        self._homed.unpersist()
        self._tangled.unpersist()

    def _per_other_entity(self, adjacency: DataFrame) -> DataFrame:
        exploded_df = adjacency.select(*_PAYMENT_COLUMNS, "hubs", inline("others"))
        return exploded_df.join(self.entities, VERTEX_COLUMNS).select(
            *_PAYMENT_COLUMNS, "hubs", "entity"
        )

    def _with_homes(self, adjacency: DataFrame) -> DataFrame:
        """Return payments with at most one non-hub `entity`, using a negative ID if there is none."""
        hub_only_df = adjacency.filter("size(others) = 0").selectExpr(
            *_PAYMENT_COLUMNS, "hubs", "-1 - payment"
        )
        return self._per_other_entity(adjacency.filter("size(others) = 1")).union(
            hub_only_df
        )

    def _edges(self, adjacency: DataFrame) -> DataFrame:
        hub_edges = adjacency.select(*_PAYMENT_COLUMNS, explode("hubs"))
        return self._per_other_entity(adjacency).drop("hubs").union(hub_edges)

    def _score(self, is_source: Column, neighbour_sum: Column) -> Column:
        restart_term = (
            is_source.cast("int") * (1 - self._damping) / max(self._sources, 1)
        )
        return restart_term + self._damping * neighbour_sum

    def _homed_scores(self, levels: DataFrame) -> DataFrame:
        """Return the `score` and neighbours (`around`) of each `payment` partitioned by entity."""
        hub_rows = sorted(
            levels.filter(f"entity < {MAX_HUBS}").select("entity", "level").collect()
        )
        hub_levels = expr(
            f"array({', '.join(f'{level!r}D' for _, level in hub_rows) or '0D'})"
        )
        entity_level = coalesce("level", lit(0.0))
        neighbour_sum = aggregate(
            "hubs", entity_level, lambda acc, hub: acc + hub_levels[hub.cast("int")]
        )
        return self._homed.join(
            levels.select("entity", "level"), "entity", "left"
        ).select(
            "payment",
            self._score(col("is_source"), neighbour_sum).alias("score"),
            expr("if(entity < 0, hubs, array_append(hubs, entity)) AS around"),
        )

    def _payment_levels(self, edges: DataFrame, levels: DataFrame) -> DataFrame:
        score = self._score(F.max("is_source"), F.sum("level"))
        return (
            lookup_join(
                edges, levels.select("entity", "level"), ["entity"], hot=self._hot
            )
            .groupBy("payment")
            .agg(score.alias("score"), (score / count("*")).alias("level"))
        )

    def payment_scores(self, levels: DataFrame) -> DataFrame:
        """Compute the `score` of each `payment` that has edges, given the entity levels."""
        edge_dfs = [edges for edges in (self._tangled, self._busy) if edges is not None]
        score_dfs = [
            self._homed_scores(levels),
            *(self._payment_levels(e, levels) for e in edge_dfs),
        ]
        return union_all(df.select("payment", "score") for df in score_dfs)

    def step(self, levels: DataFrame) -> DataFrame:
        """Add `residual`, the change in each level from propagating to payments and back."""
        colocated_levels = self._homed_scores(levels).selectExpr(
            "around", "score / size(around) AS level"
        )
        messages = [
            colocated_levels.selectExpr("explode(around) AS entity", "level"),
            self._tangled.join(self._payment_levels(self._tangled, levels), "payment"),
        ]
        if self._busy is not None:
            hot_levels = broadcast(self._payment_levels(self._busy, levels))
            messages.append(self._busy.join(hot_levels, "payment"))
        damped_mean = (self._damping * avg("level")).alias("returned")
        propagated_levels = union_all(messages).groupBy("entity").agg(damped_mean)
        return levels.join(propagated_levels, "entity").select(
            "entity",
            "level",
            "move",
            (col("returned") - col("level")).alias("residual"),
        )


def _chebyshev_weights(contraction: float) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous update (momentum) and the residual for each iteration.

    They are optimal for a linear map whose eigenvalues lie between 0 and `contraction`.
    """
    radius = contraction / 2
    centre = 1 - radius
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield prev_ratio * ratio, 2 * ratio / radius


def _iterate_until_converged(
    diffusion: _Diffusion, contraction: float, tolerance: float
) -> DataFrame:
    """Iterate until the relative error of every entity's level is within `tolerance`.

    The relative error is the relative residual scaled by the mean length of the walks that reach
    a vertex, so the stopping criterion tightens with the iterations needed to reach the farthest one.
    """
    level = col("level")
    residual = col("residual")
    levels = diffusion.entities.select(
        "entity", *(lit(0.0).alias(n) for n in ("level", "move"))
    )
    spark, depth = levels.sparkSession, 0
    # Each iteration reads only the previous one's output, so alternate between two paths.
    scratch_paths = cycle([new_scratch_path(spark, "levels") for _ in range(2)])
    for (momentum, step_size), path in zip(
        _chebyshev_weights(contraction), scratch_paths, strict=False
    ):
        step_df = diffusion.step(levels)
        step_df.write.mode("overwrite").parquet(path)
        state = spark.read.schema(step_df.schema).parquet(path)
        newly_reached, max_rel_residual = state.agg(
            count_if((level == 0) & (residual != 0)),
            F.max(F.abs(try_divide(residual, level))),
        ).first()
        depth += bool(newly_reached)
        if not newly_reached and (max_rel_residual or 0) * depth <= tolerance * (
            1 - contraction
        ):
            return state.withColumn("level", level + residual)
        update = momentum * col("move") + step_size * residual
        levels = state.select(
            "entity", (level + update).alias("level"), update.alias("move")
        )


def fraud_proximity(
    graph: PaymentGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each vertex's personalised PageRank `score`, restarting at fraudulent transactions.

    Scores sum to 1. Vertices unreachable from any fraudulent transaction score exactly 0.
    """
    diffusion = _Diffusion(graph, damping)
    try:
        levels = _iterate_until_converged(diffusion, damping**2, tolerance)
        payment_scores = checkpoint(diffusion.payment_scores(levels))
    finally:
        diffusion.close()
    payments = diffusion.payments.join(payment_scores, "payment", "left").select(
        lit(TRANSACTION).alias("vertex_label"),
        col("transaction_id").alias("vertex_key"),
        "score",
    )
    entity_scores = diffusion.entities.join(levels, "entity").select(
        *VERTEX_COLUMNS, (col("level") * col("degree")).alias("score")
    )
    entities = graph.entities.join(entity_scores, VERTEX_COLUMNS, "left")
    return payments.unionByName(entities).fillna({"score": 0.0})
