"""Behavioural segmentation of payments using k-means clustering on their embeddings."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    expr,
    lit,
)

from tillwatch.functions.vectors import AXES
from tillwatch.operators.embeddings import unpack_embedding
from tillwatch.schema import EMBEDDING_COLUMNS
from tillwatch.sources.folders import checkpoint

# Clustering has converged when at most this fraction of payments would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def _with_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    """Add squared centroid distances as `gaps` and the nearest 1-based index as `output_col`."""
    distance_exprs = [
        " + ".join(f"pow(emb_{axis} - {float(centroid[axis])!r}D, 2)" for axis in AXES)
        for centroid in centroids
    ]
    with_distances = points.withColumn(
        "gaps", expr(f"array({', '.join(distance_exprs)})")
    )
    return with_distances.withColumn(
        output_col, expr("int(array_position(gaps, array_min(gaps)))")
    )


def _collect_cluster_means(assignments: DataFrame) -> list[Row]:
    """Collect the mean of each non-empty cluster, ordered by minimum transaction id."""
    clusters = assignments.groupBy("centre").agg(
        F.min("transaction_id").alias("first_id"),
        array(*map(avg, EMBEDDING_COLUMNS)).alias("mean"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_id)


def refine_kmeans(
    points: DataFrame, centroids: Sequence[Sequence[float]], segments: int
) -> DataFrame:
    """Run k-means from `centroids` until convergence, reinitializing empty clusters.

    An empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    while True:
        assignments = _with_nearest_centroid(points, centroids, "centre")
        assignments = checkpoint(
            assignments.withColumn("gap", array_min("gaps")).drop("gaps")
        )
        clusters = _collect_cluster_means(assignments)
        if len(clusters) < segments:
            candidates = assignments.filter("gap > 0").orderBy(desc("gap"))
            if farthest := candidates.select(EMBEDDING_COLUMNS).first():
                centroids = [
                    *(centroids[cluster.centre - 1] for cluster in clusters),
                    farthest,
                ]
                continue
        centroids = [cluster.mean for cluster in clusters]
        segment_id = array_position(
            lit([cluster.centre for cluster in clusters]), col("centre")
        )
        segmented = _with_nearest_centroid(
            assignments.withColumn("segment", segment_id.cast("int")), centroids, "best"
        )
        if (
            segmented.selectExpr("avg(int(best != segment))").first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return segmented.withColumn("distance", expr("sqrt(gaps[segment - 1])"))


def cluster_embeddings(
    nodes: DataFrame, segments: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster transactions that have an embedding into segments, without using their labels.

    Segments are numbered from 1 in order of minimum transaction id, and `distance` is measured
    to the recomputed segment mean. MLlib may stop early or leave a cluster empty, so its
    centroids are refined afterwards.
    """
    passthrough_cols = ["transaction_id", "fraud_label"]
    embedded = nodes.filter(col("embedding").isNotNull()).select(
        *passthrough_cols, *unpack_embedding()
    )
    # No component is null, but fillna marks the columns non-nullable so Spark skips null checks.
    points = checkpoint(embedded.fillna(0.0, EMBEDDING_COLUMNS))
    if points.isEmpty():
        return points.selectExpr(*passthrough_cols, "0 AS segment", "0D AS distance")
    vectors = VectorAssembler(
        inputCols=EMBEDDING_COLUMNS, outputCol="features"
    ).transform(points)
    centroids = (
        KMeans(k=segments, seed=seed, maxIter=60, tol=0.01)
        .fit(vectors)
        .clusterCenters()
    )
    return refine_kmeans(points, centroids, segments).select(
        *passthrough_cols, "segment", "distance"
    )
