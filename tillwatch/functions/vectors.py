"""Arithmetic on embeddings, written out per axis so that it stays in generated code.

Similarity is `(1 + cosine) / 2`. For unit vectors that equals `1 - gap / 4`, where the *gap* is
their squared Euclidean distance. Searches work with gaps, which are exactly 0 for equal vectors.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, sqrt

from tillwatch.schema import VECTOR_FEATURES

AXES = range(len(VECTOR_FEATURES))
BOX_COLUMNS = [f"{part}_{axis}" for part in ("middle", "radius") for axis in AXES]


def sum_of_squares(parts: Iterable[Column]) -> Column:
    """The squared length of a vector given by its parts."""
    return reduce(operator.add, (F.pow(part, 2) for part in parts))


def with_unit_vector(rows: DataFrame) -> DataFrame:
    """Add `unit`, the `embedding` scaled to length 1; null if that is null or has no direction."""
    length = sqrt(sum_of_squares(expr(f"embedding[{axis}]") for axis in AXES))
    parts = ", ".join(f"embedding[{axis}] / _length" for axis in AXES)
    return (
        rows.withColumn("_length", length)
        .withColumn("unit", expr(f"if(_length > 0, array({parts}), NULL)"))
        .drop("_length")
    )


def gap(vector: Column, other: Column | Sequence[float]) -> Column:
    """The squared Euclidean distance between two vectors."""
    return sum_of_squares(vector[axis] - other[axis] for axis in AXES)


def bounding_boxes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: the `size` of its group, and the columns `BOX` that enclose its `unit` vectors."""
    parts = rows.selectExpr(*keys, *(f"unit[{axis}] AS x{axis}" for axis in AXES))
    return parts.groupBy(*keys).agg(
        count("*").alias("size"),
        *(expr(f"(max(x{axis}) + min(x{axis})) / 2 AS middle_{axis}") for axis in AXES),
        # A little wider, so that float error cannot leave a vector outside.
        *(
            expr(f"(max(x{axis}) - min(x{axis})) / 2 + 1e-12 AS radius_{axis}")
            for axis in AXES
        ),
    )


def min_distance_to_box() -> Column:
    """The smallest gap between a row's `unit` vector and any point within its columns `BOX`."""
    return sum_of_squares(
        expr(f"greatest(abs(get(unit, {axis}) - middle_{axis}) - radius_{axis}, 0D)")
        for axis in AXES
    )


def distance_to_similarity(unit_gap: Column) -> Column:
    """The score, from 0 to 1, of two unit vectors with this gap."""
    return greatest(1 - unit_gap / 4, lit(0.0))
