"""Payment embeddings built from the z-scores of the vector features."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct, when

from tillwatch.schema import EMBEDDING_COLUMNS, VECTOR_FEATURES, require_columns


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature means and standard deviations, stored to scale later payments consistently."""

    means: list[float | None]
    deviations: list[float]

    @classmethod
    def fit(cls, payments: DataFrame) -> Self:
        """Compute population statistics over the non-null values in one pass.

        A constant feature scales to exactly 0. MLlib's scaler is not used because it divides by
        the sample standard deviation and cannot skip nulls.
        """
        require_columns(payments, VECTOR_FEATURES, "the payment table")
        aggregates = [
            struct(avg(name), stddev_pop(name), F.min(name), F.max(name))
            for name in VECTOR_FEATURES
        ]
        means, stddevs = [], []
        for mean, stddev, min_value, max_value in payments.agg(*aggregates).first():
            has_variance = min_value != max_value and stddev > 0
            means.append(mean if has_variance else min_value)
            stddevs.append(stddev if has_variance else 1.0)
        return cls(means, stddevs)

    def standardize(self, payments: DataFrame) -> DataFrame:
        """Add z-score columns `emb_0`, `emb_1`, etc. A null feature nulls only its own z-score."""
        feature_specs = zip(
            EMBEDDING_COLUMNS, VECTOR_FEATURES, self.means, self.deviations, strict=True
        )
        return payments.withColumns(
            {
                column: (col(feature).cast("double") - lit(mean)) / stddev
                for column, feature, mean, stddev in feature_specs
            }
        )


def standardize(payments: DataFrame) -> DataFrame:
    """Fit a scaler on `payments` and add their z-scores."""
    return FeatureScaler.fit(payments).standardize(payments)


def build_embedding() -> Column:
    """Assemble the z-scores into an array, or null if any of them is null."""
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in EMBEDDING_COLUMNS)
    return when(expr(all_non_null), array(*EMBEDDING_COLUMNS))


def unpack_embedding() -> list[Column]:
    """Split the `embedding` array into one column per dimension."""
    return [
        col("embedding")[axis].alias(name)
        for axis, name in enumerate(EMBEDDING_COLUMNS)
    ]
