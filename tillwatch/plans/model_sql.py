"""DuckDB SQL equivalents of the queries in `tillwatch.plans.model` that need no trained model."""

from tillwatch.plans.common_sql import WITH_PAYMENTS, union_all_sql
from tillwatch.schema import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES

MODEL_INPUT = f"""{WITH_PAYMENTS}
SELECT row_seq, {", ".join(MODEL_FEATURES)}, fraud_label FROM labelled"""

TRAINING_WEIGHTS = f"""{WITH_PAYMENTS},
sizes AS (
    SELECT fraud_label, count(*) AS size, sum(size) OVER () AS total, (total + 4) // 5 AS tested
    FROM labelled GROUP BY fraud_label),
training AS (
    SELECT fraud_label, (size - tested * size // total - (
               row_number() OVER (ORDER BY tested * size % total DESC, fraud_label)
               <= tested - sum(tested * size // total) OVER ())::INT)::BIGINT AS train_rows
    FROM sizes)
SELECT *, sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS class_weight
FROM training WHERE train_rows > 0"""

_CATEGORIES = union_all_sql(
    "SELECT DISTINCT {i} AS feature_no, '{c}' AS feature, {c} AS category FROM history",
    CATEGORICAL_FEATURES,
)
_ONE_HOT_VALUES = union_all_sql(
    """SELECT row_seq, slot, feature_name, 1::DOUBLE AS feature_value
       FROM updates JOIN slots ON feature = '{c}' AND category IS NOT DISTINCT FROM {c}""",
    CATEGORICAL_FEATURES,
)
_NUMERIC_VALUES = union_all_sql(
    """SELECT row_seq, ((SELECT count(*) FROM slots) + {i})::INT, '{c}', {c}
       FROM updates WHERE {c} IS DISTINCT FROM 0""",
    NUMERIC_FEATURES,
)
ENCODED_UPDATES = f"""{WITH_PAYMENTS},
slots AS (
    SELECT feature, category, feature || '_' || coalesce(category, 'nan') AS feature_name,
           (row_number() OVER (ORDER BY feature_no, category NULLS LAST) - 1)::INT AS slot
    FROM ({_CATEGORIES}))
{_ONE_HOT_VALUES} UNION ALL {_NUMERIC_VALUES}"""
