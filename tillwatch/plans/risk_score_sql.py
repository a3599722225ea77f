"""DuckDB SQL reference queries for `tillwatch.plans.risk_score`."""

from tillwatch.plans.common_sql import WITH_PAYMENTS, each, union_all_sql

_WITH_SCORED = f"""{WITH_PAYMENTS},
scored AS (
    SELECT *, (risk_score > 0.5)::INT AS predicted_label
    FROM labelled WHERE risk_score IS NOT NULL)"""

_SEGMENT_MEMBERS = union_all_sql(
    "SELECT '{c}', {c}, fraud_label, risk_score FROM scored WHERE {c} IS NOT NULL",
    ["tx_location", "device_type", "card_type"],
)
SEGMENT_AUC = f"""{_WITH_SCORED},
members (segment_column, segment, fraud_label, risk_score) AS (
    SELECT 'all', 'all', fraud_label, risk_score FROM scored UNION ALL {_SEGMENT_MEMBERS}),
ranked AS (
    SELECT segment_column, segment, fraud_label, (rank() OVER up + count(*) OVER up) / 2 AS midrank
    FROM members WINDOW up AS (PARTITION BY segment_column, segment ORDER BY risk_score)
    UNION ALL SELECT 'all', 'all', NULL, NULL)
SELECT segment_column, segment, count(*) FILTER (fraud_label = 1) AS frauds,
       count(*) FILTER (fraud_label = 0) AS non_frauds,
       (sum(midrank) FILTER (fraud_label = 1) - frauds * (frauds + 1) / 2)
           / nullif(frauds * non_frauds, 0) AS roc_auc
FROM ranked GROUP BY segment_column, segment"""

CONFUSION_MATRIX = f"""{_WITH_SCORED}
SELECT fraud_label, predicted_label, count(row_seq) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (fraud_label, predicted_label)
     LEFT JOIN scored USING (fraud_label, predicted_label)
GROUP BY ALL"""

_CLASS_COUNTS = union_all_sql(
    """SELECT '{c}' AS line, count(*) FILTER (fraud_label = {c}) AS support,
              count(*) FILTER (predicted_label = {c}) AS flagged,
              count(*) FILTER (fraud_label = {c} AND predicted_label = {c}) AS hits FROM scored""",
    [0, 1],
)
CLASSIFICATION_REPORT = f"""{_WITH_SCORED},
classes AS (
    SELECT *, coalesce(hits / nullif(flagged, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM ({_CLASS_COUNTS})),
lines AS (
    SELECT line, p, r, f, support FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0),
                     sum(support) FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg',
                     {each("coalesce(sum({c} * support) / nullif(sum(support), 0), 0)", "prf")},
                     sum(support) FROM classes)
SELECT line, round(p, 4) AS precision_score, round(r, 4) AS recall_score, round(f, 4) AS f1_score,
       support::BIGINT AS support
FROM lines"""

THRESHOLD_CURVE = f"""{_WITH_SCORED}
SELECT risk_score AS threshold, count(*) FILTER (fraud_label = 1) OVER down AS true_positives,
       count(*) FILTER (fraud_label = 0) OVER down AS false_positives,
       true_positives / count(*) OVER down AS precision_score,
       true_positives / nullif(sum(fraud_label) OVER (), 0) AS recall_score,
       false_positives / nullif(sum(1 - fraud_label) OVER (), 0) AS false_positive_rate,
       coalesce(sum(transaction_amount) FILTER (fraud_label = 1) OVER down, 0) AS caught_amount
FROM scored WINDOW down AS (ORDER BY risk_score DESC)
QUALIFY row_number() OVER (PARTITION BY risk_score) = 1"""

SCORE_DECILES = f"""{_WITH_SCORED},
placed AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY risk_score DESC, row_seq) - 1)
               // count(*) OVER () + 1)::INT AS decile
    FROM scored)
SELECT decile, count(*) AS n, min(risk_score) AS min_score, avg(risk_score) AS mean_score,
       max(risk_score) AS max_score, count(*) FILTER (fraud_label = 1) AS frauds,
       frauds / n AS fraud_rate,
       sum(frauds) OVER (ORDER BY decile) / nullif(sum(frauds) OVER (), 0) AS captured_share
FROM placed GROUP BY decile"""
