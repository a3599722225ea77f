"""DuckDB SQL equivalents of the queries in `tillwatch.plans.exploration`."""

from itertools import combinations

from tillwatch.plans.common_sql import WITH_CLEANING, WITH_PAYMENTS, each, union_all_sql
from tillwatch.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_FRAUD_HISTORY_LABEL = """CASE previous_fraudulent_activity
    WHEN 0 THEN 'No Previous Fraud' WHEN 1 THEN 'Previous Fraud' END"""
_IP_FLAG_LABEL = (
    "CASE ip_address_flag WHEN 0 THEN 'Normal IP' WHEN 1 THEN 'Suspicious IP' END"
)

DECODED_FLAGS = f"""
SELECT row_seq, transaction_id,
       CASE fraud_label WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS class_name,
       {_FRAUD_HISTORY_LABEL} AS history_name, {_IP_FLAG_LABEL} AS address_name
FROM tx_history"""

CLASS_BALANCE = (
    f"{WITH_PAYMENTS} SELECT class_name, count(*) AS n FROM labelled GROUP BY 1"
)

CARD_TYPE_COUNTS = f"""{WITH_PAYMENTS}
SELECT card_type, class_name, count(*) AS n
FROM labelled WHERE card_type IS NOT NULL GROUP BY ALL"""


def _fraud_rate_sql(label_expr: str) -> str:
    return f"""SELECT {label_expr} AS flag_name, avg(fraud_label) AS fraud_rate
               FROM tx_history WHERE flag_name IS NOT NULL GROUP BY 1"""


FRAUD_RATE_BY_HISTORY = _fraud_rate_sql(_FRAUD_HISTORY_LABEL)
FRAUD_RATE_BY_IP = _fraud_rate_sql(_IP_FLAG_LABEL)


def _top_locations_sql(table: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY avg(fraud_label) DESC, tx_location)::INT AS place,
           tx_location, count(transaction_id) AS transactions, avg(fraud_label) AS fraud_rate
    FROM {table} WHERE tx_location IS NOT NULL
    GROUP BY tx_location HAVING transactions >= 100 QUALIFY place <= 15"""


TOP_LOCATIONS = f"{WITH_CLEANING} {_top_locations_sql('reread')}"

_MEASURE_VALUES = union_all_sql(
    """SELECT row_seq, transaction_id, '{c}' AS measure, class_name, {c} AS v
       FROM labelled WHERE {c} IS NOT NULL""",
    ["risk_score", "amount_to_balance_ratio", "failed_transaction_count_7d"],
)


def _quantile_sql(quantile: float) -> str:
    pos = f"least(greatest(n * {quantile}::DOUBLE - 0.5, 0), n - 1)"
    lower = f"sorted[floor({pos})::BIGINT + 1]"
    upper = f"sorted[ceil({pos})::BIGINT + 1]"
    return f"{lower} + ({pos} - floor({pos})) * ({upper} - {lower})"


_WITH_BOX_STATS = f"""{WITH_PAYMENTS},
measured AS ({_MEASURE_VALUES}),
quartiles AS (
    SELECT measure, class_name, n, deviation, sorted[1] AS min_value, {_quantile_sql(0.25)} AS q1,
           {_quantile_sql(0.5)} AS median, {_quantile_sql(0.75)} AS q3, sorted[-1] AS max_value
    FROM (SELECT measure, class_name, count(*) AS n, stddev_samp(v) AS deviation,
                 list(v ORDER BY v) AS sorted FROM measured GROUP BY ALL)),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           CASE WHEN v < low - 1e-9 THEN 'low' WHEN v > high + 1e-9 THEN 'high' END AS side
    FROM measured JOIN quartiles USING (measure, class_name)),
boxes AS (
    SELECT measure, class_name, n, min_value, q1, median, q3, max_value,
           least(q1, min(v) FILTER (side IS NULL)) AS lower_whisker,
           greatest(q3, max(v) FILTER (side IS NULL)) AS upper_whisker, count(side) AS outliers
    FROM fenced GROUP BY measure, class_name, n, min_value, q1, median, q3, max_value)"""

BOX_STATS = f"{_WITH_BOX_STATS} SELECT * FROM boxes"

BOX_OUTLIERS = f"""{_WITH_BOX_STATS}
SELECT row_seq, measure, class_name, transaction_id, v AS measure_value, side,
       CASE side WHEN 'low' THEN low ELSE high END AS fence
FROM fenced WHERE side IS NOT NULL"""

RISK_DENSITY = f"""{_WITH_BOX_STATS},
widths AS (
    SELECT *, unnest(range(50))::INT AS point_no,
           greatest(1.059 * least(deviation, (q3 - q1) / 1.349) * pow(n, -0.2),
                    (max_value - min_value) / 100) AS h
    FROM quartiles WHERE measure = 'risk_score' AND min_value < max_value),
grid AS (
    SELECT *, min_value - 2 * h + point_no * (max_value - min_value + 4 * h) / 49 AS x FROM widths)
SELECT class_name, point_no, x,
       avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density, h AS bandwidth
FROM grid JOIN measured USING (measure, class_name) GROUP BY ALL"""

_BOX_METRICS = union_all_sql(
    "SELECT measure, class_name, '{c}', {c} FROM boxes",
    ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"],
)
CHART_METRICS = f"""{_WITH_BOX_STATS}
SELECT 'classes' AS chart, class_name AS series, 'rows' AS statistic, count(*)::DOUBLE AS figure
FROM labelled GROUP BY class_name
UNION ALL SELECT 'card_type', card_type, class_name, count(*) FROM labelled
          WHERE card_type IS NOT NULL GROUP BY card_type, class_name
UNION ALL SELECT 'tx_location', tx_location, 'fraud_rate', fraud_rate
          FROM ({_top_locations_sql("history")})
UNION ALL SELECT 'previous_fraudulent_activity', flag_name, 'fraud_rate', fraud_rate
          FROM ({FRAUD_RATE_BY_HISTORY})
UNION ALL SELECT 'ip_address_flag', flag_name, 'fraud_rate', fraud_rate FROM ({FRAUD_RATE_BY_IP})
UNION ALL {_BOX_METRICS}"""

_FRAUD_METRICS = """count(*) AS n, count(*) FILTER (fraud_label = 1) AS frauds,
                    frauds / n AS fraud_rate"""
_FRAUD_AMOUNT = (
    "coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_amount"
)

FRAUD_RATE_BY_HOUR = f"""{WITH_PAYMENTS}
SELECT is_weekend, tx_hour, {_FRAUD_METRICS},
       coalesce(sum(transaction_amount), 0) AS total_amount, {_FRAUD_AMOUNT}
FROM labelled WHERE is_weekend IN (0, 1) GROUP BY is_weekend, tx_hour"""

_SEGMENT_COLUMNS = [
    "transaction_type",
    "device_type",
    "merchant_category",
    "card_type",
    "authentication_method",
]
SEGMENT_METRICS = f"""{WITH_PAYMENTS}
SELECT {", ".join(_SEGMENT_COLUMNS)}, {_FRAUD_METRICS}, {_FRAUD_AMOUNT},
       count(DISTINCT user_id) FILTER (fraud_label = 1) AS fraud_users
FROM labelled GROUP BY CUBE ({", ".join(_SEGMENT_COLUMNS)})
HAVING n > 0 AND {each("(grouping({c}) = 1 OR {c} IS NOT NULL)", _SEGMENT_COLUMNS, " AND ")}"""

CORRELATIONS = WITH_PAYMENTS + " UNION ALL ".join(
    f""" SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
                CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                    AS correlation
         FROM labelled WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        sorted([*NUMERIC_FEATURES, "risk_score", "fraud_label"]), 2
    )
)

_VALUE_DISTRIBUTIONS = """
    SELECT v, count(*) FILTER (side = 0) AS h, count(*) FILTER (side = 1) AS u,
           h / nullif(sum(h) OVER (), 0) - u / nullif(sum(u) OVER (), 0) AS shift
    FROM (SELECT {c} AS v, 0 AS side FROM history UNION ALL SELECT {c}, 1 FROM updates)
    WHERE v IS NOT NULL GROUP BY v"""
_SAMPLE_SIZES = """'{c}' AS feature, coalesce(sum(h), 0)::BIGINT AS history_values,
            coalesce(sum(u), 0)::BIGINT AS update_values"""
_CATEGORICAL_DRIFT = f"""
    SELECT {_SAMPLE_SIZES}, sum(abs(shift)) / 2 AS distance,
           coalesce(sum(u) FILTER (h = 0), 0)::BIGINT AS unseen_rows FROM ({_VALUE_DISTRIBUTIONS})"""
_NUMERIC_DRIFT = f"""
    SELECT {_SAMPLE_SIZES}, max(abs(so_far)), NULL
    FROM (SELECT *, sum(shift) OVER (ORDER BY v) AS so_far FROM ({_VALUE_DISTRIBUTIONS}))"""

FEATURE_DRIFT = f"""{WITH_PAYMENTS} {union_all_sql(_CATEGORICAL_DRIFT, CATEGORICAL_FEATURES)}
UNION ALL {union_all_sql(_NUMERIC_DRIFT, NUMERIC_FEATURES)}"""

ROLLING_ACTIVITY = f"""{WITH_CLEANING}
SELECT row_seq, user_id,
       count(*) OVER (PARTITION BY user_id, tx_timestamp::DATE ORDER BY tx_timestamp) AS day_count,
       count(*) OVER recent AS count_7d, avg(transaction_amount) OVER recent AS avg_amount_7d,
       count(*) FILTER (fraud_label = 1) OVER earlier AS earlier_frauds
FROM clean
WINDOW timeline AS (PARTITION BY user_id ORDER BY epoch(tx_timestamp)),
       recent AS (timeline RANGE BETWEEN 604799 PRECEDING AND CURRENT ROW),
       earlier AS (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
