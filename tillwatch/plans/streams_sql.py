"""DuckDB SQL batch reference queries for the final results of `tillwatch.plans.streams`."""

from tillwatch.plans.common_sql import (
    VIOLATION_COUNT,
    VALIDATION_RULES,
    SOURCE_COLUMNS,
    WITH_CLEANING,
    WITH_MERGED_GRAPH,
    build_cleaning_ctes,
    normalize_text_sql,
)
from tillwatch.plans.similarity_sql import WITH_SEARCH_RESULTS

_INVALID_FIELD_NAMES = ", ".join(
    f"CASE WHEN typed.{column} {predicate} THEN '{column}' END"
    for column, _, predicate in sorted(
        [*VALIDATION_RULES, ("tx_timestamp", "null", "IS NULL")]
    )
)
INVALID_RECORDS = f"""{WITH_CLEANING}
SELECT row_seq, feed.delivery_date, feed.transaction_id,
       concat_ws(',', {_INVALID_FIELD_NAMES}) AS faulty_fields
FROM feed JOIN typed USING (row_seq) WHERE faulty_fields <> ''"""

_WITH_VALID = f"""
WITH {build_cleaning_ctes(f"SELECT DISTINCT ON ({SOURCE_COLUMNS}) * FROM raw_transactions")},
valid AS (
    SELECT tx_timestamp, transaction_amount, fraud_label, {normalize_text_sql("user_id")} AS user_id,
           nullif({normalize_text_sql("device_type")}, '') AS device_type
    FROM typed WHERE tx_timestamp IS NOT NULL AND {VIOLATION_COUNT} = 0)"""

HOURLY_METRICS = f"""{_WITH_VALID}
SELECT date_trunc('hour', tx_timestamp) AS hour_start, device_type, count(*) AS n,
       count(*) FILTER (fraud_label = 1) AS frauds, frauds / n AS fraud_rate,
       sum(transaction_amount) AS total_amount
FROM valid GROUP BY 1, 2"""

BURSTS = f"""{_WITH_VALID},
paused AS (
    SELECT *, tx_timestamp > lag(tx_timestamp) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM valid WHERE user_id <> '' WINDOW timeline AS (PARTITION BY user_id ORDER BY tx_timestamp)),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY tx_timestamp) AS run
    FROM paused)
SELECT user_id, min(tx_timestamp) AS started_at, max(tx_timestamp) AS ended_at, count(*) AS n,
       count(*) FILTER (fraud_label = 1) AS frauds, sum(transaction_amount) AS total_amount
FROM runs GROUP BY user_id, run HAVING n >= 3"""

MERGED_VERTEX_METRICS = (
    f"{WITH_MERGED_GRAPH} SELECT * EXCLUDE (fraud_amount) FROM figures"
)

REQUEST_OUTCOMES = f"""{WITH_SEARCH_RESULTS},
statuses AS (
    SELECT request_id, CASE
        WHEN (transaction_id IN (SELECT transaction_id FROM nodes)) IS NOT TRUE THEN 'unknown'
        WHEN transaction_id NOT IN (SELECT transaction_id FROM candidates) THEN 'no_embedding'
        WHEN k < 1 THEN 'bad_k' ELSE 'ok' END AS status
    FROM similarity_requests)
SELECT request_id, status, count(place)::INT AS neighbours,
       (count(*) FILTER (fraud_label = 1))::INT AS fraud_neighbours,
       any_value(neighbour_id) FILTER (place = 1) AS nearest_id,
       any_value(score) FILTER (place = 1) AS nearest_score
FROM statuses LEFT JOIN answers USING (request_id) GROUP BY request_id, status"""
