"""DuckDB SQL equivalents of the queries in `tillwatch.plans.graph`."""

from tillwatch.plans.common_sql import (
    RELATIONS,
    WITH_GRAPH,
    WITH_MERGED_GRAPH,
    each,
    build_graph_ctes,
)
from tillwatch.plans.similarity_sql import (
    SIMILARITY_SCORE,
    WITH_SEARCH_RESULTS,
    WITH_CANDIDATES,
)
from tillwatch.schema import EMBEDDING_COLUMNS

GRAPH_COUNTS = f"""{WITH_GRAPH}
SELECT 'vertex' AS kind, 'Transaction' AS name, count(*) AS n FROM nodes""" + "".join(
    f"""
    UNION ALL SELECT 'vertex', '{label}', count(*) FROM entities WHERE vertex_label = '{label}'
    UNION ALL SELECT 'edge', '{edge_type}', count(*) FROM links WHERE edge_type = '{edge_type}'"""
    for label, _, edge_type in RELATIONS
)


def _counts_after_run_sql(run_no: int, outcome_expr: str, source_query: str) -> str:
    return f"""(
    WITH loaded AS ({source_query}), {build_graph_ctes("loaded")}
    SELECT {run_no} AS run_no, {outcome_expr} AS outcome,
           (SELECT count(DISTINCT transaction_id) FROM loaded) AS transactions,
           (SELECT count(DISTINCT transaction_id) FROM loaded) + (SELECT count(*) FROM entities)
               AS vertices,
           (SELECT count(*) FROM links) AS edges)"""


_HISTORY_IS_EMPTY = "(SELECT count(transaction_id) = 0 FROM tx_history)"
_THIRD_RUN_COUNTS = _counts_after_run_sql(
    3,
    f"CASE WHEN {_HISTORY_IS_EMPTY} THEN 'loaded' ELSE 'skipped' END",
    f"FROM tx_history UNION ALL FROM tx_updates WHERE {_HISTORY_IS_EMPTY}",
)
COUNTS_AFTER_RESTART = f"""{_counts_after_run_sql(2, "'loaded'", "FROM tx_history")} UNION ALL {_THIRD_RUN_COUNTS}"""

VERTEX_DEGREES = f"""{WITH_GRAPH}
SELECT vertex_label, vertex_key, n AS degree FROM figures
UNION ALL
SELECT 'Transaction', transaction_id, count(vertex_key)
FROM nodes LEFT JOIN links USING (transaction_id) GROUP BY transaction_id"""

EDGES = f"""{WITH_GRAPH}
SELECT vertex_label AS src_label, vertex_key AS src_key, edge_type,
       'Transaction' AS dst_label, transaction_id AS dst_key
FROM links WHERE edge_type = 'MADE'
UNION ALL
SELECT 'Transaction', transaction_id, edge_type, vertex_label, vertex_key
FROM links WHERE edge_type <> 'MADE'"""

TRANSACTION_NODES = f"""{WITH_GRAPH}
SELECT transaction_id, transaction_amount, amount_to_balance_ratio, risk_score,
       failed_7d AS failed_transaction_count_7d, transaction_distance, card_age,
       {each("{c}::BIGINT AS {c}", ["tx_hour", "is_weekend", "fraud_label"])},
       {each("embedding[{i} + 1] AS {c}", EMBEDDING_COLUMNS)}
FROM nodes"""

MERGED_TRANSACTIONS = f"""{WITH_MERGED_GRAPH}
SELECT transaction_id,
       CASE WHEN generation = 0 THEN 'kept'
            WHEN transaction_id IN (SELECT transaction_id FROM history) THEN 'updated'
            ELSE 'inserted' END AS status,
       transaction_amount, risk_score, fraud_label, embedding[1] AS emb_0,
       (SELECT count(*) FROM links WHERE links.transaction_id = nodes.transaction_id) AS degree
FROM nodes"""

FIRST_TRANSACTION = """
SELECT min(transaction_id) AS transaction_id FROM tx_history HAVING count(transaction_id) > 0"""

USER_PAYMENTS = f"""{WITH_GRAPH}
SELECT vertex_key AS user_id, transaction_id, transaction_amount, risk_score, fraud_label
FROM links JOIN nodes USING (transaction_id) WHERE edge_type = 'MADE'"""

_VERTEX_COUNTS_SELECT = """
SELECT row_number() OVER (ORDER BY count(*) DESC, vertex_label)::INT AS place, vertex_label,
       count(*) AS n
FROM vertices GROUP BY vertex_label"""
_MOST_FAILED_SELECT = """
SELECT row_number() OVER (
           ORDER BY failed_7d DESC, risk_score DESC NULLS FIRST, transaction_id)::INT AS place,
       transaction_id, failed_7d, transaction_amount, risk_score, fraud_label
FROM nodes WHERE failed_7d IS NOT NULL QUALIFY place <= 50"""
_TOP_USERS_SELECT = """
SELECT row_number() OVER (ORDER BY frauds DESC, fraud_rate DESC, vertex_key)::INT AS place,
       vertex_key AS user_id, n AS total, frauds, fraud_rate
FROM figures WHERE vertex_label = 'User' AND n >= 10 QUALIFY place <= 20"""
_DEVICE_RATES_SELECT = """
SELECT row_number() OVER (ORDER BY fraud_rate DESC, n DESC, vertex_key)::INT AS place,
       vertex_key AS device_type, n, frauds, fraud_rate
FROM figures WHERE vertex_label = 'DeviceType' AND n > 0 QUALIFY place <= 20"""

VERTEX_COUNTS = WITH_GRAPH + _VERTEX_COUNTS_SELECT
MOST_FAILED = WITH_GRAPH + _MOST_FAILED_SELECT
TOP_USERS = WITH_GRAPH + _TOP_USERS_SELECT
DEVICE_RATES = WITH_GRAPH + _DEVICE_RATES_SELECT

GRAPH_OVERVIEW = f"""{WITH_CANDIDATES},
probe AS (SELECT * FROM candidates ORDER BY transaction_id LIMIT 1)
SELECT 'similar' AS section,
       row_number() OVER (ORDER BY {SIMILARITY_SCORE} DESC, other.transaction_id)::INT AS place,
       other.transaction_id AS name, NULL::BIGINT AS n, NULL::BIGINT AS frauds, {SIMILARITY_SCORE} AS figure,
       other.transaction_amount, other.risk_score, other.fraud_label
FROM probe JOIN candidates other ON other.transaction_id <> probe.transaction_id QUALIFY place < 10
UNION ALL SELECT 'labels', *, NULL, NULL, NULL, NULL, NULL FROM ({_VERTEX_COUNTS_SELECT})
UNION ALL SELECT 'users', *, NULL, NULL, NULL FROM ({_TOP_USERS_SELECT}) WHERE place <= 5
UNION ALL SELECT 'devices', *, NULL, NULL, NULL FROM ({_DEVICE_RATES_SELECT}) WHERE place <= 5
UNION ALL SELECT 'failed', place, transaction_id, failed_7d, NULL, NULL, transaction_amount,
                 risk_score, fraud_label FROM ({_MOST_FAILED_SELECT}) WHERE place <= 15"""

NEIGHBOURS_WITH_SHARED_LINKS = f"""{WITH_SEARCH_RESULTS},
shared AS (
    SELECT request_id, place,
        array_to_string(list_sort(list(DISTINCT own.vertex_label)), ',') AS labels
    FROM answers JOIN similarity_requests asked USING (request_id)
    JOIN links own ON own.transaction_id = asked.transaction_id
    SEMI JOIN links other ON other.transaction_id = neighbour_id
        AND other.vertex_label = own.vertex_label AND other.vertex_key = own.vertex_key
    GROUP BY ALL)
SELECT answers.*, coalesce(labels, '') AS shared_labels
FROM answers LEFT JOIN shared USING (request_id, place)"""

_WITH_PATHS = f"""{WITH_GRAPH},
made AS (SELECT transaction_id, vertex_key AS user_id FROM links WHERE edge_type = 'MADE'),
marked AS (
    SELECT transaction_id, vertex_label, vertex_key, fraud_label
    FROM links JOIN nodes USING (transaction_id) WHERE edge_type <> 'MADE'),
paths AS (SELECT * FROM made JOIN marked USING (transaction_id))"""

ATTRIBUTE_REACH = f"""{_WITH_PATHS}
SELECT figures.*, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (fraud_label = 1) AS fraud_users
FROM figures LEFT JOIN paths USING (vertex_label, vertex_key)
WHERE vertex_label <> 'User' GROUP BY ALL"""

LOCATION_EXPOSURE = f"""{_WITH_PATHS},
visited AS (
    SELECT user_id, n - count(*) AS others, frauds - count(*) FILTER (fraud_label = 1) AS bad
    FROM paths JOIN figures USING (vertex_label, vertex_key) WHERE vertex_label = 'Location'
    GROUP BY user_id, vertex_key, n, frauds)
SELECT vertex_key AS user_id, count(others) AS locations,
       coalesce(sum(others), 0)::BIGINT AS peer_payments,
       coalesce(sum(bad), 0)::BIGINT AS peer_frauds,
       peer_frauds / nullif(peer_payments, 0) AS exposure
FROM entities LEFT JOIN visited ON visited.user_id = vertex_key
WHERE vertex_label = 'User' GROUP BY vertex_key"""
