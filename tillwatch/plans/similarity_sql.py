"""DuckDB SQL reference queries for `tillwatch.plans.similarity`, using exact brute-force search."""

from tillwatch.plans.common_sql import WITH_GRAPH
from tillwatch.schema import EMBEDDING_COLUMNS

Z_SCORES = f"""{WITH_GRAPH}
SELECT row_seq, transaction_id, {", ".join(EMBEDDING_COLUMNS)} FROM scaled"""

SIMILARITY_SCORE = "(1 + list_cosine_similarity(probe.embedding, other.embedding)) / 2"

WITH_CANDIDATES = f"""{WITH_GRAPH},
candidates AS MATERIALIZED (
    SELECT transaction_id, embedding, transaction_amount, risk_score, fraud_label FROM nodes
    WHERE list_min(embedding) <> 0 OR list_max(embedding) <> 0)"""

WITH_SEARCH_RESULTS = f"""{WITH_CANDIDATES},
best AS (
    SELECT request_id,
           min((-{SIMILARITY_SCORE}, other.transaction_id), least(coalesce(k, 10) - 1, 999999)) AS found
    FROM similarity_requests JOIN candidates probe USING (transaction_id)
         JOIN candidates other ON other.transaction_id <> probe.transaction_id
    WHERE coalesce(k, 10) > 1 GROUP BY request_id),
answers AS (
    SELECT request_id, place::INT AS place, transaction_id AS neighbour_id, transaction_amount,
           risk_score, fraud_label, -pair[1] AS score
    FROM (SELECT request_id, unnest(found) AS pair, generate_subscripts(found, 1) AS place
          FROM best)
         JOIN candidates ON transaction_id = pair[2])"""

REQUESTED_NEIGHBOURS = f"{WITH_SEARCH_RESULTS} SELECT * FROM answers"

KNN_OUTLIERS = f"""{WITH_CANDIDATES},
ninth AS (
    SELECT probe.transaction_id, max({SIMILARITY_SCORE}, 9)[9] AS ninth_score
    FROM candidates probe JOIN candidates other ON other.transaction_id <> probe.transaction_id
    GROUP BY 1)
SELECT row_number() OVER (ORDER BY ninth_score, transaction_id)::INT AS place, transaction_id,
       ninth_score, transaction_amount, fraud_label
FROM ninth JOIN candidates USING (transaction_id) WHERE ninth_score IS NOT NULL
QUALIFY place <= 100"""
