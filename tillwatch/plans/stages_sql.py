"""DuckDB SQL reference query for the totals of a full pipeline run (`tillwatch.plans.stages`)."""

from tillwatch.plans.common_sql import WITH_CLEANING, build_graph_ctes

STAGE_TOTALS = f"""{WITH_CLEANING}, {build_graph_ctes("reread")},
labelled AS (SELECT fraud_label FROM reread WHERE fraud_label IN (0, 1))
SELECT 'etl' AS stage, 'clean' AS measure, count(*) AS n FROM clean
UNION ALL SELECT 'etl', 'rejects', count(*) FROM rejects
UNION ALL SELECT 'etl', 'users', count(DISTINCT user_id) FROM clean
UNION ALL SELECT 'graph', 'transactions', count(DISTINCT transaction_id) FROM reread
UNION ALL SELECT 'graph', 'vertices',
                 count(DISTINCT transaction_id) + (SELECT count(*) FROM entities) FROM reread
UNION ALL SELECT 'graph', 'edges', count(*) FROM links
UNION ALL SELECT 'explore', 'Non-Fraud', count(*) FROM labelled WHERE fraud_label = 0
UNION ALL SELECT 'explore', 'Fraud', count(*) FROM labelled WHERE fraud_label = 1
UNION ALL SELECT 'model', 'test_rows', (count(*) + 4) // 5 FROM labelled
UNION ALL SELECT 'model', 'train_rows', count(*) - (count(*) + 4) // 5 FROM labelled"""
