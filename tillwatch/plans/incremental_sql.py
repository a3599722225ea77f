"""DuckDB SQL equivalents of the queries in `tillwatch.plans.incremental`, as full recomputes."""

from tillwatch.plans.common_sql import (
    VIOLATION_COUNT,
    WITH_CLEANING,
    WITH_MERGED_GRAPH,
    user_summary_sql,
)

WEEKLY_LOADS = f"""{WITH_CLEANING},
weeks AS (
    SELECT date_trunc('week', delivery_date)::DATE AS week_start, count(*) AS delivered_rows
    FROM typed GROUP BY 1),
states AS (
    SELECT week_start, delivery_date, transaction_amount, {VIOLATION_COUNT} AS faults
    FROM weeks JOIN typed ON delivery_date < week_start + 7 WHERE tx_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY week_start, transaction_id ORDER BY tx_timestamp DESC, row_seq DESC) = 1),
totals AS (
    SELECT week_start, delivered_rows,
           count(*) FILTER (faults = 0 AND delivery_date >= week_start) AS clean_added,
           count(*) FILTER (faults = 0) AS clean_rows, count(*) FILTER (faults > 0) AS reject_rows,
           coalesce(sum(transaction_amount) FILTER (faults = 0), 0) AS clean_amount
    FROM weeks LEFT JOIN states USING (week_start) GROUP BY week_start, delivered_rows)
SELECT week_start, delivered_rows, clean_added,
       lag(clean_rows, 1, 0) OVER (ORDER BY week_start) + clean_added - clean_rows AS clean_removed,
       clean_rows, reject_rows, clean_amount
FROM totals"""

REFRESHED_USER_SUMMARY = f"{WITH_MERGED_GRAPH} {user_summary_sql('nodes')}"
