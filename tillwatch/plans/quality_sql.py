"""DuckDB SQL equivalents of the queries in `tillwatch.plans.quality`."""

from tillwatch.plans.common_sql import (
    VALIDATION_RULES,
    WITH_CLEANING,
    missing_to_null_sql,
    union_all_sql,
    user_summary_sql,
)
from tillwatch.schema import (
    CLEAN_FIELDS,
    FLAG_FIELDS,
    DOUBLE_FIELDS,
    SOURCE_FIELDS,
    STRING_FIELDS,
)

MISSING_VALUES = union_all_sql(
    f"""SELECT '{{c}}' AS column_name, count(*) - count({missing_to_null_sql("{c}")}) AS missing_rows,
               count(*) AS total_rows FROM raw_transactions""",
    SOURCE_FIELDS,
)

FLAG_VALUES = union_all_sql(
    f"""SELECT '{{c}}' AS column_name, {missing_to_null_sql("{c}")} AS flag_value, count(*) AS n
        FROM raw_transactions GROUP BY flag_value""",
    FLAG_FIELDS,
)

VERSION_HISTORY = f"""{WITH_CLEANING}
SELECT typed.transaction_id,
       first(row_seq ORDER BY typed.tx_timestamp DESC, row_seq DESC) AS row_seq,
       max(typed.tx_timestamp) AS tx_timestamp, min(typed.tx_timestamp) AS first_timestamp,
       count(*) AS versions,
       count(DISTINCT [{", ".join(missing_to_null_sql(f"feed.{c}") for c in SOURCE_FIELDS)}])
           AS distinct_versions
FROM typed JOIN feed USING (row_seq) WHERE typed.tx_timestamp IS NOT NULL GROUP BY 1"""

_NUMERIC_NULLS = union_all_sql(
    f"""SELECT '{{c}}' AS column_name, count(*) AS null_rows,
               count({missing_to_null_sql("feed.{c}")}) AS junk_rows
        FROM kept JOIN feed USING (row_seq) WHERE kept.{{c}} IS NULL""",
    DOUBLE_FIELDS + FLAG_FIELDS,
)
NUMERIC_NULLS = f"{WITH_CLEANING} SELECT * FROM ({_NUMERIC_NULLS}) WHERE null_rows > 0"

_BLANK_COUNTS = union_all_sql(
    "SELECT '{c}' AS column_name, count(*) AS blank_rows FROM clean WHERE {c} = ''",
    STRING_FIELDS,
)
BLANK_STRINGS = f"{WITH_CLEANING} SELECT * FROM ({_BLANK_COUNTS}) WHERE blank_rows > 0"

REJECT_REASONS = WITH_CLEANING + " UNION ALL ".join(
    f""" SELECT '{column}' AS column_name, '{reason}' AS problem, count(*) AS reject_rows,
                count(*) FILTER (faults = 1) AS only_reason_rows
         FROM rejects WHERE {column} {predicate}"""
    for column, reason, predicate in VALIDATION_RULES
)

_WITH_OUTCOMES = f"""{WITH_CLEANING},
outcomes AS (
    SELECT typed.row_seq, typed.delivery_date, kept.row_seq AS kept_row_seq,
           typed.delivery_date - typed.tx_timestamp::DATE AS delay,
           CASE WHEN faults > 0 THEN 'rejected' WHEN faults = 0 THEN 'clean' END AS kept_outcome,
           CASE WHEN typed.tx_timestamp IS NULL THEN 'bad_timestamp'
                WHEN typed.row_seq <> kept.row_seq THEN 'superseded'
                ELSE kept_outcome END AS outcome
    FROM typed LEFT JOIN kept ON typed.transaction_id IS NOT DISTINCT FROM kept.transaction_id
                             AND typed.tx_timestamp IS NOT NULL)"""

ROW_OUTCOMES = f"{_WITH_OUTCOMES} SELECT row_seq, outcome, kept_row_seq, kept_outcome FROM outcomes"

FUNNEL = f"""{_WITH_OUTCOMES}
SELECT count(*) AS raw_rows, count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamp_rows,
       count(*) FILTER (outcome = 'superseded') AS superseded_rows,
       count(*) FILTER (row_seq = kept_row_seq) AS kept_rows,
       count(*) FILTER (outcome = 'rejected') AS reject_rows,
       count(*) FILTER (outcome = 'clean') AS clean_rows
FROM outcomes"""

DAILY_QUALITY = f"""{_WITH_OUTCOMES}
SELECT delivery_date, count(*) AS raw_rows,
       count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamp_rows,
       count(*) FILTER (outcome = 'superseded') AS superseded_rows,
       count(*) FILTER (outcome = 'rejected') AS reject_rows,
       count(*) FILTER (outcome = 'clean') AS clean_rows,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       max(delay)::INT AS max_delay_days
FROM outcomes GROUP BY delivery_date"""

ID_COLLISIONS = f"""{WITH_CLEANING}
SELECT transaction_id, count(*) AS clean_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT fraud_label) AS labels, sum(transaction_amount) AS total_amount,
       max(row_seq) AS last_row_seq
FROM clean GROUP BY transaction_id HAVING count(*) > 1"""

_USER_FIELDS = {
    "user_id": "string",
    "total_transactions": "bigint",
    "avg_transaction_amount": "double",
    "most_frequent_location": "string",
    "fraud_rate": "double",
}
TABLE_SUMMARY = f"{WITH_CLEANING}, users AS ({user_summary_sql('clean')})" + " UNION ALL ".join(
    f""" SELECT '{table}' AS table_name, {index} AS column_index, '{column}' AS column_name,
                '{data_type}' AS data_type, count({column}) AS non_null_rows, count(*) AS total_rows
         FROM {table}"""
    for table, fields in (("clean", CLEAN_FIELDS), ("users", _USER_FIELDS))
    for index, (column, data_type) in enumerate(fields.items())
)
