"""DuckDB fragments that the other `*_sql` modules build on.

The SQL favours plainness over speed, and spells out its own rules rather than borrowing the
operators', so that it can catch their mistakes.
"""

from tillwatch.functions.parsing import MISSING_TOKENS
from tillwatch.schema import CLEAN_FIELDS, SOURCE_FIELDS, STRING_FIELDS, VECTOR_FEATURES


def each(template: str, names, separator: str = ", ") -> str:
    """The template once per name, with `{c}` as the name and `{i}` as its index."""
    return separator.join(
        template.format(c=name, i=index) for index, name in enumerate(names)
    )


def union_all_sql(template: str, names) -> str:
    """The union of one SELECT per name."""
    return each(template, names, " UNION ALL ")


def missing_to_null_sql(column: str) -> str:
    """A raw field, null if it is missing."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"CASE WHEN {column} NOT IN ({tokens}) THEN {column} END"


def normalize_text_sql(column: str) -> str:
    """A text stripped of Unicode white space and in lower case."""
    space = r"[\t-\r\x85\pZ]+"
    return f"lower(regexp_replace({column}, '^{space}|{space}$', '', 'g'))"


def _cast_sql(column: str, kind: str) -> str:
    shape = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast = f"TRY_CAST(trim({column}) AS DOUBLE)"
    is_number = f"regexp_full_match({column}, '{shape}') AND isfinite({cast})"
    time = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    is_time = rf"regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')"
    return {
        "string": missing_to_null_sql(column),
        "double": f"CASE WHEN {is_number} THEN {cast} END",
        "int": f"CASE WHEN {is_number} AND {cast} = trunc({cast}) THEN TRY_CAST({cast} AS INT) END",
        "timestamp": f"CASE WHEN {is_time} AND {column} >= '0001' THEN {time} END",
    }[kind]


SOURCE_COLUMNS = ", ".join(SOURCE_FIELDS)
CLEAN_COLUMNS = ", ".join(CLEAN_FIELDS)
TYPED_COLUMNS = ", ".join(
    f"{_cast_sql(f'feed.{c}', k)} AS {c}" for c, k in SOURCE_FIELDS.items()
)

VALIDATION_RULES = [
    ("transaction_id", "null", "IS NULL"),
    ("user_id", "null", "IS NULL"),
    ("transaction_amount", "null", "IS NULL"),
    ("fraud_label", "null", "IS NULL"),
    ("transaction_amount", "not_positive", "<= 0"),
    ("daily_transaction_count", "negative", "< 0"),
    ("avg_transaction_amount_7d", "negative", "< 0"),
    ("failed_transaction_count_7d", "negative", "< 0"),
    ("card_age", "negative", "< 0"),
    ("transaction_distance", "negative", "< 0"),
]
VIOLATION_COUNT = " + ".join(
    f"coalesce({column} {test}, false)::INT" for column, _, test in VALIDATION_RULES
)


def build_cleaning_ctes(feed: str) -> str:
    """The steps `typed`, `kept`, `rejects`, `clean` and `reread` for a SELECT of raw rows."""
    return f"""
    feed AS ({feed}),
    typed AS (SELECT row_seq, delivery_date, {TYPED_COLUMNS} FROM feed),
    kept AS (
        SELECT *, {VIOLATION_COUNT} AS faults FROM typed WHERE tx_timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY tx_timestamp DESC, row_seq DESC) = 1),
    rejects AS (SELECT * FROM kept WHERE faults > 0),
    clean AS (
        SELECT * REPLACE ({", ".join(f"{normalize_text_sql(c)} AS {c}" for c in STRING_FIELDS)}),
               hour(tx_timestamp)::INT AS tx_hour,
               coalesce(transaction_amount / nullif(account_balance, 0), 0)
                   AS amount_to_balance_ratio
        FROM kept WHERE faults = 0),
    reread AS (
        SELECT * REPLACE ({", ".join(f"{missing_to_null_sql(c)} AS {c}" for c in STRING_FIELDS)}) FROM clean)"""


def user_summary_sql(payments: str) -> str:
    """A SELECT of the user summary of a table of payments."""
    return f"""
    SELECT user_id, count(*) AS total_transactions,
           avg(transaction_amount) AS avg_transaction_amount,
           any_value(usual.tx_location) AS most_frequent_location, avg(fraud_label) AS fraud_rate
    FROM {payments} LEFT JOIN (
        SELECT user_id, tx_location FROM {payments} WHERE tx_location IS NOT NULL
        GROUP BY user_id, tx_location
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, tx_location) = 1
    ) usual USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id"""


_FINITE_COLUMNS = each(
    "CASE WHEN isfinite({c}) THEN {c} END AS {c}",
    [name for name, kind in CLEAN_FIELDS.items() if kind == "double"],
)

WITH_CLEANING = f"WITH {build_cleaning_ctes('SELECT * FROM raw_transactions')}"

WITH_PAYMENTS = f"""
WITH RECURSIVE history AS (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM tx_history),
updates AS (SELECT DISTINCT * REPLACE ({_FINITE_COLUMNS}) FROM tx_updates),
labelled AS (
    SELECT *, CASE fraud_label WHEN 1 THEN 'Fraud' ELSE 'Non-Fraud' END AS class_name
    FROM history WHERE fraud_label IN (0, 1))"""

_Z_SCORES = each(
    """CASE WHEN (SELECT min({c}) < max({c}) FROM history)
        THEN ({c} - (SELECT avg({c}) FROM history)) / (SELECT stddev_pop({c}) FROM history)
        ELSE {c}::DOUBLE - (SELECT min({c}) FROM history) END AS emb_{i}""",
    VECTOR_FEATURES,
)

# Each kind of neighbour of a transaction: its label, its column and its edge type.
RELATIONS = [
    ("User", "user_id", "MADE"),
    ("Location", "tx_location", "AT"),
    ("DeviceType", "device_type", "USING_DEVICE"),
    ("MerchantCategory", "merchant_category", "IN_CATEGORY"),
    ("CardType", "card_type", "PAID_WITH"),
    ("AuthMethod", "authentication_method", "AUTHED_VIA"),
]


def build_graph_ctes(payments: str) -> str:
    """The steps `entities` and `links` for a table of payments."""
    mentions = " UNION ALL ".join(
        f"""SELECT transaction_id, '{label}' AS vertex_label, {column} AS vertex_key,
                   '{edge_type}' AS edge_type FROM {payments} WHERE {column} IS NOT NULL"""
        for label, column, edge_type in RELATIONS
    )
    return f"""
    mentions AS ({mentions}),
    entities AS (SELECT DISTINCT vertex_label, vertex_key FROM mentions),
    links AS (SELECT DISTINCT * FROM mentions WHERE transaction_id IS NOT NULL)"""


def _build_graph_with_clause(versions: str) -> str:
    return f"""{WITH_PAYMENTS},
    scaled AS (SELECT *, {_Z_SCORES} FROM ({versions})),
    nodes AS (
        SELECT *, TRY_CAST(trunc(failed_transaction_count_7d) AS BIGINT) AS failed_7d,
               CASE WHEN {each("emb_{i} IS NOT NULL", VECTOR_FEATURES, " AND ")}
                    THEN [{each("emb_{i}", VECTOR_FEATURES)}] END AS embedding
        FROM scaled WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY generation DESC, row_seq DESC) = 1),
    {build_graph_ctes("scaled")},
    vertices AS (
        SELECT * FROM entities UNION ALL SELECT 'Transaction', transaction_id FROM nodes),
    figures AS (
        SELECT vertex_label, vertex_key, count(transaction_id) AS n,
               count(*) FILTER (fraud_label = 1) AS frauds, frauds / nullif(n, 0) AS fraud_rate,
               coalesce(sum(transaction_amount) FILTER (fraud_label = 1), 0) AS fraud_amount
        FROM entities LEFT JOIN links USING (vertex_label, vertex_key)
             LEFT JOIN nodes USING (transaction_id)
        GROUP BY vertex_label, vertex_key)"""


WITH_GRAPH = _build_graph_with_clause("SELECT *, 0 AS generation FROM history")
WITH_MERGED_GRAPH = _build_graph_with_clause(
    "SELECT *, 0 AS generation FROM history UNION ALL SELECT *, 1 FROM updates"
)
