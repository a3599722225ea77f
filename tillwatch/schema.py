"""Names, types and roles of the payment columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Source payment fields in their default order, mapped to their target data types.
SOURCE_FIELDS = {
    "transaction_id": "string",
    "user_id": "string",
    "transaction_amount": "double",
    "transaction_type": "string",
    "tx_timestamp": "timestamp",
    "account_balance": "double",
    "device_type": "string",
    "tx_location": "string",
    "merchant_category": "string",
    "ip_address_flag": "int",
    "previous_fraudulent_activity": "int",
    "daily_transaction_count": "double",
    "avg_transaction_amount_7d": "double",
    "failed_transaction_count_7d": "double",
    "card_type": "string",
    "card_age": "double",
    "transaction_distance": "double",
    "authentication_method": "string",
    "risk_score": "double",
    "is_weekend": "int",
    "fraud_label": "int",
}
STRING_FIELDS = [name for name, dtype in SOURCE_FIELDS.items() if dtype == "string"]
DOUBLE_FIELDS = [name for name, dtype in SOURCE_FIELDS.items() if dtype == "double"]
FLAG_FIELDS = [name for name, dtype in SOURCE_FIELDS.items() if dtype == "int"]

# Ingestion metadata columns that track the lineage of each row.
METADATA_FIELDS = {"row_seq": "bigint", "delivery_date": "date"}

# Source file header names for columns that are renamed on ingestion.
HEADER_NAMES = {
    "tx_timestamp": "timestamp",
    "tx_location": "location",
    "tx_hour": "hour",
}

# Columns derived during cleaning, with their types and their positions in the clean table.
DERIVED_FIELDS = {"amount_to_balance_ratio": "double", "tx_hour": "int"}
DERIVED_POSITIONS = {"amount_to_balance_ratio": 5, "tx_hour": 19}

# The features whose z-scores make up a payment's embedding, in order.
VECTOR_FEATURES = [
    "transaction_amount",
    "amount_to_balance_ratio",
    "risk_score",
    "failed_transaction_count_7d",
    "transaction_distance",
    "card_age",
    "tx_hour",
    "is_weekend",
]
EMBEDDING_COLUMNS = [f"emb_{dim}" for dim in range(len(VECTOR_FEATURES))]

# Fraud model features, in order. The upstream risk score is intentionally excluded.
CATEGORICAL_FEATURES = [
    "transaction_type",
    "device_type",
    "tx_location",
    "card_type",
    "authentication_method",
]
NUMERIC_FEATURES = [
    "transaction_amount",
    "amount_to_balance_ratio",
    "tx_hour",
    "is_weekend",
    "ip_address_flag",
    "previous_fraudulent_activity",
    "failed_transaction_count_7d",
    "card_age",
    "transaction_distance",
]
MODEL_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def order_clean_columns(columns: Iterable[str]) -> list[str]:
    """Return the subset of `columns` that belongs in the clean table, in storage order."""
    columns = list(columns)
    excluded = {"tx_timestamp", *METADATA_FIELDS, *DERIVED_POSITIONS}
    ordered_columns = [name for name in columns if name not in excluded]
    for name, position in DERIVED_POSITIONS.items():
        if name in columns:
            ordered_columns.insert(position, name)
    return ordered_columns


_ALL_FIELDS = SOURCE_FIELDS | DERIVED_FIELDS
CLEAN_FIELDS = {name: _ALL_FIELDS[name] for name in order_clean_columns(_ALL_FIELDS)}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Fail fast with `MissingColumnsError` if `df` is missing any `required` column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )
