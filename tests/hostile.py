"""Generators for small input tables with skewed keys, edge-case values and malformed records.

All payments, accounts and malformed lines are synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.schema import CLEAN_FIELDS, SOURCE_FIELDS, VECTOR_FEATURES
from tillwatch.sources.tables import TABLE_FIELDS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "\xa0",
    "null",
    "Null",
    "nan",
    'a "b", c',
    "a\\b\\",
    "#1",
    "😀",
    "\uffee",
]
_RAW_EDGE_CASES = {
    "string": [
        None,
        "NA",
        "\u3000Padded\t",
        "line\nbreak",
        "cr\rlf\r\nend",
        *_EDGE_CASE_STRINGS,
    ],
    "double": [
        None,
        "",
        " ",
        "3d",
        "0x1p3",
        "inf",
        "1e999",
        "-1",
        "0",
        " 5. ",
        ".5e1",
        "7\n",
    ],
    "int": [None, "N/A", "2", "-1", "1.0", "0.5", "yes", " 1", "3000000000", "-0"],
    "timestamp": [
        None,
        "2024",
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "0000-01-01 00:00:00",
        "2024-03-01 10:00:00\n",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
        "9999-12-31 23:59:59",
    ],
}
_CLEAN_EDGE_CASES = {
    "string": [None, None, "line\nbreak", "cr\rlf\r\nend", *_EDGE_CASE_STRINGS],
    "double": [None, float("nan"), float("inf"), -0.0, 0.0, 2.5],
    "int": [None, 2, -1],
}
_NON_NULL_COLUMNS = {
    "transaction_amount",
    "amount_to_balance_ratio",
    "tx_hour",
    "fraud_label",
}


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the given input table's schema."""
    fields = [
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_FIELDS[table].items()
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_table(data_dir: Path, table: str, rows: list[dict], files: int = 1) -> None:
    """Write an input table as a single Parquet file or a directory of part files."""
    path = Path(table_path(str(data_dir), table))
    if files == 1:
        write_parquet_file(path, table, rows)
        return
    path.mkdir()
    for part in range(files):
        write_parquet_file(path / f"{part}.parquet", table, rows[part::files])


def _generate_payment(rng: random.Random, index: int) -> dict:
    """Generate a valid payment with skewed keys.

    A placeholder transaction id, one user and one location each cover about a third of payments.
    """
    failed_count = rng.choice([0, 0, 0, 1, 2, 5])
    is_flagged = rng.random() < 0.2
    amount = round(rng.lognormvariate(3, 1), 2)
    balance = round(rng.uniform(50, 5000), 2)
    return {
        "transaction_id": rng.choices(
            ["t0", "t00", f"t{rng.randint(1, index + 1)}", f"t{index}"], [34, 2, 6, 58]
        )[0],
        "user_id": "guest" if rng.random() < 0.34 else f"u{rng.randint(1, 150)}",
        "transaction_amount": amount,
        "transaction_type": rng.choice(["online", "store", "transfer"]),
        "account_balance": balance,
        "amount_to_balance_ratio": amount / balance,
        "device_type": rng.choice(["phone", "tablet", "other"]),
        "tx_location": (
            "capital" if rng.random() < 0.34 else f"town {rng.randint(1, 12)}"
        ),
        "merchant_category": rng.choice(["food", "fuel", "other"]),
        "ip_address_flag": int(is_flagged),
        "previous_fraudulent_activity": int(rng.random() < 0.1),
        "daily_transaction_count": float(rng.randint(1, 9)),
        "avg_transaction_amount_7d": round(rng.uniform(5, 90), 2),
        "failed_transaction_count_7d": float(failed_count),
        "card_type": rng.choice(["debit", "credit"]),
        "card_age": float(rng.randint(1, 120)),
        "transaction_distance": round(rng.expovariate(0.02), 2),
        "authentication_method": rng.choice(["pin", "password"]),
        "risk_score": round(rng.random(), 2),
        "tx_hour": rng.randrange(24),
        "is_weekend": int(rng.random() < 0.3),
        "fraud_label": int(
            rng.random() < 0.02 + 0.07 * failed_count + 0.5 * is_flagged
        ),
    }


def _generate_clean_rows(
    rng: random.Random, indices: range, feature_template: dict
) -> list[dict]:
    rows = []
    for row_seq, index in enumerate(indices, start=-5):
        row = _generate_payment(rng, index) | {"row_seq": 3 * row_seq}
        if rng.random() < 0.34:
            row |= {name: feature_template[name] for name in VECTOR_FEATURES}
        for name, dtype in CLEAN_FIELDS.items():
            edge_value = rng.choice(_CLEAN_EDGE_CASES[dtype])
            if rng.random() < 0.015 and (
                edge_value is not None or name not in _NON_NULL_COLUMNS
            ):
                row[name] = edge_value
        rows.append(row)
    return rows


def _generate_raw_rows(rng: random.Random, n_rows: int) -> list[dict]:
    rows = []
    for index in range(n_rows):
        event_time = datetime(2024, 2, 19) + timedelta(
            minutes=10 * rng.randrange(5 * 7 * 144)
        )
        payment = _generate_payment(rng, index) | {"tx_timestamp": event_time}
        row = {name: str(payment[name]) for name in SOURCE_FIELDS}
        for name, dtype in SOURCE_FIELDS.items():
            if rng.random() < 0.02:
                row[name] = rng.choice(_RAW_EDGE_CASES[dtype])
            elif dtype == "string" and rng.random() < 0.1:
                row[name] = rng.choice([row[name].upper(), f" {row[name]}\u2003"])
        if rows and rng.random() < 0.05:
            row = dict(rng.choice(rows))
        delivery_date = event_time.date() + timedelta(
            days=rng.choice([0, 0, 0, 1, 6, -1])
        )
        delivery_date = max(delivery_date, date(2024, 2, 19))
        rows.append(row | {"row_seq": 2 * index, "delivery_date": delivery_date})
    return rows


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    sanitized = [
        field and field.replace("\n", " ").replace("\r", " ") for field in fields
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(sanitized)
    return buffer.getvalue()


def _generate_archived_lines(rng: random.Random) -> list[dict]:
    source_columns = list(SOURCE_FIELDS)
    columns_by_file = {
        "large.csv": source_columns,
        "a folder/reversed ü.csv": source_columns[::-1],
        "with memo.csv": [*source_columns, "memo", "user_id"],
        "_no balance.csv": [
            name for name in source_columns if name != "account_balance"
        ],
        "broken header.csv": source_columns,
        "no header.csv": source_columns,
    }
    lines = []
    for file_name, columns in columns_by_file.items():
        quoting = csv.QUOTE_ALL if "memo" in file_name else csv.QUOTE_MINIMAL
        header = _format_csv_line(
            [name.removeprefix("tx_").title() for name in columns], quoting
        )
        texts = ['"' + header if "broken" in file_name else header]
        for row in _generate_raw_rows(rng, 1500 if "large" in file_name else 60):
            text = _format_csv_line(
                [row.get(name, " A, note ") for name in columns], quoting
            )
            corrupt = [
                "",
                text[:40],
                text + ",x",
                '"' + text,
                '"a"b,' + text[:9],
                header,
                ",",
                " ",
            ]
            texts.append(rng.choice(corrupt) if rng.random() < 0.1 else text)
        numbered = list(enumerate(texts, start=1))[
            1 if "no header" in file_name else 0 :
        ]
        lines += [
            {"file_name": file_name, "line_no": n, "line_text": t} for n, t in numbered
        ]
    rng.shuffle(lines)
    return [line | {"line_seq": 1000 * seq} for seq, line in enumerate(lines)]


def write_edge_case_tables(data_dir: Path) -> None:
    """Generate all five input tables and write them to `data_dir`."""
    rng = random.Random(7)
    feature_template = _generate_payment(rng, 0)
    history = _generate_clean_rows(rng, range(4000), feature_template)
    updates = _generate_clean_rows(rng, range(3800, 4700), feature_template)
    updates += rng.sample(updates, 60)
    rng.shuffle(updates)
    ids = [row["transaction_id"] for row in history + updates] + [
        None,
        "T5",
        "unknown",
    ] * 90
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 3, 1, tzinfo=UTC),
            "transaction_id": rng.choice(ids),
            "k": (
                9999
                if request_id == 7
                else rng.choice([None, -1, 0, 1, 2, 10, 10, 10, 200])
            ),
        }
        for request_id in range(90)
    ]
    write_table(data_dir, "raw_transactions", _generate_raw_rows(rng, 4000), files=3)
    write_table(data_dir, "csv_lines", _generate_archived_lines(rng))
    write_table(data_dir, "tx_history", history, files=2)
    write_table(data_dir, "tx_updates", updates)
    write_table(data_dir, "similarity_requests", requests)
