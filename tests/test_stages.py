"""Test the CLI commands and the idempotency of query reruns."""

from datetime import date

import pytest

from tests.hostile import write_table
from tests.support import RAW_PAYMENT, clean_rows, make_raw_df, raw_rows, collect_sorted
from tillwatch import cli
from tillwatch.plans import incremental, model


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_stages_run_individually_from_csv_input(command, tmp_path):
    payments = [
        RAW_PAYMENT
        | {"transaction_id": f"T{n}", "card_age": str(n), "fraud_label": str(n % 2)}
        for n in range(40)
    ]
    header = [name.removeprefix("tx_").title() for name in RAW_PAYMENT]
    csv_path = tmp_path / "payments.csv"
    csv_path.write_text(
        "\n".join(map(",".join, [header, *(row.values() for row in payments)]))
    )
    graph_args = ["--graph", f"{tmp_path}/graph"]
    path_args = ["--output", f"{tmp_path}/out", *graph_args]

    assert "|etl|clean|40|" in command("etl", "--input", str(csv_path), *path_args)
    assert "|graph|edges|240|" in command("graph", *path_args)
    assert "|explore|Fraud|20|" in command("explore", *path_args)
    assert "|model|test_rows|8|" in command("model", "--trees", "3", *path_args)
    assert "|1|t1|100.0|" in command("similar", "t0", "-k", "2", *graph_args)


@pytest.mark.parametrize(
    "query",
    [incremental.etl_incremental_merge, model.forest_score_updates],
)
def test_query_rerun_in_same_directory_is_idempotent(spark, tmp_path, query):
    payments = [
        {"transaction_id": f"T{d}", "delivery_date": date(2024, 1, d)}
        for d in (1, 2, 9)
    ]
    write_table(tmp_path, "raw_transactions", raw_rows(*payments))
    for table in ("tx_history", "tx_updates"):
        write_table(tmp_path, table, clean_rows({}, {"fraud_label": 1}))
    first, second = (
        collect_sorted(query(spark, str(tmp_path), f"{tmp_path}/kept"))
        for _ in range(2)
    )
    assert first and first == second


def test_etl_adds_missing_row_seq_to_parquet_input(command, spark, tmp_path):
    raw_df = make_raw_df(spark, {"transaction_amount": "0"}, {}).drop(
        "row_seq", "delivery_date"
    )
    raw_df.write.parquet(f"{tmp_path}/feed")
    input_args = ["--input", f"{tmp_path}/feed", "--input-format", "parquet"]
    assert "|etl|clean|1|" in command("etl", *input_args, "--output", f"{tmp_path}/out")


def test_queries_can_be_listed_and_run(command, hostile_dir, tmp_path):
    assert "\nclass_balance:Howmany" in command("queries")
    output = command(
        "query", "class_balance", "--data-dir", hostile_dir, "--output", str(tmp_path)
    )
    assert "|Non-Fraud|" in output
    assert list(tmp_path.glob("class_balance/*.csv"))


def test_etl_requires_input_argument(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["etl", "--output", str(tmp_path)])
