"""Test exactly-once processing when a stream crashes between batch commit and checkpoint."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.hostile import write_parquet_file
from tests.support import raw_rows, collect_sorted
from tillwatch.operators.ledger import PaymentLedgerWithUsers
from tillwatch.schema import to_ddl
from tillwatch.sources.store import Store
from tillwatch.sources.tables import TABLE_FIELDS
from tillwatch.streaming import feed


class FileStreamSource:
    """A streaming source that receives an input table's rows one Parquet file at a time."""

    def __init__(self, spark, base_dir: Path, table: str):
        self._folder = base_dir / "inbox"
        self._table = table
        self._folder.mkdir()
        self.stream = spark.readStream.schema(to_ddl(TABLE_FIELDS[table])).parquet(
            str(self._folder)
        )

    def deliver(self, rows: list[dict]) -> None:
        file_no = len(list(self._folder.iterdir()))
        write_parquet_file(self._folder / f"{file_no}.parquet", self._table, rows)

    def run_with_a_crash(
        self, start_query, first_batch: list[dict], second_batch: list[dict]
    ) -> None:
        """Crash right after committing `first_batch`, then write `second_batch` and restart."""
        original_commit = Store.commit

        def commit_and_crash(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("made-up crash")

        self.deliver(first_batch)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Store, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query(self.stream).awaitTermination()
        self.deliver(second_batch)
        start_query(self.stream).awaitTermination()


def at(clock: str, **fields) -> dict:
    return {"transaction_id": clock, "tx_timestamp": f"2024-01-01 {clock}", **fields}


def test_ledger_retracts_payment_invalidated_by_update(spark, tmp_path):
    def open_ledger():
        return PaymentLedgerWithUsers(spark, str(tmp_path))

    FileStreamSource(spark, tmp_path, "raw_transactions").run_with_a_crash(
        lambda raw_df: feed.start_feed_ingestion(raw_df, open_ledger()),
        raw_rows(at("10:00:00"), at("11:00:00", user_id="U2")),
        raw_rows(at("11:00:00", transaction_amount="0"), first_seq=3),
    )
    assert collect_sorted(open_ledger().clean(), "row_seq") == [(1,)]
    assert collect_sorted(open_ledger().rejects(), "row_seq") == [(3,)]
    assert collect_sorted(open_ledger().users(), "user_id", "total_transactions") == [
        ("u1", 1)
    ]


def test_hourly_monitor_counts_late_rows_and_ignores_duplicates(spark, tmp_path):
    FileStreamSource(spark, tmp_path, "raw_transactions").run_with_a_crash(
        lambda raw_df: feed.HourlyMonitor(spark, str(tmp_path)).start(raw_df),
        raw_rows(at("10:00:00"), {"tx_timestamp": "2069-12-31 23:59:59"}),
        raw_rows(at("10:00:00"), at("10:59:59", fraud_label="1"), first_seq=3),
    )
    hourly_df = feed.HourlyMonitor(spark, str(tmp_path)).hours()
    assert collect_sorted(hourly_df, "n", "frauds", "total_amount") == [
        (1, 0, 100),
        (2, 1, 200),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    FileStreamSource(spark, tmp_path, "raw_transactions").run_with_a_crash(
        lambda raw_df: feed.BurstMonitor(spark, str(tmp_path)).start(raw_df),
        raw_rows(
            *map(at, ["10:00:00", "11:00:00", "11:01:00", "11:02:00", "11:32:01"])
        ),
        raw_rows(at("10:30:00"), at("11:01:00"), first_seq=9),
    )
    monitor = feed.BurstMonitor(spark, str(tmp_path))
    assert collect_sorted(monitor.bursts(), "user_id", "n", "total_amount") == [
        ("u1", 5, 500)
    ]
    assert collect_sorted(monitor.bursts(min_payments=1), "n") == [(1,), (5,)]


def test_quarantine_resumes_from_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "raw_transactions")
    for seq, overrides in enumerate(
        [{"user_id": "NA", "card_age": "-1"}, {}, {"tx_timestamp": "?"}]
    ):
        source.deliver(raw_rows(overrides, first_seq=seq))
        quarantine = feed.Quarantine(source.stream, str(tmp_path))
        quarantine.start().awaitTermination()
    assert collect_sorted(
        quarantine.records(), "row_seq", "user_id", "faulty_fields"
    ) == [
        (0, "NA", "card_age,user_id"),
        (2, "U1", "tx_timestamp"),
    ]
