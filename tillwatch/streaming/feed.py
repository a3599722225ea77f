"""Streaming jobs for the raw payment feed: cleaning, quarantine, and hourly and burst monitors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from tillwatch.frames import sum_by_key
from tillwatch.functions.parsing import fingerprint, normalize_text
from tillwatch.functions.times import utc_hour_start
from tillwatch.operators import cleaning, quality, users
from tillwatch.operators.ledger import PaymentLedger
from tillwatch.schema import SOURCE_FIELDS
from tillwatch.sources.folders import checkpoint, materialize
from tillwatch.sources.store import Store, Table
from tillwatch.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    deduplicate_stream,
    for_each_batch,
    start,
)


def start_feed_ingestion(
    raw_df: DataFrame, ledger: PaymentLedger, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a stream that merges each micro-batch of raw rows into the ledger."""
    return for_each_batch(raw_df, ledger.merge, ledger.store.root, trigger)


class Quarantine:
    """Append-only sink for raw rows that fail validation."""

    def __init__(self, raw_df: DataFrame, root: str):
        self._faulty = quality.find_invalid_records(raw_df)
        self._root = root

    def start(self, trigger: Mapping = AVAILABLE_NOW_TRIGGER) -> StreamingQuery:
        """Start the stream. Spark's file sink guarantees exactly-once appends."""
        writer = self._faulty.writeStream.format("parquet").option(
            "path", f"{self._root}/records"
        )
        return start(self._faulty.sparkSession, writer, self._root, trigger)

    def records(self) -> DataFrame:
        """Return all quarantined records, with their raw fields and `faulty_fields`."""
        reader = self._faulty.sparkSession.read.schema(self._faulty.schema)
        return reader.parquet(f"{self._root}/records")


def _deduplicate_valid_rows(raw_df: DataFrame, text_column: str) -> DataFrame:
    """Return deduplicated valid rows with timestamp, amount, label and normalized `text_column`."""
    hashed_df = raw_df.withColumn("content", fingerprint(*SOURCE_FIELDS))
    valid_df, _ = cleaning.split_rejects(
        cleaning.drop_null_timestamps(cleaning.cast_fields(hashed_df))
    )
    text = nullif(normalize_text(text_column), lit("")).alias(text_column)
    payments_df = valid_df.select(
        "content", text, "tx_timestamp", "transaction_amount", "fraud_label"
    )
    return deduplicate_stream(payments_df, ["content", text_column]).drop("content")


class HourlyMonitor:
    """Aggregates payment and fraud metrics by event-time hour and device type."""

    _KEYS = ["hour_start", "device_type"]

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(
            spark, root, {"hours": Table(keys=self._KEYS, lookup=self._KEYS)}
        )

    def start(
        self, raw_df: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a stream that adds each micro-batch to the stored hourly aggregates."""
        payments_df = _deduplicate_valid_rows(raw_df, "device_type")
        return for_each_batch(
            payments_df, self._add, self.store.root, trigger, mode="update"
        )

    def hours(self) -> DataFrame:
        """Return the current hourly metrics."""
        return self.store.read("hours").selectExpr(
            *self._KEYS, "n", "frauds", "frauds / n AS fraud_rate", "total_amount"
        )

    def _add(self, load_name: str, payments_df: DataFrame) -> None:
        payment_metrics_df = payments_df.select(
            utc_hour_start(col("tx_timestamp")).alias("hour_start"),
            "device_type",
            *users.single_payment_figures(),
        )
        # A replayed batch must still be evaluated so that Spark commits its streaming state.
        hourly_df = materialize(sum_by_key(self._KEYS, [payment_metrics_df]))
        if load_name in self.store.loads:
            return
        if self.store.loads:
            stored_df = self.store.read("hours", matching=hourly_df)
            hourly_df = sum_by_key(self._KEYS, [hourly_df, stored_df])
        self.store.commit(load_name, {"hours": hourly_df})


class BurstMonitor:
    """Detects bursts of rapid payments by sessionizing each account's activity.

    Short sessions are stored too, since late data may extend or merge them. Spark's session windows
    would require a watermark, and would send all rows of a hot account to a single task.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = users.BURST_GAP_SECONDS
    ):
        runs_table = Table(
            keys=["user_id", "started_at"], live="n > 0", lookup=["user_id"]
        )
        self.store = Store(spark, root, {"runs": runs_table})
        self._gap_seconds = gap_seconds

    def start(
        self, raw_df: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a stream that merges each micro-batch into the stored sessions."""
        payments_df = _deduplicate_valid_rows(raw_df, "user_id").filter(
            col("user_id").isNotNull()
        )
        return for_each_batch(
            payments_df, self._merge, self.store.root, trigger, mode="update"
        )

    def bursts(self, min_payments: int = 3) -> DataFrame:
        """Return the sessions with at least `min_payments` payments."""
        return self.store.read("runs").filter(col("n") >= min_payments)

    def _merge(self, load_name: str, payments_df: DataFrame) -> None:
        # A replayed batch must still be evaluated so that Spark commits its streaming state.
        spans_df = materialize(users.payment_spans(payments_df, self._gap_seconds))
        if load_name in self.store.loads:
            return
        if not self.store.loads:
            self.store.commit(
                load_name, {"runs": users.merge_spans(spans_df, self._gap_seconds)}
            )
            return
        stored_df = checkpoint(self.store.read("runs", matching=spans_df))
        merged_df = users.merge_spans(
            stored_df.unionByName(spans_df), self._gap_seconds
        )
        join_keys = ["user_id", "started_at"]
        previous_df = stored_df.select(*join_keys, col("n").alias("stored_n"))
        # A stored session merged into an earlier one gets a null count, which acts as a tombstone.
        changes_df = merged_df.join(previous_df, join_keys, "full").filter(
            ~col("n").eqNullSafe(col("stored_n"))
        )
        self.store.commit(load_name, {"runs": changes_df.drop("stored_n")})
