"""Incrementally maintain the clean and reject tables without reprocessing the whole feed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lead,
    lit,
    struct,
    when,
)

from tillwatch.frames import sum_by_key, union_all
from tillwatch.functions.parsing import missing_to_null
from tillwatch.operators import cleaning
from tillwatch.operators.skew import (
    HASH_RANGE_COLUMN,
    repartition_by_hash_range,
    null_safe_join,
)
from tillwatch.operators.user_store import (
    SUMMARY_INPUT_COLUMNS,
    USER_TABLES,
    compute_user_changes,
)
from tillwatch.sources.folders import checkpoint
from tillwatch.sources.store import Store, Table

_IS_NEWER = (
    "((tx_timestamp, row_seq) > (previous.tx_timestamp, previous.row_seq)) IS NOT FALSE"
)
_PAYMENT_TABLES = ("clean", "rejects")


class PaymentLedger:
    """Append-only clean and reject tables covering all deliveries so far.

    A version newer than the stored one is appended to `clean` or `rejects`. Its `replaces` column
    identifies the superseded row, which is filtered out of either table on read.
    """

    TABLES: Mapping[str, Table] = dict.fromkeys(
        _PAYMENT_TABLES, Table(lookup=["raw_id"])
    )
    # Columns a load needs from superseded versions, in addition to their timestamp and sequence.
    _LOOKED_UP: Sequence[str] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, self.TABLES)

    def merge(self, load_id: str, raw: DataFrame) -> bool:
        """Upsert a raw delivery. Skip it and return False if the load is already committed."""
        if load_id in self.store.loads:
            return False
        candidates, row_counts = self._offers(raw)
        self._commit(load_id, self._changes(candidates.filter(_IS_NEWER)), row_counts)
        return True

    def clean(self) -> DataFrame:
        """Return the current clean rows."""
        return cleaning.select_clean_columns(self._current("clean").drop("raw_id"))

    def rejects(self) -> DataFrame:
        """Return the payments whose latest version is invalid."""
        return self._current("rejects").drop("raw_id")

    def _versions(self, ids: DataFrame | None = None) -> DataFrame:
        """Return all accepted versions, optionally filtered by `ids` (false positives possible)."""
        return union_all(
            self.store.read(table, ids, exact=False).withColumn(
                "is_clean", lit(table == "clean")
            )
            for table in _PAYMENT_TABLES
        )

    def _replaced(self) -> DataFrame:
        """Return each superseded version's `row_seq` and the load that replaced it (`removed_in`)."""
        return (
            self._versions()
            .selectExpr("replaces AS row_seq", "added_in AS removed_in")
            .dropna()
        )

    def _current(self, table: str) -> DataFrame:
        current = self.store.read(table).join(self._replaced(), "row_seq", "left_anti")
        return current.drop("replaces", "added_in")

    def _offers(self, raw: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the latest incoming version of each payment, with the stored one as `previous`.

        The same pass counts the rows that will be appended to `clean` and to `rejects`.
        """
        join_keys = ["transaction_id"]
        incoming = cleaning.current_versions(raw.drop("delivery_date"))
        if self.store.loads:
            stored = self._versions(
                raw.select(missing_to_null("transaction_id").alias("raw_id"))
            )
            existing = cleaning.dedup_latest(
                stored.withColumn("transaction_id", col("raw_id"))
            )
        else:
            existing = incoming.limit(0).withColumn("is_clean", lit(False))
        previous = struct("tx_timestamp", "row_seq", "is_clean", *self._LOOKED_UP)
        existing = existing.select(*join_keys, previous.alias("previous"))
        observation = Observation()
        is_newer = expr(_IS_NEWER)
        is_invalid = cleaning.is_invalid()
        candidates = null_safe_join(incoming, existing, join_keys, "left").observe(
            observation,
            count_if(is_newer & ~is_invalid).alias("clean"),
            count_if(is_newer & is_invalid).alias("rejects"),
        )
        return checkpoint(candidates), observation.get

    def _commit(
        self,
        load_id: str,
        changes: dict[str, DataFrame],
        row_counts: Mapping[str, int],
        **metadata,
    ) -> None:
        """Commit a load. Its distinct ids hash uniformly, so range bounds need no sampling."""
        shuffle_partitions = int(
            self.store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = {
            table: repartition_by_hash_range(
                changes[table], ["raw_id"], row_count, shuffle_partitions
            ).drop(HASH_RANGE_COLUMN)
            for table, row_count in row_counts.items()
        }
        self.store.commit(load_id, changes | partitioned, list(partitioned), **metadata)

    def _changes(self, accepted: DataFrame) -> dict[str, DataFrame]:
        lineage = struct(
            col("transaction_id").alias("raw_id"),
            col("previous.row_seq").alias("replaces"),
            lit(len(self.store.loads)).alias("added_in"),
        )
        valid, rejects = cleaning.split_rejects(
            accepted.withColumn("lineage", lineage).drop("previous")
        )
        return {
            table: df.select("*", "lineage.*").drop("lineage")
            for table, df in (("clean", cleaning.enrich(valid)), ("rejects", rejects))
        }


class PaymentLedgerWithUsers(PaymentLedger):
    """A ledger that also updates the user summary as part of each load."""

    TABLES = {**PaymentLedger.TABLES, **USER_TABLES}
    _LOOKED_UP = SUMMARY_INPUT_COLUMNS

    def users(self) -> DataFrame:
        """Return the summary of every user with clean rows."""
        return self.store.read("users")

    def _changes(self, accepted: DataFrame) -> dict[str, DataFrame]:
        changes = super()._changes(accepted)
        superseded = accepted.filter("previous.is_clean").select("previous.*")
        return changes | compute_user_changes(self.store, changes["clean"], superseded)


class WeeklyLedger(PaymentLedger):
    """A ledger loaded by delivery week that can report its state as of the end of each week.

    A week may be redelivered with more rows, even after later weeks. `receipts` tracks the rows
    already ingested. `outranked` stores versions that were already superseded on arrival, since
    they still count towards the history of earlier weeks.
    """

    TABLES = {**PaymentLedger.TABLES, "receipts": Table(), "outranked": Table()}

    def merge_week(self, load_id: str, week_start: date, raw: DataFrame) -> bool:
        """Upsert a week's new rows. Skip them and return False if the load is already committed."""
        if load_id in self.store.loads:
            return False
        loaded_weeks = self.store.notes.get("weeks", [])
        if str(week_start) in loaded_weeks:
            ingested = self.store.read("receipts").filter(
                col("week_start") == week_start
            )
            raw = raw.join(ingested, "row_seq", "left_anti")
        candidates, row_counts = self._offers(raw)
        stale_versions = candidates.filter(f"NOT ({_IS_NEWER})").select(
            col("transaction_id").alias("raw_id"),
            "tx_timestamp",
            "row_seq",
            "transaction_amount",
            (~cleaning.is_invalid()).alias("is_clean"),
            lit(len(self.store.loads)).alias("added_in"),
        )
        receipts = raw.select("row_seq", lit(week_start).alias("week_start"))
        changes = self._changes(candidates.filter(_IS_NEWER))
        changes |= {"receipts": receipts, "outranked": stale_versions}
        self._commit(
            load_id, changes, row_counts, weeks=[*loaded_weeks, str(week_start)]
        )
        return True

    def weekly_history(self) -> DataFrame:
        """Return each week's delivered rows, clean rows added and removed, and closing totals."""
        weeks = lit(self.store.notes["weeks"]).cast("array<date>")
        week = col("week_start")
        is_clean = col("is_clean")
        version = struct("tx_timestamp", "row_seq")
        version_window = Window.partitionBy("raw_id").orderBy("since", version.desc())
        validity_intervals = (
            union_all([self._versions(), self.store.read("outranked")])
            .withColumn("since", get(weeks, "added_in"))
            .withColumn("was_current", version == F.max(version).over(version_window))
            .filter("was_current")
            .withColumn("until", lead("since").over(version_window))
            .groupBy("is_clean", "since", "until")
            .agg(count("*").alias("n"), F.sum("transaction_amount").alias("amount"))
        )
        is_active = (week >= col("since")) & coalesce(week < col("until"), lit(True))

        def metric_when(condition: Column, metric: str = "n") -> Column:
            return when(condition, col(metric))

        changes = validity_intervals.withColumn(
            "week_start", explode(array_distinct(weeks))
        ).select(
            week,
            metric_when(is_clean & (week == col("since"))).alias("clean_added"),
            metric_when(is_clean & (week == col("until"))).alias("clean_removed"),
            metric_when(is_clean & is_active).alias("clean_rows"),
            metric_when(~is_clean & is_active).alias("reject_rows"),
            metric_when(is_clean & is_active, "amount").alias("clean_amount"),
        )
        delivered = self.store.read("receipts").select(
            week, lit(1).alias("delivered_rows")
        )
        return sum_by_key(["week_start"], [delivered, changes]).filter(
            "delivered_rows > 0"
        )
