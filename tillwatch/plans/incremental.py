"""Batch jobs that update stored tables incrementally, without a full recompute."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tillwatch.frames import collect_bounded
from tillwatch.functions.times import week_start
from tillwatch.operators.ledger import WeeklyLedger
from tillwatch.operators.user_store import UserSummaryStore
from tillwatch.sources.folders import new_scratch_path
from tillwatch.sources.store import content_fingerprint, derive_load_name
from tillwatch.sources.tables import read_history, read_raw, read_updates

_MAX_WEEKS = 10_000


def merge_by_week(raw: DataFrame, ledger: WeeklyLedger) -> DataFrame:
    """Merge a feed by delivery week, skipping unchanged weeks, and return stats for all weeks."""
    weeks = raw.groupBy(week_start(col("delivery_date"))).agg(content_fingerprint(raw))
    for monday, fingerprint in sorted(
        collect_bounded(weeks, _MAX_WEEKS, "delivery weeks")
    ):
        batch_df = raw.filter(
            col("delivery_date").between(monday, date_add(lit(monday), 6))
        )
        ledger.merge_week(f"week-{monday}-{fingerprint}", monday, batch_df)
    if not ledger.store.loads:
        ledger.merge_week("empty", date.max, raw)
    return ledger.weekly_history()


def etl_incremental_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the raw feed into the stored clean and reject tables in weekly batches."""
    ledger = WeeklyLedger(spark, store_dir or new_scratch_path(spark, "ledger"))
    return merge_by_week(read_raw(spark, data_dir), ledger)


def user_summary_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a user summary built from the history, merge the updates, and return the result."""
    summary_store = UserSummaryStore(
        spark, store_dir or new_scratch_path(spark, "users")
    )
    history = read_history(spark, data_dir)
    updates = read_updates(spark, data_dir)
    summary_store.merge(derive_load_name("history", history), history, generation=0)
    summary_store.merge(derive_load_name("updates", updates), updates, generation=1)
    return summary_store.users()
