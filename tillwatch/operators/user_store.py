"""A persisted user summary, maintained incrementally from payment inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    floor,
    isnull,
    lit,
    log10,
    struct,
    when,
)

from tillwatch.frames import union_all
from tillwatch.operators import users
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.folders import checkpoint, materialize
from tillwatch.sources.store import Store, Table

# Payment columns needed to compute the user summary.
SUMMARY_INPUT_COLUMNS = ["user_id", "tx_location", "transaction_amount", "fraud_label"]

_AGGREGATE_KEYS = ["user_id", "tx_location", "magnitude"]
USER_TABLES = {
    "tallies": Table(keys=_AGGREGATE_KEYS, live="payments > 0", lookup=["user_id"]),
    "users": Table(keys=["user_id"], live="total_transactions > 0"),
}


def compute_user_changes(
    store: Store, added: DataFrame, removed: DataFrame
) -> dict[str, DataFrame]:
    """Compute the rows to upsert into the user tables for added and removed payments.

    Reads only the affected users' aggregates, never their payments. Amounts are bucketed by
    magnitude, so retracting an extreme amount leaves no floating-point error in the other sums.
    """
    signed_payments = union_all(
        df.select(*SUMMARY_INPUT_COLUMNS, lit(sign).alias("sign"))
        for df, sign in ((added, 1), (removed, -1))
    )
    bucketed = signed_payments.filter(col("user_id").isNotNull()).withColumn(
        "magnitude", floor(log10(F.abs("transaction_amount")) / 5)
    )
    changed = aggregates = materialize(
        users.tally(bucketed, _AGGREGATE_KEYS, col("sign"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in users.TALLY_SUMS]
    if store.loads:
        stored = store.read("tallies", matching=changed)
        aggregates = checkpoint(
            union_all([stored, changed.withColumn("changed", lit(True))])
            .groupBy(*_AGGREGATE_KEYS)
            .agg(*sum_exprs, bool_or("changed").alias("changed"))
        )
        changed = aggregates.filter("changed").drop("changed")
    normalized = aggregates.withColumn(
        "amount_sum", when(col("amounts") > 0, col("amount_sum"))
    )
    per_location = normalized.groupBy("user_id", "tx_location").agg(*sum_exprs)
    return {"tallies": changed, "users": users.summarize_tallies(per_location)}


class UserSummaryStore:
    """A user summary maintained incrementally from cleaned payments and their corrections."""

    def __init__(self, spark: SparkSession, root: str):
        payments_table = Table(keys=["transaction_id"], lookup=["transaction_id"])
        self.store = Store(spark, root, {"payments": payments_table, **USER_TABLES})

    def merge(self, load_id: str, payments: DataFrame, generation: int) -> bool:
        """Upsert cleaned payments. Return False (no-op) if this load is already committed.

        The latest version is chosen by feed `generation`, then by `row_seq`, so replaying rows
        is idempotent, even under a different load id.
        """
        if load_id in self.store.loads:
            return False
        version = struct(lit(generation).alias("generation"), "row_seq").alias(
            "version"
        )
        keyed_payments = payments.filter(col("transaction_id").isNotNull())
        latest = top_n_per_key(keyed_payments, ["transaction_id"], [desc("row_seq")])
        added = materialize(
            latest.select("transaction_id", version, *SUMMARY_INPUT_COLUMNS)
        )
        removed = added.limit(0)
        if self.store.loads:
            stored = self.store.read("payments", matching=added).select(
                "transaction_id",
                struct("version", *SUMMARY_INPUT_COLUMNS).alias("previous"),
            )
            upserts = checkpoint(
                added.join(stored, "transaction_id", "left").filter(
                    isnull("previous") | (col("version") > col("previous.version"))
                )
            )
            added = upserts.drop("previous")
            removed = upserts.select("previous.*")
        self.store.commit(
            load_id,
            {"payments": added, **compute_user_changes(self.store, added, removed)},
        )
        return True

    def users(self) -> DataFrame:
        """Return the summary for every user with at least one current payment."""
        return self.store.read("users")
