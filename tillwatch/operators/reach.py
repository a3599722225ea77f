"""Two-hop queries on the payment graph: from users through payments to attributes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sha2,
    to_json,
    try_divide,
    when,
)

from tillwatch.frames import sum_by_key
from tillwatch.functions.labels import fraud_amount, fraud_aggregates, is_fraud
from tillwatch.operators.graph import (
    ATTRIBUTE_LABELS,
    USER,
    VERTEX_COLUMNS,
    PaymentGraph,
)
from tillwatch.operators.skew import find_hot_keys, is_hot_key, lookup_join
from tillwatch.sources.folders import checkpoint, materialize


class _Reach(NamedTuple):
    """Attribute vertices reachable from each user through a transaction.

    A placeholder transaction ID is a hot key linking many users to many attributes. To avoid
    materialising that cross product, users with the same set of hot IDs form a *cohort*, whose
    reachable vertices are stored once.

    `members` maps `user_id` to `cohort`. `shared` holds the cohort, the vertex and `by_fraud`.
    `own` holds the vertices a user reaches through non-hot transactions: `is_new` and
    `by_new_fraud` flag reach and fraud reach that the user's cohort does not already cover.
    """

    members: DataFrame
    shared: DataFrame
    own: DataFrame


def _build_reach(graph: PaymentGraph, attribute_links: DataFrame) -> _Reach:
    user_links = graph.links_to(USER).select(
        "transaction_id", col("vertex_key").alias("user_id")
    )
    is_hot = is_hot_key(["transaction_id"], graph.busy_ids)
    by_fraud = bool_or(is_fraud()).alias("by_fraud")

    # The number of hot IDs is bounded, so each user's collected list is too.
    memberships = (
        user_links.filter(is_hot)
        .groupBy("user_id")
        .agg(array_sort(collect_list("transaction_id")).alias("ids"))
        .withColumn("cohort", sha2(to_json("ids"), 256))
    )
    cohort_reach = (
        memberships.select("cohort", "ids")
        .distinct()
        .select("cohort", explode("ids").alias("transaction_id"))
        .join(attribute_links.filter(is_hot), "transaction_id")
        .groupBy("cohort", *VERTEX_COLUMNS)
        .agg(by_fraud)
    )
    members = memberships.drop("ids")
    user_reach = (
        user_links.filter(~is_hot)
        .join(attribute_links.filter(~is_hot), "transaction_id")
        .groupBy("user_id", *VERTEX_COLUMNS)
        .agg(by_fraud)
    )
    if graph.busy_ids:
        members = materialize(members)
        cohort_reach = materialize(cohort_reach)
        user_reach = lookup_join(
            checkpoint(user_reach.join(members, "user_id", "left")),
            cohort_reach.withColumnRenamed("by_fraud", "shared_by_fraud"),
            ["cohort", *VERTEX_COLUMNS],
            "left",
        )
    else:
        user_reach = user_reach.withColumn("shared_by_fraud", lit(None).cast("boolean"))
    user_reach = user_reach.select(
        "user_id",
        *VERTEX_COLUMNS,
        isnull("shared_by_fraud").alias("is_new"),
        expr("by_fraud AND shared_by_fraud IS NOT TRUE").alias("by_new_fraud"),
    )
    return _Reach(members, cohort_reach, user_reach)


def compute_attribute_fraud_reach(graph: PaymentGraph) -> DataFrame:
    """Aggregate payments and frauds per attribute vertex, with distinct user counts for each."""
    links = checkpoint(
        graph.with_properties(
            graph.links_to(*ATTRIBUTE_LABELS), "fraud_label", "transaction_amount"
        )
    )
    reach = _build_reach(graph, links)
    n, frauds, _ = fraud_aggregates()
    cohort_sizes = reach.members.groupBy("cohort").count()
    attribute_stats = sum_by_key(
        VERTEX_COLUMNS,
        [
            graph.entities.filter(col("vertex_label") != USER),
            links.groupBy(VERTEX_COLUMNS).agg(
                n, frauds, fraud_amount().alias("fraud_amount")
            ),
            reach.own.groupBy(VERTEX_COLUMNS).agg(
                count_if("is_new").alias("users"),
                count_if("by_new_fraud").alias("fraud_users"),
            ),
            reach.shared.join(cohort_sizes, "cohort").select(
                *VERTEX_COLUMNS,
                col("count").alias("users"),
                when(col("by_fraud"), col("count")).alias("fraud_users"),
            ),
        ],
    )
    return attribute_stats.withColumn("fraud_rate", try_divide("frauds", "n")).select(
        *VERTEX_COLUMNS,
        "n",
        "frauds",
        "fraud_rate",
        "fraud_amount",
        "users",
        "fraud_users",
    )


def compute_user_location_exposure(graph: PaymentGraph) -> DataFrame:
    """Compute, for each user, the fraud rate of other users' payments at that user's locations.

    Avoids a user-to-user self-join by summing the totals of each user's locations and subtracting
    the user's own payments there.
    """
    links = checkpoint(graph.with_properties(graph.links_to("Location"), "fraud_label"))
    reach = _build_reach(graph, links)
    payment_count = count("*")
    fraud_count = count_if(is_fraud())
    location_totals = materialize(
        links.groupBy(VERTEX_COLUMNS).agg(
            payment_count.alias("peer_payments"), fraud_count.alias("peer_frauds")
        )
    )
    hot_locations = find_hot_keys(location_totals, VERTEX_COLUMNS, col("peer_payments"))

    def sum_location_totals(reach_df: DataFrame, group_key: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("peer_payments", "peer_frauds")]
        joined_df = lookup_join(
            reach_df, location_totals, VERTEX_COLUMNS, hot=hot_locations
        )
        return joined_df.groupBy(group_key).agg(count("*").alias("locations"), *sums)

    negated_counts = links.groupBy("transaction_id").agg(
        (-payment_count).alias("peer_payments"), (-fraud_count).alias("peer_frauds")
    )
    user_adjustments = lookup_join(
        graph.links_to(USER), negated_counts, ["transaction_id"], hot=graph.busy_ids
    )
    user_id = col("vertex_key").alias("user_id")
    partial_stats = [
        graph.entities.filter(col("vertex_label") == USER).select(user_id),
        sum_location_totals(reach.own.filter("is_new"), "user_id"),
        user_adjustments.select(user_id, "peer_payments", "peer_frauds"),
    ]
    if graph.busy_ids:
        cohort_totals = sum_location_totals(reach.shared, "cohort")
        partial_stats.append(
            lookup_join(reach.members, cohort_totals, ["cohort"]).drop("cohort")
        )
    user_stats = sum_by_key(["user_id"], partial_stats)
    return user_stats.withColumn("exposure", try_divide("peer_frauds", "peer_payments"))
