"""The payment graph, which links each transaction to its user and five attributes.

Every edge has a transaction at one end, so edges are stored as *links* of `transaction_id`,
`vertex_label` and `vertex_key`; the label determines the edge's type and direction.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillwatch.frames import create_local_df, union_all
from tillwatch.operators.embeddings import build_embedding
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.skew import (
    HASH_RANGE_COLUMN,
    estimate_hot_keys,
    repartition_by_hash_range,
    is_hot_key,
    lookup_join,
)
from tillwatch.schema import EMBEDDING_COLUMNS, require_columns


class Relation(NamedTuple):
    """The vertex label, source column and edge type of an entity linked to a transaction."""

    label: str
    column: str
    edge_type: str


TRANSACTION = "Transaction"
USER = "User"

# The vertex labels and edge types of the graph. Only MADE points towards the transaction.
RELATIONS = (
    Relation(USER, "user_id", "MADE"),
    Relation("Location", "tx_location", "AT"),
    Relation("DeviceType", "device_type", "USING_DEVICE"),
    Relation("MerchantCategory", "merchant_category", "IN_CATEGORY"),
    Relation("CardType", "card_type", "PAID_WITH"),
    Relation("AuthMethod", "authentication_method", "AUTHED_VIA"),
)
ATTRIBUTE_LABELS = [relation.label for relation in RELATIONS if relation.label != USER]

# Transaction vertex properties and their types. Integer casts truncate towards zero.
PROPERTIES = {
    "transaction_amount": "double",
    "amount_to_balance_ratio": "double",
    "risk_score": "double",
    "failed_transaction_count_7d": "bigint",
    "transaction_distance": "double",
    "card_age": "double",
    "tx_hour": "bigint",
    "is_weekend": "bigint",
    "fraud_label": "int",
}

VERTEX_COLUMNS = ["vertex_label", "vertex_key"]
SOURCE_COLUMNS = [
    "row_seq",
    "transaction_id",
    *(r.column for r in RELATIONS),
    *PROPERTIES,
]

_ID_HASH = "_id_hash"


def transaction_nodes(payments: DataFrame, *partition_cols: str) -> DataFrame:
    """Return one vertex per transaction id, with the properties and `row_seq` of its latest row.

    Standardized payments also get an `embedding`. If the input is already partitioned by columns
    derived from the id, pass them as `partition_cols` to avoid a shuffle.
    """
    properties = [
        col(name).try_cast(dtype).alias(name) for name, dtype in PROPERTIES.items()
    ]
    if EMBEDDING_COLUMNS[0] in payments.columns:
        properties.append(build_embedding().alias("embedding"))
    payments_with_id = payments.filter(col("transaction_id").isNotNull())
    versions = payments_with_id.select(
        *partition_cols, "transaction_id", "row_seq", *properties
    )
    latest = top_n_per_key(
        versions, [*partition_cols, "transaction_id"], [desc("row_seq")]
    )
    return latest.drop(*partition_cols)


def _explode_entity_references(
    payments: DataFrame, *extra_cols: str, in_one_pass: bool = True
) -> DataFrame:
    """Return one row per non-null user or attribute referenced by each payment."""
    if in_one_pass:
        # Unlike `unpivot`, a generator preserves Spark's partitioning information.
        entity_structs = [
            struct(lit(label).alias("vertex_label"), col(column).alias("vertex_key"))
            for label, column, _ in RELATIONS
        ]
        references = payments.select(
            *extra_cols, "transaction_id", inline(array(*entity_structs))
        )
        return references.dropna(subset="vertex_key")
    return union_all(
        payments.filter(col(column).isNotNull()).select(
            "transaction_id",
            lit(label).alias("vertex_label"),
            col(column).alias("vertex_key"),
        )
        for label, column, _ in RELATIONS
    )


def _distinct_links(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct links of payments partitioned by `repartition_by_hash_range`.

    `_rows` is an upper bound on the number of rows that share an id. A unique id cannot produce
    duplicate links, so only rows with `_rows > 1` are deduplicated.
    """
    deduplicated = (
        _explode_entity_references(
            payments.filter("_rows > 1"), HASH_RANGE_COLUMN, *extra_cols
        )
        .distinct()
        .drop(HASH_RANGE_COLUMN)
    )
    return _explode_entity_references(payments.filter("_rows = 1"), *extra_cols).union(
        deduplicated
    )


def _labelled_links(partitioned: DataFrame) -> DataFrame:
    """Return distinct links with each id's latest `fraud_label`. Count and label share one sort."""
    id_window = (
        Window.partitionBy(_ID_HASH, HASH_RANGE_COLUMN, "transaction_id")
        .orderBy(desc("row_seq"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    label = first(col("fraud_label").try_cast(PROPERTIES["fraud_label"]))
    window_cols = {
        "_rows": count("*").over(id_window),
        "fraud_label": label.over(id_window),
    }
    return _distinct_links(partitioned.withColumns(window_cols), "fraud_label")


def _transactions_and_links(
    payments_with_id: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build transactions, links and labelled links by id hash range, handling hot ids separately.

    Each payment is shuffled before it is exploded into six links. A hot id would skew its range,
    so its rows are reduced map-side and distributed by link instead.

    Rows are sorted by the id's hash, which is faster than sorting ids with a common prefix.
    """
    key = ["transaction_id"]
    hot_keys = estimate_hot_keys(payments_with_id, key)
    partitioned = repartition_by_hash_range(
        payments_with_id.filter(~is_hot_key(key, hot_keys)), key, row_count
    )
    partitioned = partitioned.withColumn(_ID_HASH, xxhash64(*key))
    transactions = transaction_nodes(partitioned, _ID_HASH, HASH_RANGE_COLUMN)
    hash_window = Window.partitionBy(_ID_HASH, HASH_RANGE_COLUMN)
    links = _distinct_links(
        partitioned.withColumn("_rows", count("*").over(hash_window))
    )
    labelled = _labelled_links(partitioned)
    if not hot_keys:
        return transactions, links, labelled
    hot_rows = payments_with_id.filter(is_hot_key(key, hot_keys))
    hot_nodes = transaction_nodes(hot_rows)
    hot_links = _explode_entity_references(hot_rows).distinct()
    hot_labelled = hot_links.join(broadcast(hot_nodes.select(*key, "fraud_label")), key)
    return (
        transactions.union(hot_nodes),
        links.union(hot_links),
        labelled.unionByName(hot_labelled),
    )


def edge_type() -> Column:
    """Map a link's `vertex_label` to its edge type."""
    cases = " ".join(
        f"WHEN '{label}' THEN '{type_name}'" for label, _, type_name in RELATIONS
    )
    return expr(f"CASE vertex_label {cases} END")


@dataclass(frozen=True)
class PaymentGraph:
    """Transaction vertices, all other vertices (`entities`), and the links between the two.

    `id_source` is any table that is cheap to scan and has the same transaction id distribution as
    the links. A graph built in one pass also has `labelled_links`: its links with their
    transaction's `fraud_label`, attached without a shuffle join.
    """

    transactions: DataFrame
    entities: DataFrame
    links: DataFrame
    id_source: DataFrame
    labelled_links: DataFrame | None = None

    @classmethod
    def from_payments(
        cls,
        payments: DataFrame,
        in_one_pass: bool = False,
        row_count: int | None = None,
    ) -> Self:
        """Build the graph from clean payments.

        Rows that share an id become one vertex with all their edges. A null key omits only that
        vertex and its edges. By default, each label's links come from a scan of just its column.
        Use `in_one_pass` when all labels are needed; it also bounds the number of payments per
        task regardless of table size. This requires counting the payments with a non-null id,
        unless the caller supplies that `row_count`.
        """
        require_columns(payments, SOURCE_COLUMNS, "the payment table")
        references = _explode_entity_references(payments, in_one_pass=in_one_pass)
        entities = references.select(VERTEX_COLUMNS).distinct()
        labelled = None
        has_id = col("transaction_id").isNotNull()
        if in_one_pass:
            row_count = (
                payments.filter(has_id).count() if row_count is None else row_count
            )
            transactions, links, labelled = _transactions_and_links(
                payments.filter(has_id), row_count
            )
        else:
            transactions = transaction_nodes(payments)
            links = references.filter(has_id).distinct()
        return cls(transactions, entities, links, payments.filter(has_id), labelled)

    @cached_property
    def busy_ids(self) -> list[int]:
        """Hot transaction ids, such as a placeholder shared by many users."""
        return estimate_hot_keys(self.id_source, ["transaction_id"])

    def vertices(self) -> DataFrame:
        """Return all vertices, identified by label and key."""
        transactions = self.transactions.select(
            lit(TRANSACTION).alias("vertex_label"),
            col("transaction_id").alias("vertex_key"),
        )
        return transactions.unionByName(self.entities)

    def edges(self) -> DataFrame:
        """Return the links as directed, typed edges."""
        is_incoming = col("vertex_label") == USER
        entity = struct(
            col("vertex_label").alias("label"), col("vertex_key").alias("key")
        )
        payment = struct(
            lit(TRANSACTION).alias("label"), col("transaction_id").alias("key")
        )
        source = when(is_incoming, entity).otherwise(payment)
        target = when(is_incoming, payment).otherwise(entity)
        return self.links.select(
            source["label"].alias("src_label"),
            source["key"].alias("src_key"),
            edge_type().alias("edge_type"),
            target["label"].alias("dst_label"),
            target["key"].alias("dst_key"),
        )

    def links_to(self, *labels: str) -> DataFrame:
        """Return the links to vertices with any of the given labels."""
        return self.links.filter(col("vertex_label").isin(*labels))

    def with_properties(self, links: DataFrame, *properties: str) -> DataFrame:
        """Join the given transaction properties onto each link."""
        nodes = self.transactions.select("transaction_id", *properties)
        return lookup_join(links, nodes, ["transaction_id"], hot=self.busy_ids)

    def degrees(self) -> DataFrame:
        """Return the degree of every vertex."""
        endpoints = [
            self.links.select(VERTEX_COLUMNS),
            self.links.select(
                lit(TRANSACTION).alias("vertex_label"),
                col("transaction_id").alias("vertex_key"),
            ),
        ]
        incident_edges = union_all(endpoints).withColumn("edge", lit(True))
        return (
            union_all([incident_edges, self.vertices()])
            .groupBy(VERTEX_COLUMNS)
            .agg(count("edge").alias("degree"))
        )

    def census(self) -> DataFrame:
        """Count vertices by label and edges by type as `kind`, `name` and `n`, including zeros."""
        zero_counts = [("vertex", TRANSACTION, 0)]
        for relation in RELATIONS:
            zero_counts += [
                ("vertex", relation.label, 0),
                ("edge", relation.edge_type, 0),
            ]
        vertex_counts = self.vertices().groupBy("vertex_label").count()
        edge_counts = self.links.groupBy("vertex_label").count()
        return (
            create_local_df(
                self.links.sparkSession,
                zero_counts,
                "kind string, name string, n bigint",
            )
            .union(vertex_counts.select(lit("vertex"), "vertex_label", "count"))
            .union(edge_counts.select(lit("edge"), edge_type(), "count"))
            .groupBy("kind", "name")
            .agg(F.sum("n").alias("n"))
        )
