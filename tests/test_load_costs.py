"""Tests for how often loads and merges scan their input and store. All payments are synthetic."""

import pandas as pd
import pytest
from pyspark.sql.functions import broadcast, count, expr

from tests.support import (
    assert_same_table,
    make_raw_df,
    measure_rows_read,
    collect_sorted,
)
from tillwatch.frames import create_local_df, union_all
from tillwatch.operators import cleaning
from tillwatch.operators.embeddings import FeatureScaler
from tillwatch.operators.graph import VERTEX_COLUMNS
from tillwatch.operators.ledger import PaymentLedger, PaymentLedgerWithUsers
from tillwatch.sources.folders import scratch_step
from tillwatch.sources.store import Store, Table


def replicate_payment(payment, start: int, end: int, **exprs: str):
    """Replicate a payment with unique IDs. `exprs` are SQL expressions over the copy index `id`."""
    exprs = {"row_seq": "id", "transaction_id": "concat('t', id)"} | exprs
    copies = payment.sparkSession.range(start, end, numPartitions=2).crossJoin(
        broadcast(payment)
    )
    return copies.withColumns({name: expr(sql) for name, sql in exprs.items()}).drop(
        "id"
    )


def load(store, payments, scaler=None):
    scaler = scaler or FeatureScaler.fit(payments)
    store.load_once(scaler.standardize(payments), scaler)
    return store


def assert_stats_match_recount(store) -> None:
    graph = store.graph()
    joined = graph.entities.join(
        graph.with_properties(graph.links, "fraud_label"), VERTEX_COLUMNS, "left"
    )
    counts = joined.groupBy(VERTEX_COLUMNS).agg(
        count("transaction_id").alias("n"), expr("count_if(fraud_label = 1) AS frauds")
    )
    assert collect_sorted(store.figures().drop("fraud_rate")) == collect_sorted(counts)


@pytest.mark.parametrize("late_keys", [0, 5, 3_000])
def test_lookup_finds_keys_after_many_duplicates(spark, tmp_path, late_keys):
    store = Store(spark, str(tmp_path), {"names": Table(lookup=["id"])})
    names = spark.range(5_000).union(create_local_df(spark, [(None,)], "id bigint"))
    store.commit("first", {"names": names})
    keys_df = spark.range(-20_000, late_keys, numPartitions=1).selectExpr(
        "if(id < 0, NULL, id) id"
    )
    assert store.read("names", matching=keys_df).count() == late_keys + 1
    assert (
        late_keys
        < store.read("names", matching=keys_df, exact=False).count()
        < late_keys + 10
    )
    assert store.read("names", matching=keys_df.limit(0), exact=False).isEmpty()


def test_merging_large_batch_scans_stored_payments_once(spark, tmp_path):
    payment = make_raw_df(spark, {})
    ledger = PaymentLedgerWithUsers(spark, str(tmp_path))
    ledger.merge("first", replicate_payment(payment, 0, 50_000))
    upserts = replicate_payment(
        payment, 49_000, 51_500, row_seq="id + 1000", user_id="'U2'"
    )
    assert (
        50_000
        < measure_rows_read(spark, lambda: ledger.merge("second", upserts))
        < 1.5 * 50_000
    )
    totals = collect_sorted(ledger.users(), "user_id", "total_transactions")
    assert totals == [("u1", 49_000), ("u2", 2_500)]


def test_batch_is_written_in_bounded_ranges_without_sampling(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwatch.operators.skew.MAX_RANGE_ROWS", 50)
    ledger = PaymentLedger(spark, str(tmp_path))
    batch = replicate_payment(make_raw_df(spark, {}), 0, 200)
    with scratch_step(spark):
        assert measure_rows_read(spark, lambda: ledger.merge("first", batch)) <= 3 * 200
    hashes = [
        pd.read_parquet(path)["_locator"]
        for path in sorted(tmp_path.glob("clean/*/part-*"))
    ]
    assert len(hashes) == 4 and pd.concat(hashes).is_monotonic_increasing


def test_lookup_false_positives_do_not_affect_user_aggregates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwatch.sources.store.MAX_LISTED_KEYS", 0)
    monkeypatch.setattr("tillwatch.sources.store.possible_matches", lambda df, *_: df)
    first = make_raw_df(
        spark, {}, {"transaction_id": "bystander"}, {"transaction_id": None}
    )
    edge_cases = [
        {"user_id": None},
        {"transaction_id": "", "user_id": " ", "tx_location": None},
    ]
    second = make_raw_df(spark, *edge_cases, {"tx_timestamp": None}, first_seq=10)
    batches = [first.limit(0), first, second.union(second), first.limit(0)]
    ledger = PaymentLedgerWithUsers(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        with scratch_step(spark):
            ledger.merge(f"delivery-{batch_id}", batch)
    ledger.merge("empty, outside a stream", first.limit(0))
    expected = cleaning.clean_transactions(union_all(batches))
    assert_same_table(ledger.clean(), expected.clean)
    assert_same_table(ledger.rejects(), expected.rejects)
    assert_same_table(ledger.users(), expected.users)
