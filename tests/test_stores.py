"""Test stored tables: upserts, idempotent loads, interrupted loads and scratch storage."""

from unittest.mock import Mock

import pytest

from tests.support import (
    assert_same_table,
    measure_bytes_read,
    make_clean_df,
    make_raw_df,
    collect_sorted,
)
from tillwatch.frames import create_local_df, union_all
from tillwatch.operators import cleaning
from tillwatch.operators.ledger import PaymentLedgerWithUsers
from tillwatch.operators.skew import null_safe_join
from tillwatch.operators.user_store import UserSummaryStore
from tillwatch.session import run_concurrently, temporary_settings
from tillwatch.sources.folders import (
    checkpoint,
    exists,
    materialize,
    new_scratch_path,
    scratch_step,
)
from tillwatch.sources.store import Store, Table, derive_load_name

TABLES = {"counts": Table(keys=["name"], live="n > 0", lookup=["name"]), "log": Table()}


def counts(spark, *rows):
    return dict.fromkeys(TABLES, create_local_df(spark, rows, "name string, n int"))


def test_compaction_preserves_table_contents(spark, tmp_path):
    loads = [
        [("a", 1), (None, 1), ("b", 1)],
        [("a", 0), (None, 2)],
        [],
        [("c", 3)],
        [("b", 0)],
        [],
    ]
    for load_no, rows in enumerate(loads):
        store = Store(spark, str(tmp_path), TABLES, fold=2)
        store.commit(f"day/{load_no}", counts(spark, *rows))
    store = Store(spark, str(tmp_path), TABLES)
    assert store.loads == [f"day/{load_no}" for load_no in range(6)]
    assert collect_sorted(store.read("counts")) == [(None, 2), ("c", 3)]
    assert collect_sorted(store.versions("log").groupBy("load_no").count()) == [
        (3, 6),
        (5, 1),
    ]
    lookup_keys_df = create_local_df(spark, [(None,), ("b",)], "name string")
    assert collect_sorted(store.read("counts", matching=lookup_keys_df)) == [(None, 2)]


def test_writer_deletes_only_its_own_compacted_loads(spark, tmp_path):
    Store(spark, str(tmp_path), TABLES, fold=2).commit(
        "earlier run", counts(spark, ("a", 1))
    )
    store = Store(spark, str(tmp_path), TABLES, fold=2)
    for load_no in range(1, 4):
        store.commit(f"load {load_no}", counts(spark, ("a", 1)))
    assert sorted(path.name[-1] for path in tmp_path.glob("log/*")) == [
        "0",
        "1",
        "2",
        "3",
    ]
    for load_no in range(4, 6):
        store.commit(f"load {load_no}", counts(spark, ("a", 1)))
    assert sorted(path.name[-1] for path in tmp_path.glob("log/*")) == [
        "0",
        "3",
        "4",
        "5",
    ]
    assert store.read("log").count() == 6


def test_small_merge_avoids_full_scan_of_large_store(spark, tmp_path):
    summary = UserSummaryStore(spark, str(tmp_path))
    payments_df = spark.range(1_000_000).selectExpr(
        "id AS row_seq",
        "concat('t', id) AS transaction_id",
        "concat('u', id DIV 2) AS user_id",
        "'oslo' AS tx_location",
        "1D AS transaction_amount",
        "0 AS fraud_label",
    )
    summary.merge("history", payments_df, generation=0)
    updates_df = make_clean_df(
        spark, {"transaction_id": "t7", "user_id": "u9", "fraud_label": 1}
    )
    key_scan_df = summary.store.read("payments").selectExpr("max(transaction_id)")
    merge_bytes = measure_bytes_read(
        spark, lambda: summary.merge("updates", updates_df, generation=1)
    )
    assert 0 < merge_bytes < measure_bytes_read(spark, key_scan_df.collect) / 4
    changed_df = summary.users().where("total_transactions != 2")
    assert collect_sorted(changed_df, "user_id", "total_transactions") == [
        ("u3", 1),
        ("u9", 3),
    ]


def test_large_lookup_keeps_hot_key_spread_across_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path), {"links": Table(lookup=["name"])})
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS name"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.commit("first", {"links": skewed_df})
    matched_df = store.read("links", matching=spark.range(6_000).toDF("name"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = matched_df.selectExpr(
            "name", "spark_partition_id() AS task"
        ).toPandas()
    assert len(result) == 14_000 and result[result.name == 0].task.nunique() > 1


def test_load_name_depends_on_content_but_not_row_order(spark):
    def derive_name(*rows) -> str:
        return derive_load_name("updates", create_local_df(spark, rows, "a int, b int"))

    assert derive_name((1, None), (2, 3)) == derive_name((2, 3), (1, None))
    assert (
        len(
            {
                derive_name(),
                derive_name((1, None)),
                derive_name((None, 1)),
                derive_name((1, None), (1, None)),
            }
        )
        == 4
    )


def test_store_ignores_uncommitted_load_and_rejects_duplicate_commit(spark, tmp_path):
    Store(spark, str(tmp_path), TABLES).commit("first", counts(spark, ("a", 1)))
    Store(spark, str(tmp_path), TABLES).stage(counts(spark, ("lost", 9)))
    store = Store(spark, str(tmp_path), TABLES)
    assert collect_sorted(store.read("log")) == [("a", 1)]
    store.commit("second", counts(spark, ("b", 2)))
    assert collect_sorted(store.read("log")) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="already"):
        store.commit("first", counts(spark, ("a", 1)))


def test_ledger_matches_full_recompute_after_each_batch(spark, tmp_path):
    def make_version(tx_id, hour, **fields):
        return {
            "transaction_id": tx_id,
            "tx_timestamp": f"2024-01-01 {hour}:00:00",
            **fields,
        }

    initial_df = make_raw_df(
        spark,
        make_version("A", 10, transaction_amount="1e20"),
        make_version("B", 10, transaction_amount="0.1"),
        make_version("C", 10, card_age="-1"),
        make_version("D", 10, user_id="Leaver"),
        make_version(None, 10),
    )
    corrections_df = make_raw_df(
        spark,
        make_version("A", 12, transaction_amount="-1"),
        make_version("C", 10, user_id="U2"),
        make_version("D", 11, user_id="U2", tx_location="Oslo"),
        make_version("NA", 11),
        first_seq=10,
    )
    stale_and_replayed_df = make_raw_df(
        spark, make_version("A", 11), first_seq=20
    ).union(initial_df)
    batches = [initial_df, corrections_df, stale_and_replayed_df]
    for batch_no, batch_df in enumerate(batches, start=1):
        ledger = PaymentLedgerWithUsers(spark, str(tmp_path))
        assert ledger.merge(f"delivery-{batch_no}", batch_df)
        assert not ledger.merge(f"delivery-{batch_no}", batch_df)
        expected = cleaning.clean_transactions(union_all(batches[:batch_no]))
        assert_same_table(ledger.clean(), expected.clean)
        assert_same_table(ledger.rejects(), expected.rejects)
        assert_same_table(ledger.users(), expected.users)


def test_correction_reassigns_payment_and_is_idempotent(spark, tmp_path):
    summary = UserSummaryStore(spark, str(tmp_path))
    summary.merge("history", make_clean_df(spark, {}, first_seq=50), generation=0)
    updates_df = make_clean_df(
        spark, {"user_id": "u2", "tx_location": None, "fraud_label": 1}
    )
    for load_name in ("updates", "updates again"):
        assert summary.merge(load_name, updates_df, generation=1)
        assert collect_sorted(summary.users()) == [("u2", 1, 100, None, 1)]


@pytest.mark.parametrize("keep", [materialize, checkpoint])
def test_scratch_step_deletes_only_its_own_tables(spark, keep):
    outer_df = keep(spark.range(3))
    with scratch_step(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: keep(spark.range(3))])
        files = scoped_df.inputFiles()
    assert files and not any(exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")


def test_large_lookup_prefilters_stored_rows_before_shuffle(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path), {"links": Table(lookup=["name"])})
    store.commit("first", {"links": spark.range(50_000).toDF("name")})
    join_spy = Mock(wraps=null_safe_join)
    monkeypatch.setattr("tillwatch.sources.store.null_safe_join", join_spy)
    assert (
        store.read("links", matching=spark.range(3_000).toDF("name")).count() == 3_000
    )
    assert sum(call.args[0].count() for call in join_spy.call_args_list) < 3_100
