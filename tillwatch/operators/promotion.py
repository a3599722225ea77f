"""Champion/challenger retraining and model promotion on new and corrected payments."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tillwatch.frames import create_local_df, union_all
from tillwatch.operators import features, metrics
from tillwatch.operators.forest import COMPACT, ForestSettings, FraudForest
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import materialize

_REPORT_SCHEMA = """model_name string, train_rows bigint, train_frauds bigint, test_rows bigint,
    test_frauds bigint, roc_auc double, is_serving boolean"""


def current_payments(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `history` and return model features for each ID's latest version.

    `is_new` marks IDs that are not in `history`.
    """
    join_keys = ["transaction_id"]
    latest_history, latest_updates = (
        top_n_per_key(df.dropna(subset=join_keys), join_keys, [desc("row_seq")])
        for df in (history, updates)
    )
    existing_ids = latest_history.select(*join_keys, lit(False).alias("is_new"))
    versions = [
        latest_history.join(latest_updates, join_keys, "left_anti").withColumn(
            "is_new", lit(False)
        ),
        latest_updates.join(existing_ids, join_keys, "left").fillna({"is_new": True}),
    ]
    return features.model_features(union_all(versions), "is_new")


def retrain_and_promote(
    history: DataFrame,
    updates: DataFrame,
    model_dir: str,
    settings: ForestSettings = COMPACT,
) -> DataFrame:
    """Train a champion on `history` and a challenger on current payments, and serve the better one.

    Both are evaluated on a 20% holdout of the new payments, no version of which is in either
    training set. The challenger replaces the champion in `model_dir` only if its ROC AUC is higher.
    """
    spark = history.sparkSession
    history_features = features.model_features(history)
    current_df = materialize(current_payments(history, updates))
    split_df = features.stratified_split(
        current_df.filter("is_new"), seed=settings.seed
    )
    test_df = split_df.filter("is_test")
    train_df = current_df.filter("NOT is_new").union(
        split_df.filter("NOT is_test").drop("is_test")
    )

    champion, challenger = run_concurrently(
        spark,
        [partial(FraudForest.fit, df, settings) for df in (history_features, train_df)],
    )
    champion.save(spark, model_dir)

    def evaluate_auc(model: FraudForest) -> float | None:
        auc_row = metrics.roc_auc(model.score(test_df), "fraud_probability").first()
        return auc_row and auc_row.roc_auc

    def count_rows_and_frauds(df: DataFrame) -> tuple[int, int]:
        class_counts = features.class_sizes(df)
        return sum(class_counts.values()), class_counts.get(1, 0)

    models = FraudForest.load(spark, model_dir), challenger
    champion_auc, challenger_auc = run_concurrently(
        spark, [partial(evaluate_auc, model) for model in models]
    )
    is_promoted = champion_auc is not None and challenger_auc > champion_auc
    if is_promoted:
        challenger.save(spark, model_dir)
    test_counts = count_rows_and_frauds(test_df)
    report_rows = [
        (
            "champion",
            *count_rows_and_frauds(history_features),
            *test_counts,
            champion_auc,
            not is_promoted,
        ),
        (
            "challenger",
            *count_rows_and_frauds(train_df),
            *test_counts,
            challenger_auc,
            is_promoted,
        ),
    ]
    return create_local_df(spark, report_rows, _REPORT_SCHEMA)
