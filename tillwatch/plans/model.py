"""Jobs that train, evaluate and apply the fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.frames import union_all
from tillwatch.functions.times import week_start
from tillwatch.operators import (
    cleaning,
    encoding,
    explanations,
    features,
    metrics,
    validation,
)
from tillwatch.operators.forest import COMPACT, ForestSettings, FraudForest
from tillwatch.operators.promotion import retrain_and_promote
from tillwatch.schema import MODEL_FEATURES
from tillwatch.sources.csv_tables import write_tables
from tillwatch.sources.folders import (
    checkpoint,
    new_scratch_path,
    repartition_for_parallelism,
)
from tillwatch.sources.tables import (
    read_distinct_updates,
    read_history,
    read_raw,
    read_updates,
)


def run_model(
    payments: DataFrame, output_dir: str, settings: ForestSettings = ForestSettings()
) -> dict[str, DataFrame]:
    """Train a forest, evaluate it on a holdout set, and write and return the report tables."""
    holdout = validation.Holdout.run(features.model_features(payments), settings)
    importances = holdout.forest.importances(payments.sparkSession)
    return write_tables(
        {
            "evaluation": holdout.evaluation(),
            "confusion_matrix": metrics.confusion_matrix(holdout.tested),
            "classification_report": metrics.classification_report(holdout.tested),
            "top_importances": explanations.top_importances(importances),
            "grouped_importances": explanations.grouped_importances(importances),
        },
        output_dir,
    )


def _read_labelled_history(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return features.model_features(read_history(spark, data_dir), *extra_columns)


def _split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_split(_read_labelled_history(spark, data_dir))


def _compute_full_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return FraudForest.fit(
        _split_history(spark, data_dir).filter("NOT is_test")
    ).importances(spark)


def save_history_forest(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Train a compact forest on the whole history and save it."""
    FraudForest.fit(_read_labelled_history(spark, data_dir), COMPACT).save(
        spark, model_dir
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 model features and the label for each labelled historical payment."""
    return _read_labelled_history(spark, data_dir)


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the updates using feature indices fitted on the history."""
    feature_indices = encoding.learn_slots(read_history(spark, data_dir))
    updates = checkpoint(read_distinct_updates(spark, data_dir, MODEL_FEATURES))
    return encoding.encode_features(updates, feature_indices)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment for each labelled payment."""
    return _split_history(spark, data_dir).select("row_seq", "fraud_label", "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balancing weight of each class in the training set."""
    return features.class_weights(_split_history(spark, data_dir).filter("NOT is_test"))


def forest_train_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate the model on the history and return per-class metrics."""
    report_dir = output_dir or new_scratch_path(spark, "model")
    return run_model(read_history(spark, data_dir), report_dir)["evaluation"]


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled payments, with the full forest's predictions for the holdout set."""
    holdout = validation.Holdout.run(
        _read_labelled_history(spark, data_dir, "transaction_id")
    )
    return union_all([holdout.training, holdout.tested]).drop(*MODEL_FEATURES)


def forest_top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full forest's top 20 encoded features by importance."""
    return explanations.top_importances(_compute_full_importances(spark, data_dir))


def forest_grouped_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full forest's feature importances for each of the 14 source columns."""
    return explanations.grouped_importances(_compute_full_importances(spark, data_dir))


def forest_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a forest, reload it to score the updates, and write the scores to Parquet."""
    model_dir = output_dir or new_scratch_path(spark, "model")
    save_history_forest(spark, data_dir, model_dir)
    columns = ["transaction_id", "fraud_label", *MODEL_FEATURES]
    updates = repartition_for_parallelism(
        read_distinct_updates(spark, data_dir, columns)
    )
    scores = FraudForest.load(spark, model_dir).score(updates).drop(*MODEL_FEATURES)
    scores.write.mode("overwrite").parquet(f"{model_dir}/scores")
    return spark.read.schema(scores.schema).parquet(f"{model_dir}/scores")


def forest_retrain_promote(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Retrain with the updates and promote the new forest if it performs better on unseen data."""
    history = read_history(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return retrain_and_promote(
        history, updates, model_dir or new_scratch_path(spark, "model")
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC for three leaf sizes across three stratified folds, and the best size."""
    return validation.cross_validate(_read_labelled_history(spark, data_dir))


def forest_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the feed's first four weeks and backtest against two baselines on later weeks."""
    clean = cleaning.clean_payments(read_raw(spark, data_dir))
    weekly = clean.withColumn("week_start", week_start(col("delivery_date")))
    return validation.backtest(
        features.model_features(weekly, "week_start", "risk_score")
    )


def forest_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's permutation importance on the holdout set."""
    split = _split_history(spark, data_dir)
    forest = FraudForest.fit(split.filter("NOT is_test"), COMPACT)
    return explanations.permutation_importance(forest, split.filter("is_test"))


def forest_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns raised each flagged update's fraud probability, and by how much."""
    forest = FraudForest.fit(_read_labelled_history(spark, data_dir), COMPACT)
    updates = read_distinct_updates(
        spark, data_dir, ["transaction_id", *MODEL_FEATURES]
    )
    return explanations.alert_reasons(forest, updates)
