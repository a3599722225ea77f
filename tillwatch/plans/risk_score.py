"""Evaluation of the source system's risk score, which serves as the baseline for any model."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import metrics
from tillwatch.sources.tables import read_history

_SCORE_COLUMN = "risk_score"


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score's exact ROC AUC, overall and per location, device and card type."""
    segment_columns = ["tx_location", "device_type", "card_type"]
    return metrics.roc_auc_by_segment(
        read_history(spark, data_dir), _SCORE_COLUMN, segment_columns
    )


def risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, classifying risk scores above 0.5 as fraud."""
    return metrics.confusion_matrix(
        metrics.with_prediction(read_history(spark, data_dir), _SCORE_COLUMN)
    )


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1, classifying risk scores above 0.5 as fraud."""
    predictions = metrics.with_prediction(read_history(spark, data_dir), _SCORE_COLUMN)
    return metrics.classification_report(predictions)


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at each risk score threshold."""
    return metrics.threshold_curve(read_history(spark, data_dir), _SCORE_COLUMN)


def risk_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score's calibration and lift by decile."""
    return metrics.score_deciles(read_history(spark, data_dir), _SCORE_COLUMN)
