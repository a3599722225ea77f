"""Evaluation metrics for fraud scores and predictions, computed exactly without binning.

Only rows with a `fraud_label` of 0 or 1 and a non-null score or prediction are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    try_divide,
)

from tillwatch.frames import aggregate_to_rows
from tillwatch.functions.labels import (
    fraud_amount,
    fraud_aggregates,
    is_fraud,
    is_labelled,
)
from tillwatch.operators.ranking import with_row_index, with_running_sums

CLASSES = (0, 1)
ALERT_THRESHOLD = 0.5


def _filter_scored_rows(df: DataFrame, score_col: str) -> DataFrame:
    return df.filter(is_labelled() & col(score_col).isNotNull())


def _class_counts() -> list[Column]:
    return [
        count_if(is_fraud()).alias("frauds"),
        count_if(~is_fraud()).alias("non_frauds"),
    ]


def with_prediction(
    df: DataFrame, score_col: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Add `predicted_label`: 1 where the score is above the threshold, else 0."""
    return df.withColumn("predicted_label", (col(score_col) > threshold).cast("int"))


def roc_auc(df: DataFrame, score_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `frauds`, `non_frauds` and ROC AUC per group. `keys` must be non-null.

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties
    counting as half. It is computed from a cumulative count over the distinct scores, and is null
    if either class is absent.
    """
    score_counts = (
        _filter_scored_rows(df, score_col)
        .groupBy(*keys, score_col)
        .agg(*_class_counts())
    )
    non_frauds_below = col("non_frauds_so_far") - col("non_frauds") / 2
    frauds, non_frauds = (
        coalesce(F.sum(name), lit(0)) for name in ("frauds", "non_frauds")
    )
    auc = try_divide(
        F.sum(col("frauds") * non_frauds_below), frauds.cast("double") * non_frauds
    )
    return (
        with_running_sums(score_counts, keys, [score_col], ["non_frauds"])
        .groupBy(*keys)
        .agg(
            frauds.alias("frauds"), non_frauds.alias("non_frauds"), auc.alias("roc_auc")
        )
    )


def roc_auc_by_segment(
    df: DataFrame, score_col: str, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute `roc_auc` overall and for each non-null value of each column in `segment_cols`."""
    segment_keys = ["segment_column", "segment"]
    segmented_df = (
        _filter_scored_rows(df, score_col)
        .withColumn("all", lit("all"))
        .unpivot(["fraud_label", score_col], ["all", *segment_cols], *segment_keys)
        .filter(col("segment").isNotNull())
    )
    auc_df = roc_auc(segmented_df, score_col, segment_keys)
    is_overall = col("segment_column") == "all"
    # A global aggregation produces the overall row even when the input is empty.
    overall_df = auc_df.filter(is_overall).agg(
        *(lit("all").alias(name) for name in segment_keys),
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("frauds", "non_frauds")
        ),
        F.max("roc_auc").alias("roc_auc"),
    )
    return overall_df.unionByName(auc_df.filter(~is_overall))


def threshold_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Compute classification metrics using each distinct score as an inclusive threshold."""
    score_counts = (
        _filter_scored_rows(df, score_col)
        .groupBy(col(score_col).alias("threshold"))
        .agg(*_class_counts(), fraud_amount().alias("amount"))
    )
    true_positives = col("frauds_so_far")
    false_positives = col("non_frauds_so_far")
    sum_cols = ["frauds", "non_frauds", "amount"]
    return with_running_sums(score_counts, [], [desc("threshold")], sum_cols).select(
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision_score"),
        try_divide(true_positives, "frauds_total").alias("recall_score"),
        try_divide(false_positives, "non_frauds_total").alias("false_positive_rate"),
        col("amount_so_far").alias("caught_amount"),
    )


def score_deciles(df: DataFrame, score_col: str) -> DataFrame:
    """Compute calibration and lift per decile, highest scores first. `row_seq` breaks ties."""
    scored_df = _filter_scored_rows(df, score_col).select(
        "row_seq", "fraud_label", score_col
    )
    row_count = max(scored_df.count(), 1)
    n, frauds, fraud_rate = fraud_aggregates()
    deciles = (
        with_row_index(scored_df, [desc(score_col), "row_seq"])
        .groupBy(expr(f"int(10 * position div {row_count} + 1)").alias("decile"))
        .agg(
            n,
            F.min(score_col).alias("min_score"),
            avg(score_col).alias("mean_score"),
            F.max(score_col).alias("max_score"),
            frauds,
            fraud_rate,
        )
    )
    # An unpartitioned window is safe here: there are at most ten rows.
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("frauds").over(running_window), F.sum("frauds").over(full_window)
    )
    return deciles.withColumn("captured_share", share)


def _confusion_count(actual: int, predicted: int) -> Column:
    """Return an aggregate expression counting rows with the given actual and predicted labels."""
    return count_if(
        (col("fraud_label") == actual) & (col("predicted_label") == predicted)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows for all four (`fraud_label`, `predicted_label`) pairs, including zero counts."""
    return aggregate_to_rows(
        predictions,
        [
            {
                "fraud_label": lit(a),
                "predicted_label": lit(p),
                "n": _confusion_count(a, p),
            }
            for a in CLASSES
            for p in CLASSES
        ],
    )


def classification_report(predictions: DataFrame, digits: int | None = 4) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages.

    Ratios with a zero denominator are 0. Metrics are rounded to `digits` decimal places unless
    `digits` is None.
    """
    metric_cols = ["precision_score", "recall_score", "f1_score"]
    report_rows = {}
    for label in CLASSES:
        tp = _confusion_count(label, label)
        support = tp + _confusion_count(label, 1 - label)
        predicted_count = tp + _confusion_count(1 - label, label)
        report_rows[str(label)] = {
            "precision_score": _safe_divide(tp, predicted_count),
            "recall_score": _safe_divide(tp, support),
            "f1_score": _safe_divide(2 * tp, support + predicted_count),
            "support": support,
        }
    non_fraud = report_rows["0"]
    fraud = report_rows["1"]
    total = non_fraud["support"] + fraud["support"]
    summary_rows = {
        "accuracy": dict.fromkeys(metric_cols, lit(None).cast("double"))
        | {
            "f1_score": _safe_divide(
                _confusion_count(0, 0) + _confusion_count(1, 1), total
            )
        },
        "macro avg": {
            name: (non_fraud[name] + fraud[name]) / 2 for name in metric_cols
        },
        "weighted avg": {
            name: _safe_divide(
                non_fraud[name] * non_fraud["support"] + fraud[name] * fraud["support"],
                total,
            )
            for name in metric_cols
        },
    }
    report_rows |= {
        name: row | {"support": total} for name, row in summary_rows.items()
    }
    row_exprs = [{"line": lit(name), **row} for name, row in report_rows.items()]
    report = aggregate_to_rows(predictions, row_exprs)
    if digits is None:
        return report
    return report.withColumns({name: F.round(name, digits) for name in metric_cols})
