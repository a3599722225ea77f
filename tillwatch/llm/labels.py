"""Draw a size-limited stratified sample of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from tillwatch.frames import union_all
from tillwatch.llm.columns import hash_uniform

# Prefilter to slightly more rows than needed, so that the exact limit has few rows to sort.
_OVERSAMPLING_FACTOR = 1.1


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, keep_shares: bool = False
) -> tuple[DataFrame, list[int]]:
    """Return `doc_id`, `text` and `label` for at most `rows_per_class` ids per class (0 and 1).

    `labels` has `doc_id` and `label` columns. Null ids, other labels and ids with conflicting
    labels are ignored. With `keep_shares`, both classes are downsampled at the same rate. The
    sample is deterministic given the ids. Also returns the class sizes before sampling.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    class_sizes = list(
        valid_labels.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    sample_key = hash_uniform(0, "doc_id")
    sampled_labels = union_all(
        valid_labels.filter(
            (col("label") == label)
            & (sample_key * size < _OVERSAMPLING_FACTOR * rows_per_class)
        )
        .orderBy(sample_key, "doc_id")
        .limit(rows_per_class)
        for label, size in enumerate(
            [max(class_sizes)] * 2 if keep_shares else class_sizes
        )
    )
    return (
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        class_sizes,
    )
