"""Filter out low-quality documents with two base rules and a decision list learned from labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.columns import hash_uniform, unique_column_name
from tillwatch.llm.decision_list import (
    RuleLearnerConfig,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tillwatch.llm.labels import sample_labelled_docs
from tillwatch.llm.text_statistics import COUNT_FIELDS, derive_statistics, with_counts
from tillwatch.sources.folders import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_GROW_SET_FRACTION = 2 / 3


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class QualityRules:
    """An ordered list of learned rules. A document that matches any rule is rejected."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 20_000,
        config: RuleLearnerConfig = RuleLearnerConfig(),
    ) -> "QualityRules":
        """Learn rules to reject documents that pass the base rules but are labelled low quality.

        `labels` has columns `doc_id` and `quality`, where 0 means low quality. At most
        `rows_per_class` documents are sampled per class, preserving class proportions. If either
        class has no examples, no rules are learned and only the base rules apply.
        """
        quality_labels = labels.select("doc_id", col("quality").alias("label"))
        sample, _ = sample_labelled_docs(
            docs, quality_labels, rows_per_class, keep_shares=True
        )
        features = derive_statistics(col("counts"))
        # Split by text hash so that duplicates cannot leak from the grow set into the prune set.
        split_sample = sample.withColumn(
            "is_growing", hash_uniform(0, "text") < _GROW_SET_FRACTION
        )
        examples = (
            with_counts(split_sample, "counts")
            .filter(~_fails_base_rules(col("counts")))
            .select(
                (col("label") == 0).alias("is_target"),
                "is_growing",
                *(value.alias(name) for name, value in features.items()),
            )
        )
        return cls(tuple(learn_rules(materialize(examples), list(features), config)))

    def _verdicts(self, counts: Column) -> dict[str, Column]:
        base_failed = _fails_base_rules(counts)
        rule = first_matching_rule(self.rules, derive_statistics(counts))
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & rule.isNull(),
            "rule": rule,
        }

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the text counts, `base_failed`, `kept` and the first matching learned `rule`.

        `base_failed` flags texts with fewer than ten words, including null and empty ones, and
        texts with over 20% of their words in repeats. Each row is evaluated on its own text without
        a shuffle, so duplicate rows get the same result and ids are ignored. Existing columns with
        an output's name are overwritten, and empty input yields an empty result.
        """
        counts_col = unique_column_name(docs, "counts")
        counts = {field: col(counts_col)[field] for field in COUNT_FIELDS}
        return (
            with_counts(docs, counts_col)
            .withColumns(counts | self._verdicts(col(counts_col)))
            .drop(counts_col)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, with their original columns."""
        counts_col = unique_column_name(docs, "counts")
        return (
            with_counts(docs, counts_col)
            .filter(self._verdicts(col(counts_col))["kept"])
            .drop(counts_col)
        )
