"""Test text statistics against a pure-Python reference, and learned rules on held-out data."""

import random
from collections import Counter

from pyspark.sql.functions import expr, rand

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    get_physical_plan,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tillwatch.frames import create_local_df
from tillwatch.llm import queries
from tillwatch.llm.decision_list import Condition, first_matching_rule, learn_rules
from tillwatch.llm.quality import QualityRules

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, quality int")


def test_counts_match_reference_for_every_row(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "b\n", "#|\t", " \n"], k=n)) for n in range(80)]
    texts += [
        f"{generate_text(0, 5)} {generate_text(1, n_filler)} {generate_text(0, 5)}"
        for n_filler in (39, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, "same " * 100_000, generate_text(2, 100_000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    evaluated_df = QualityRules().judge(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_sorted_rows(evaluated_df, "doc_id", *BASE_COLUMNS) == to_sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(evaluated_df)


def test_sequential_covering_learns_conjunction_and_prunes_noise(spark):
    features_df = spark.range(0, 6000, numPartitions=2).select(
        "id",
        *(rand(seed).alias(name) for seed, name in enumerate(["x", "y", "z", "luck"])),
    )
    true_label = expr("x > 0.6 AND y <= 0.3 OR z <= 0.1")
    train_df = features_df.filter("id < 4000").select(
        "*",
        (true_label != expr("luck < 0.03")).alias("is_target"),
        expr("id % 3 > 0 AS is_growing"),
    )
    rules = learn_rules(train_df, ["x", "y", "z"])
    condition_sets = [
        {(condition.statistic, condition.is_above) for condition in rule}
        for rule in rules
    ]
    assert (
        {("z", False)} in condition_sets
        and {("x", True), ("y", False)} in condition_sets
        and len(rules) < 5
    )
    test_df = features_df.filter("id >= 4000")
    assert (
        test_df.filter(
            first_matching_rule(rules, test_df).isNotNull() != true_label
        ).count()
        < 30
    )


def test_returns_description_of_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1),),
        (Condition("id", True, 0), Condition("id", False, 5)),
    ]
    df = spark.range(3)
    actual = to_sorted_rows(df.select("id", first_matching_rule(rules, df)))
    assert actual == [(0, None), (1, "id > 0 AND id <= 5"), (2, "id > 1")]


def test_learned_rules_drop_low_quality_rows_and_preserve_others(spark):
    rows = [
        (n, generate_text(n, 30).replace(" ", "$ " if n % 4 == 0 else ". "))
        for n in range(120)
    ]
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(80)),
        (None, 0),
        (1, None),
        (2, 0),
        (3, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, rows[1][1]), (200, None)])
    )
    filtered_df = QualityRules.fit(
        docs, with_conflicting_columns(labels(spark, label_rows))
    ).keep(docs)
    assert to_sorted_rows(filtered_df, "doc_id") == to_sorted_rows(
        [(None,), *((n,) for n in range(120) if n % 4)]
    )
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(filtered_df)


def test_word_repetition_rule_keeps_long_documents(spark):
    rows = [(n, generate_text(n, 30)) for n in range(60)]
    rows += [
        (n, " ".join(sorted(generate_text(n, 10).split() * 3))) for n in range(60, 90)
    ]
    docs = documents(spark, [*rows, (90, generate_text(90, 20_000))])
    filtered_df = QualityRules.fit(
        docs, labels(spark, [(n, int(n < 60)) for n in range(85)])
    ).keep(docs)
    assert to_sorted_rows(filtered_df, "doc_id") == to_sorted_rows(
        (n,) for n in [*range(60), 90]
    )


def test_learns_no_rules_from_empty_or_single_class_input(spark):
    docs = documents(spark, [(n, generate_text(n, 20 + n)) for n in range(9)])
    empty_docs = documents(spark, [])
    negative_labels = labels(spark, [(n, 0) for n in range(9)])
    for train_docs, labels_df in [
        (docs, labels(spark, [])),
        (docs, negative_labels),
        (empty_docs, negative_labels),
    ]:
        assert QualityRules.fit(train_docs, labels_df).rules == ()
    assert to_sorted_rows(QualityRules().judge(empty_docs)) == []


def test_learned_rules_generalize_to_held_out_labels(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    rules = QualityRules.fit(docs, labels_df.filter("doc_id % 2 = 0"))
    evaluated_df = rules.judge(docs.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"))
    confusion_matrix = Counter(
        to_sorted_rows(evaluated_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_query_counts_match_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    evaluated_df = queries.quality_verdicts(spark, sample_dir)
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert to_sorted_rows(evaluated_df, "doc_id", *BASE_COLUMNS) == to_sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert set(to_sorted_rows(evaluated_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert not any(
        operator in get_physical_plan(evaluated_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
