"""Tests for the Kneser-Ney toxicity models and their held-out accuracy. Insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    get_physical_plan,
    stored,
    with_conflicting_columns,
)
from tests.support import pairwise_auc
from tillwatch.frames import create_local_df
from tillwatch.llm import queries
from tillwatch.llm.labels import sample_labelled_docs
from tillwatch.llm.toxicity import ToxicityModel, log_probabilities


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, toxic int")


def generate_filler_text(seed: int, num_words: int = 30) -> str:
    return " ".join(
        random.Random(seed).choices([f"w{n}" for n in range(50)], k=num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where toxic texts contain an inflection of one stem or a specific bigram."""
    endings = ["zorg{}", "go off", *["off go"] * 4]
    rows = [
        (n, f"{generate_filler_text(n)} {endings[n % 6].format(n)}") for n in range(600)
    ]
    label_rows = [(n, int(n % 6 < 2)) for n in range(600)]
    rows += [(None, "zorg"), (600, None), (601, ""), rows[0]]
    label_rows += [
        (None, 1),
        (600, 1),
        (601, 0),
        (5, None),
        (4, 7),
        (999, 1),
        label_rows[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    return ToxicityModel.fit(docs, with_conflicting_columns(labels(spark, label_rows)))


def test_probabilities_sum_to_one_for_every_context(model):
    unseen = int.from_bytes(b"none", "little")
    pieces = np.append(model.tables["pieces"][0], unseen)
    assert len(model.tables["bigrams"][0])
    for context in [*model.tables["contexts"][0], 0, unseen]:
        probabilities = np.exp(log_probabilities(model.tables, context << 32 | pieces))
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_scores_reflect_unseen_inflections_and_word_order(spark, model):
    endings = ["ZORGling", "go off", "off go", "unheard"]
    docs = documents(
        spark,
        [
            (i, f"{generate_filler_text(-1)} {ending}")
            for i, ending in enumerate(endings)
        ],
    )
    scores = to_sorted_rows(model.score(docs), "doc_id", "score")
    assert [score > 0.5 for _, score in scores[:3]] == [True, True, False]
    assert scores[3][1] < min(scores[0][1], scores[1][1])


def test_scoring_handles_edge_cases_and_is_length_invariant(spark, model):
    toxic_text = f"{generate_filler_text(1)} zorg "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, toxic_text),
        (50, toxic_text),
        (50, toxic_text),
        (51, toxic_text * 10_000),
    ]
    scored = model.score(with_conflicting_columns(documents(spark, rows)))
    actual = to_sorted_rows(scored, "doc_id", "score")
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[None] == scores[50] == pytest.approx(scores[51], abs=0.01)
    assert_conflicting_columns_preserved(scored)
    assert to_sorted_rows(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(("marks", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    assert (
        to_sorted_rows(
            ToxicityModel.fit(docs, labels(spark, marks)).score(docs), "score"
        )
        == [(score,)] * 2
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "text") for n in range(1000)])
    labels_df = labels(spark, [*((n, int(n < 200)) for n in range(1000)), (0, 0)])
    labels_df = labels_df.withColumnRenamed("toxic", "label")
    sample, class_counts = sample_labelled_docs(docs, labels_df, 100)
    assert class_counts == [800, 199]
    assert all(
        90 <= count <= 100
        for _, count in to_sorted_rows(sample.groupBy("label").count())
    )
    assert to_sorted_rows(
        sample_labelled_docs(docs, labels_df.repartition(5), 100)[0]
    ) == to_sorted_rows(sample)
    proportional_sample, _ = sample_labelled_docs(
        docs, labels_df, 100, keep_shares=True
    )
    assert 15 < proportional_sample.filter("label = 1").count() < 40


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    scored = queries.toxicity_scores(spark, larger_sample_dir)
    rows = scored.collect()
    true_labels = dict(stored(larger_sample_dir, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    holdout = [row for row in rows if row.held_out and row.doc_id in true_labels]
    toxic, scores, predicted = np.array(
        [(true_labels[r.doc_id], r.score, r.predicted) for r in holdout]
    ).T
    assert pairwise_auc(toxic, scores) > 0.95
    assert toxic[predicted == 1].mean() > 0.95 and predicted[toxic == 1].mean() > 0.85
    assert "Exchange" not in get_physical_plan(scored)
