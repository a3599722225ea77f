"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import find_components
from tillwatch.llm import near_dedup, queries
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_groups(rows, minhash: MinHash) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, minhash.shingle) for doc_id, text in rows}
    edges = []
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if min_size and 100 * min_size >= minhash.percent * max_size:
            overlap = len(left & right)
            if 100 * overlap >= minhash.percent * (min_size + max_size - overlap):
                edges.append((left_id, right_id))
    component_ids = {
        doc_id: min(group) for group in find_components(edges) for doc_id in group
    }
    return to_sorted_rows(
        (k, len(shingle_sets[k]), component_ids.get(k, k), component_ids.get(k, k) == k)
        for k in shingle_sets
    )


def mutate_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.mark.parametrize("count", [6, 60, 6000])
def test_signatures_estimate_jaccard_similarity(count):
    minhash, estimates = MinHash(shingle=1), []
    for trial in range(30):
        words = [f"{trial}.{i}".encode() for i in range(count)]
        texts = [b" ".join(words[: count * 5 // 6]), b" ".join(words[count // 3 :])]
        left_signature, right_signature = map(
            minhash.signature, minhash.shingle_sets(texts)
        )
        estimates.append(np.mean(left_signature == right_signature))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_pairs_at_threshold_share_lsh_bucket_and_match(union):
    minhash = MinHash(shingle=1, percent=85)
    for trial in range(100):
        words = [f"{trial}.{i}".encode() for i in range(union)]
        original, at_threshold, below_threshold = (
            b" ".join(words[start:]) for start in (0, union * 3 // 20, union // 5)
        )
        left_buckets, right_buckets = minhash.sketch([original, at_threshold])[2]
        assert (left_buckets == right_buckets).any()
        assert minhash.are_similar(
            [original, original], [at_threshold, below_threshold]
        ) == [True, False]


def test_finds_all_edges_between_non_hub_documents(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_HUB_GROWTH", 5)
    monkeypatch.setattr(near_dedup, "_STAR_PART", 7)
    rng = random.Random(1)
    texts = [generate_text(0, 100)]
    for _ in range(120):
        texts.append(mutate_text(rng.choice(texts), rng.choice([1, 2, 3, 4]), rng))
    texts = [
        *texts[1:],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ntwo",
        "one two three",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    minhash = MinHash(shingle=3, percent=85)
    groups_df = near_duplicate_groups(documents(spark, rows), minhash)
    assert to_sorted_rows(groups_df) == brute_force_groups(rows, minhash)


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs each pass verifies using their full shingle sets."""
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.select("hub", "doc_id").distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return pair_counts


def test_comparisons_are_bounded_for_variants_just_below_threshold(spark, compared):
    rng = random.Random(3)
    minhash = MinHash(shingle=3, percent=85)
    rows = [
        (doc_id, mutate_text(generate_text("lost original", 150), 3, rng))
        for doc_id in range(1000)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), minhash)
    assert to_sorted_rows(groups_df) == brute_force_groups(rows, minhash)
    assert sum(compared) < 20 * len(rows)


def test_comparisons_are_bounded_for_skewed_groups_and_boilerplate(spark, compared):
    rng, size = random.Random(2), 1200
    texts = [generate_text("copy", 50)] * size + [
        mutate_text(generate_text("near", 150), 1, rng) for _ in range(size)
    ]
    texts += [
        f"{generate_text('boilerplate', 80)} {generate_text(seed, 20)}"
        for seed in range(size)
    ]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, doc_id // size * size if doc_id < 2 * size else doc_id)
        for doc_id in range(len(texts))
    ]
    assert to_sorted_rows(groups_df, "doc_id", "component_id") == to_sorted_rows(
        expected
    )
    assert sum(compared) < 5 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = generate_text("long", 150_000)
    short_text = generate_text("short", 40)
    expected = [
        (1, long_text),
        (3, short_text),
        (3, "other"),
        (None, short_text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = documents(
        spark,
        [*expected, (2, f"{long_text} more"), (3, short_text), (4, short_text.upper())],
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert to_sorted_rows(deduped_df, "doc_id", "text") == to_sorted_rows(expected)
    assert_conflicting_columns_preserved(deduped_df)


def test_groups_include_every_input_row(spark):
    docs = documents(spark, [(None, "a"), (2, "a"), (2, "a"), (1, "A")])
    assert to_sorted_rows(near_duplicate_groups(docs)) == to_sorted_rows(
        [(None, 1, None, True), (2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True)]
    )
    assert to_sorted_rows(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force_groups(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_groups(rows, MinHash(shingle=3, percent=85))
    assert to_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected
