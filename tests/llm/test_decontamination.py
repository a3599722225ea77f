"""Test the set-similarity join against a brute-force comparison of passages and windows."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_duckdb_query
from tillwatch.frames import create_local_df
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.decontamination import ContaminationDetector, MatchConfig


def benchmark(spark, items):
    return create_local_df(spark, list(items), "item_id long, text string")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def runs(words: tuple, length: int) -> list[tuple]:
    return [
        words[i : i + length] for i in range(max(len(words) - length, 0) + 1) if words
    ]


def brute_force_matches(rows, items, config: MatchConfig) -> set[tuple]:
    matches = set()
    for item_id, item in items:
        for passage in runs(tokenize_words(item), config.window):
            shingle_size = min(config.shingle, len(passage))
            passage_shingles = set(runs(passage, shingle_size))
            for doc_id, text in rows:
                for start, window in enumerate(
                    runs(tokenize_words(text), len(passage))
                ):
                    overlap = len(
                        passage_shingles.intersection(runs(window, shingle_size))
                    )
                    meets_threshold = 100 * overlap >= config.percent * len(
                        passage_shingles
                    )
                    if meets_threshold and (window == passage or not config.verbatim):
                        end = start + len(window)
                        matches.add(
                            (
                                doc_id,
                                item_id,
                                start,
                                end,
                                overlap / len(passage_shingles),
                            )
                        )
    return matches


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(6, 3),
        MatchConfig(5, 2, verbatim=False),
        MatchConfig(12, 3, percent=60, verbatim=False),
    ],
)
def test_similarity_join_matches_brute_force(spark, matching):
    rng = random.Random(matching.window)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "c", "É"], k=n_words))

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_random_text(rng.randrange(1, 60)) for _ in range(50)),
            ]
        )
    )
    items = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *map(make_random_text, (2, 4, 5, 8, 12, 20)), "a " * 9]
        )
    )
    detector = ContaminationDetector(
        documents(spark, rows), benchmark(spark, items), matching
    )
    expected = brute_force_matches(rows, items, matching)
    assert (
        to_sorted_rows(detector.matches()) == to_sorted_rows(expected)
        and len(expected) > 100
    )


def test_edge_case_rows_are_evaluated_by_text_only(spark):
    item = generate_text("item", 14)
    nine_words, ten_words = (" ".join(item.split()[:n_words]) for n_words in (9, 10))
    rows = [
        (1, f"{generate_text(1, 200_000)} {item.upper().replace(' ', ' -\n')}"),
        (2, f"{nine_words} other"),
        (3, ten_words),
        (3, ten_words),
        (3, "the same id, but clean"),
        (None, f"{ten_words} and a short one"),
        (None, None),
        (4, ""),
    ]
    items = [
        (10, item),
        (9, ten_words),
        (9, ten_words),
        (None, "Short one?"),
        (7, None),
        (8, "..."),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    detector = ContaminationDetector(
        docs, with_conflicting_columns(benchmark(spark, items))
    )
    assert to_sorted_rows(detector.report()) == to_sorted_rows(
        [
            (1, 200_014, 14, [9, 10]),
            (2, 10, 0, []),
            *[(3, 10, 10, [9, 10])] * 2,
            (3, 5, 0, []),
            (None, 14, 12, [9, 10]),
            (None, 0, 0, []),
            (4, 0, 0, []),
        ]
    )
    clean_df = detector.clean_documents()
    assert to_sorted_rows(clean_df, "doc_id", "text") == to_sorted_rows(
        rows[i] for i in (1, 4, 6, 7)
    )
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables_have_no_matches(spark):
    rows, empty_rows = [(1, "some words")], []
    assert to_sorted_rows(
        ContaminationDetector(
            documents(spark, rows), benchmark(spark, empty_rows)
        ).report()
    ) == [(1, 2, 0, [])]
    assert (
        to_sorted_rows(
            ContaminationDetector(
                documents(spark, empty_rows), benchmark(spark, rows)
            ).report()
        )
        == []
    )


@pytest.mark.parametrize("settings", [{"shingle": 11}, {"percent": 0}, {"percent": 80}])
def test_rejects_invalid_match_config(settings):
    with pytest.raises(ValueError):
        MatchConfig(**settings)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, queries_sql.BENCHMARK_OVERLAP)
    assert_same_table(queries.benchmark_overlap(spark, sample_dir), expected)
    assert any(expected["contaminated"].to_pylist())
