"""Token counts checked against brute-force segmentation and the tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_sorted_rows,
    documents,
    get_physical_plan,
    stored,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.token_counts import (
    PrefixTrie,
    count_tokens,
    pre_tokenize,
    read_piece_scores,
    token_totals,
)


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(
        queries.tokenizer_path(queries.SENTENCEPIECE_FILE), from_ranks=True
    )


@pytest.fixture(scope="module")
def library_count(scores):
    """Return a reference token counter that runs the library's unigram model on the full text."""
    min_score = min(scores.values())
    fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = models.Unigram(
        [("<unk>", min_score), *fallback, *scores.items()], 0, byte_fallback=True
    )
    tokenizer = Tokenizer(model)
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0
    )


def enumerate_segmentations(word: str, scores: dict):
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            cost, tokens = -scores[word[:end]], 1
        elif end == 1:
            cost, tokens = 10 - min(scores.values(), default=0), len(word[0].encode())
        else:
            continue
        yield from (
            (cost + tail_cost, tokens + tail_tokens)
            for tail_cost, tail_tokens in enumerate_segmentations(word[end:], scores)
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=3), st.integers(-4, -1)),
    st.lists(st.text("abé漢", min_size=1, max_size=8)),
    st.sampled_from([3, 1000]),
)
def test_count_matches_best_segmentation_with_fewest_tokens_on_ties(
    scores, words, max_nodes
):
    trie = PrefixTrie(scores, max_nodes)
    assert [trie.count([word]) for word in words] == [
        min(enumerate_segmentations(w, scores))[1] for w in words
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({"a": -1.0})
    assert trie.count(["abcd", "abce", "ab", "abcd"]) == 14
    assert len(trie) == 5


def test_newline_separated_words_reuse_trie_nodes():
    trie = PrefixTrie({"ab": -1.0})
    assert trie.count(["ab", "ab\nab", "ab\n\nab\n"]) == 9
    assert len(trie) == 2


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\n", min_size=1, max_size=3), st.integers(-4, -1), max_size=4
    ),
    st.lists(st.text("ab\n", min_size=1, max_size=8)),
)
def test_segmentation_is_optimal_with_or_without_newlines_in_vocabulary(scores, words):
    trie = PrefixTrie(scores, max_nodes=5)
    assert [trie.count([word]) for word in words] == [
        min(enumerate_segmentations(w, scores))[1] for w in words
    ]


def test_pre_tokenize_attaches_spaces_to_next_word():
    assert pre_tokenize("a  b\nc ") == [" a", "  b\nc", " "]


def test_counts_tokens_for_edge_case_rows(spark, scores, library_count):
    long_word = "".join(random.Random(0).choices("etaoin", k=100_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_word]),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    counts = count_tokens(with_conflicting_columns(documents(spark, rows)), scores)
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert to_sorted_rows(counts, "doc_id", "n_tokens") == to_sorted_rows(expected)
    assert to_sorted_rows(token_totals(counts, "group")) == [
        ("group", len(rows), sum(n for _, n in expected))
    ]
    assert_conflicting_columns_preserved(counts)


def test_empty_input_has_zero_totals(spark, scores):
    assert to_sorted_rows(token_totals(count_tokens(documents(spark, []), scores))) == [
        (0, 0)
    ]


def test_query_matches_library_without_shuffle(spark, sample_dir, library_count):
    counts = queries.unigram_token_counts(spark, sample_dir)
    texts = stored(sample_dir, "documents", "doc_id", "text")
    assert to_sorted_rows(counts, "doc_id", "n_tokens") == to_sorted_rows(
        (k, library_count(text)) for k, text in texts
    )
    assert "Exchange" not in get_physical_plan(counts)
