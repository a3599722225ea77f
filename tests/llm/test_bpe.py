"""Test the streaming BPE encoder and decoder against the `tokenizers` library."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from tillwatch.llm import bpe, queries
from tillwatch.llm.transducers import Decoder, Encoder, Vocabulary, compute_lookahead

FRAGMENTS = [*"as'tre l1!\n\té漢👋", "  ", "'ll", "<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_in_chunks(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.concatenate(list(encoder.encode(chunks))).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), st.integers(1, 20)
)
def test_token_ids_match_reference_for_any_chunk_size(encoder, library, text, size):
    assert (
        encode_in_chunks(encoder, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "letters", ["a", "etaoinsh", "é漢ÃÂ", "0123", "-='", "-", " ", " \n", "👋"]
)
@pytest.mark.parametrize("size", [97, 5000])
def test_encodes_words_longer_than_lookahead(encoder, library, letters, size):
    word = "".join(random.Random(size).choices(letters, k=4000))
    text = f"so {word}'s{word}<|endoftext|>{word}"
    assert (
        encode_in_chunks(encoder, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_pre_tokenization_matches_reference_across_code_points(encoder, library):
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"a{chr(code)}1" for code in code_points)
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert encoder._words(text) == expected


def test_unbounded_word_is_streamed_with_bounded_lag(encoder, vocabulary):
    decoder, emitted_chars = Decoder(vocabulary), 0
    blocks = itertools.islice(encoder.encode(itertools.repeat("theendless" * 10)), 200)
    for n_blocks, text in enumerate(decoder.decode(blocks), start=1):
        emitted_chars += len(text)
        assert 100 * min(n_blocks, 200) - emitted_chars < 3 * encoder.lookahead


def test_lookahead_covers_chained_merges():
    letters = [bytes([letter]) for letter in b"abcdefghijklmnopqrstuvwxyz"]
    merges = list(itertools.pairwise(letters))[::-1]
    assert compute_lookahead(merges) == 25 and compute_lookahead(merges[::-1]) == 1
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    chain_encoder = Encoder(
        Vocabulary({token: i for i, token in enumerate(tokens)}, merges, {})
    )
    alphabet = b"".join(letters).decode()
    first_tokens = [
        tokens[encode_in_chunks(chain_encoder, word, 1)[0]]
        for word in (alphabet, alphabet[:-1])
    ]
    assert first_tokens == [b"ab", b"a"]
    text = (alphabet + alphabet[:-1]) * 9
    assert (
        encode_in_chunks(chain_encoder, text, 1)
        == chain_encoder._merge(text.encode())[0]
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        Vocabulary({}, [(b"ab", b"c"), (b"a", b"b")], {})


def test_incremental_decoding_of_invalid_utf8_matches_reference(vocabulary, library):
    ids = np.random.default_rng(0).choice([*range(300), 50_256, 60_000], 5000)
    decoded = "".join(Decoder(vocabulary).decode(ids.reshape(-1, 1)))
    assert decoded == library.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
        (None, "no id"),
        (3, "two"),
        (3, "two"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, packed
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert to_sorted_rows(decoded_df, "doc_id", "text") == to_sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert (
        to_sorted_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary, packed), vocabulary)
        )
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = create_local_df(
        spark, [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert to_sorted_rows(bpe.decode(df, vocabulary)) == [("",), ("ab",)]


def test_query_digests_match_reference_without_shuffle(spark, sample_dir, library):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        buffers = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in buffers))
        )
    digests_df = queries.bpe_round_trip(spark, sample_dir)
    assert to_sorted_rows(digests_df) == to_sorted_rows(
        expected
    ) and "Exchange" not in get_physical_plan(digests_df)
