"""Streaming byte-level BPE transducers that encode text to token ids and decode them again.

Later bytes can change a token only through a chain of merges, whose length is bounded by the merge
list (Berglund and van der Merwe, 2023). A token is final once it is followed by that much
lookahead, so the encoder's memory usage is independent of the input text.
"""

import codecs
import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import regex

# Byte-level pre-tokenization pattern that splits text into words. Tokens never span words.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of characters that the pattern reads past the end of a word.
_PRE_TOKEN_LOOKAHEAD = 2
# The buffered tail of a long word needs at least two characters to be split the same way again.
_MIN_LOOKAHEAD = 8
# Code points of letters and numbers added after Unicode 16. The tokenizers library supports no
# later version and treats them as symbols.
_AFTER_UNICODE_16 = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F "
    "12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 "
    "1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F"
)
_NO_MERGE = sys.maxsize
_CACHED_WORDS, _CACHED_WORD_LENGTH = 500_000, 32


def _unicode_to_bytes() -> dict[str, int]:
    """Map the printable characters used in tokenizer files to the bytes they represent."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes may be tokenized differently once more input arrives.

    Changes propagate left one merge at a time, in rank order. A merge affects its left token only
    if its right token starts with the most recently affected token.
    """
    lookaheads: dict[bytes, int] = {}
    for left, right in merges:
        right_lookahead = max(
            lookaheads.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + right_lookahead)
    return max(lookaheads.values(), default=0)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token ids, ordered merges and added tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: dict[str, int]

    def __post_init__(self):
        tokens = {bytes([byte]) for byte in range(256)}
        for left, right in self.merges:
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError("each merge must make a new token out of earlier ones")
            tokens.add(left + right)
        if not tokens <= self.ids.keys():
            raise ValueError("every byte and every merged token needs an id")

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, rejecting settings that would change the token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = config["added_tokens"]
        boundary_flags = ("single_word", "lstrip", "rstrip")
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (
                pre_tokenizer["add_prefix_space"]
                or not pre_tokenizer.get("use_regex", True)
            )
            or (config["normalizer"] or any(map(model.get, options)))
            or any(token[flag] for token in added_tokens for flag in boundary_flags)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        char_to_byte = _unicode_to_bytes()

        def to_bytes(token: str) -> bytes:
            return bytes(map(char_to_byte.__getitem__, token))

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )


class Encoder:
    """Streaming encoder from arbitrarily split text chunks to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids, merges = vocabulary.ids, vocabulary.merges
        self.lookahead = max(compute_lookahead(merges), _MIN_LOOKAHEAD)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [ids[left + right] for left, right in merges]
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self._word_pattern = regex.compile(_PRE_TOKEN_PATTERN)
        char_ranges = re.sub(
            r"(\w+) ?", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
        )
        self._newer_pattern = re.compile(f"(?=[^\\0-\\xff])[{char_ranges}]")
        self._margin = max(map(len, self._added), default=0) + _PRE_TOKEN_LOOKAHEAD
        self._cache: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> tuple[list[int], list[int]]:
        """Apply BPE to a bounded window and return token ids and offsets, including the end."""
        get_rank = self._ranks.get
        ids = [self._byte_ids[byte] for byte in data]
        offsets = list(range(len(data) + 1))
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (min_rank := min(ranks)) < _NO_MERGE:
            i = ranks.index(min_rank)
            ids[i] = merged_id = self._merged_ids[min_rank]
            del ids[i + 1], offsets[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), _NO_MERGE)
        return ids, offsets

    def _stable_tokens(self, data: bytes, start: int) -> tuple[list[int], int]:
        """Return a word's ids from `start` that later bytes cannot change, and their end offset."""
        stable_ids = []
        while len(data) - start > 2 * self.lookahead:
            window_size, n_stable = self.lookahead, 0
            while not n_stable and start + window_size < len(data):
                window_size += self.lookahead
                ids, offsets = self._merge(data[start : start + window_size])
                n_stable = sum(
                    end <= offsets[-1] - self.lookahead for end in offsets[1:]
                )
            if not n_stable:
                break
            stable_ids += ids[:n_stable]
            start += offsets[n_stable]
        return stable_ids, start

    def _finish_word(self, word: str, start: int = 0) -> bytes:
        if word in self._added:
            return array("I", [self._added[word]]).tobytes()
        data = word.encode()
        stable_ids, tail_start = self._stable_tokens(data, start)
        packed = array("I", stable_ids + self._merge(data[tail_start:])[0]).tobytes()
        if not start and len(word) <= _CACHED_WORD_LENGTH:
            if len(self._cache) == _CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = packed
        return packed

    def _plain_words(self, text: str) -> list[str]:
        masked, n_masked = (
            (text, 0) if text.isascii() else self._newer_pattern.subn("*", text)
        )
        if not n_masked:
            return self._word_pattern.findall(text)
        return [
            text[slice(*match.span())] for match in self._word_pattern.finditer(masked)
        ]

    def _words(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(
            self._added_pattern.split(text) if self._added else [text]
        ):
            words += [part] if i % 2 else self._plain_words(part)
        return words

    def encode(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the newly finalised token ids after each chunk and at the end of the stream.

        The state consists of `buffer`, the trailing text whose tokenization may still change, and
        `n_emitted`, the number of bytes of its first character covered by an already emitted token.
        """
        buffer = ""
        n_emitted = 0
        get_cached = self._cache.get
        for chunk in chain(chunks, [None]):
            words, buffer = self._words(buffer + (chunk or "")), ""
            while chunk is not None and words and len(buffer) < self._margin:
                buffer = words.pop() + buffer
            packed = []
            if words and n_emitted:
                packed = [self._finish_word(words.pop(0), n_emitted)]
                n_emitted = 0
            packed += [get_cached(word) or self._finish_word(word) for word in words]

            prefix = buffer[: -self._margin].encode()
            stable_ids, end = self._stable_tokens(prefix, n_emitted)
            consumed_text = prefix[:end].decode(errors="ignore")
            buffer = buffer[len(consumed_text) :]
            n_emitted = end - len(consumed_text.encode())
            yield np.frombuffer(b"".join([*packed, array("I", stable_ids)]), np.uint32)


class Decoder:
    """Streaming decoder from blocks of token ids to text. Blocks may end mid-character."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_bytes = {token_id: token for token, token_id in vocabulary.ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in vocabulary.added.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._bytes = np.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)], object
        )

    def decode(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield complete characters after each block of unsigned ids and at the end of the stream.

        The only state is an incomplete UTF-8 sequence of at most three bytes. Out-of-vocabulary
        ids are skipped, and invalid UTF-8 is decoded as the replacement character.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in blocks:
            yield decoder.decode(
                b"".join(self._bytes[np.minimum(ids, self._unknown)].tolist())
            )
        yield decoder.decode(b"", final=True)
