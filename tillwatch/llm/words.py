"""Vectorised word tokenization of small text batches with NumPy, for use inside Spark tasks."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_FACTORS[0]
    values = (values ^ values >> 27) * _MIX_FACTORS[1]
    return values ^ values >> 31


class TokenizedTexts:
    """The ASCII-lowercased words of `texts`, flattened into a single sequence.

    The words of text `t` are at indices `firsts[t]` up to, but excluding, `firsts[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes):
        # Padding terminates the last word and keeps an 8-byte read from any piece in bounds.
        self._joined = b" ".join([*texts, b" " * 8]).lower()
        word_mask = self._joined.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.firsts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self._starts))

    def pieces(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each word into pieces of up to `width` bytes, where `width` is at most 8.

        Returns each piece as a little-endian integer, the byte count from its start to the end of
        its word, and the index of each word's first piece followed by the total piece count.
        """
        counts = (self._ends - self._starts + width - 1) // width
        offsets = np.concatenate([[0], np.cumsum(counts)])
        starts = (
            np.repeat(self._starts - offsets[:-1] * width, counts)
            + np.arange(offsets[-1]) * width
        )
        bytes_left = np.repeat(self._ends, counts) - starts
        windows = np.ndarray(len(self._joined) - 7, "<u8", self._joined, strides=(1,))
        return (
            windows[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, width)],
            bytes_left,
            offsets,
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        pieces, bytes_left, offsets = self.pieces(8)
        return np.add.reduceat(
            mix64(pieces + mix64(bytes_left.astype(np.uint64))), offsets[:-1]
        )

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        n_words = len(self._hashes)
        padded = np.concatenate([self._hashes, np.zeros(width, np.uint64)])
        hashes = self._hashes
        for step in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + padded[step : step + n_words] * (
                self.remaining > step
            )
        return mix64(hashes)

    def spell(self, word_index: int, width: int) -> bytes:
        """Return `width` words starting at `word_index`, joined by single spaces."""
        window = slice(word_index, word_index + width)
        spans = zip(
            self._starts[window].tolist(), self._ends[window].tolist(), strict=True
        )
        return b" ".join(self._joined[start:end] for start, end in spans)
