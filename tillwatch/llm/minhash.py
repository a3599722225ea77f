"""One-permutation MinHash (Li et al., 2012) with optimal densification (Shrivastava, 2017)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwatch.llm.words import GOLDEN_GAMMA, WHITESPACE, TokenizedTexts, mix64

# Use the widest LSH band in which a pair at the threshold collides with at least this probability.
_BAND_HIT_RATE = 0.25
_MAX_BAND_WIDTH = 32
PARITY_WORDS = 16


def parities(shingles: np.ndarray) -> np.ndarray:
    """Return a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their sets.
    """
    n_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets reach `percent` Jaccard similarity.

    A shingle is `shingle` consecutive words; a shorter text yields one shingle of all its words.
    The band count is chosen so that a pair exactly at the threshold has a false negative rate of
    about `miss_rate`. The rate is far lower for more similar pairs.
    """

    shingle: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle >= 1 and 0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle must be positive, percent 1 to 100, and miss_rate a chance"
            )

    @property
    def band_width(self) -> int:
        """The number of bins per LSH band."""
        widths = range(1, _MAX_BAND_WIDTH + 1)
        return max(
            (w for w in widths if (self.percent / 100) ** w >= _BAND_HIT_RATE),
            default=1,
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @cached_property
    def _bins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bins' lower hash bounds, densification probe orders and probe ranks.

        Entry `[i, j]` of the probe ranks is the position of bin `i` in bin `j`'s probe order.
        """
        n_bins = self.bands * self.band_width
        lower_bounds = np.array([(i << 64) // n_bins for i in range(n_bins)], np.uint64)
        sort_keys = mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        sort_keys = sort_keys.reshape(n_bins, n_bins)
        np.fill_diagonal(sort_keys, 0)
        probes = np.argsort(sort_keys, axis=1)
        return (
            lower_bounds,
            probes,
            np.ascontiguousarray(np.argsort(probes, axis=1).T, np.int16),
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, WHITESPACE)
        hashes = words.shingle_hashes(self.shingle)
        sizes = np.maximum(words.counts - self.shingle + 1, words.counts > 0)
        sets = []
        for start, size in zip(words.firsts[:-1].tolist(), sizes.tolist(), strict=True):
            ordered = np.sort(hashes[start : start + size])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin for a sorted, non-empty shingle set.

        An empty bin is densified by copying the first non-empty bin in its own random probe order.
        """
        lower_bounds, probes, probe_ranks = self._bins
        bin_starts = np.searchsorted(shingles, lower_bounds)
        is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
        source_bins = probes[
            np.arange(len(lower_bounds)), probe_ranks[is_filled].min(axis=0)
        ]
        return shingles[bin_starts[source_bins]]

    def sketch(
        self, texts: Sequence[bytes]
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return each text's shingle set size, shingle set digest and LSH bucket per band."""
        sets = self.shingle_sets(texts)
        bands = self.bands
        width = self.band_width
        signatures = np.zeros((len(sets), width, bands), np.uint64)
        for i, shingles in enumerate(sets):
            if len(shingles):
                signatures[i] = self.signature(shingles).reshape(width, bands)
        buckets = np.arange(bands, dtype=np.uint64)
        for row in range(width):
            buckets = mix64(buckets * GOLDEN_GAMMA + signatures[:, row])
        return (
            [len(shingles) for shingles in sets],
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
            list(buckets.view(np.int64)),
        )

    def are_similar(
        self, left_texts: Sequence[bytes], right_texts: Sequence[bytes]
    ) -> list[bool]:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""
        texts = list({*left_texts, *right_texts})
        sets = dict(zip(texts, self.shingle_sets(texts), strict=True))
        results = []
        for left, right in zip(left_texts, right_texts, strict=True):
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            union_size = len(sets[left]) + len(sets[right]) - overlap
            results.append(overlap > 0 and 100 * overlap >= self.percent * union_size)
        return results
