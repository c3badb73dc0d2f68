"""Shared helpers for exact Jaccard joins: token ordering by frequency, and filter bounds derived from a threshold."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from tiepoint.llm.arrays import mark_run_starts

# A token key packs the frequency level into the top byte, above 56 hash bits, so rare tokens sort first.
LEVEL_SHIFT = 56
LEVELS_PER_DOUBLING = 5


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as an exact fraction so that rounding never drops a pair at the threshold."""

    top: int
    bottom: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        """Create a threshold by converting a decimal similarity to a fraction."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, for the length filter.

        The prefix filter uses the same bound: a match has at least this many tokens from its first shared token on.
        """
        return -(-size.astype(np.int64) * self.top // self.bottom)

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which the positional filter compares to the remaining token count."""
        return -(
            -(size.astype(np.int64) + other_size) * self.top // (self.top + self.bottom)
        )

    def largest_partner(
        self, size: np.ndarray, suffix_length: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of a matching set when only the last ``suffix_length`` tokens can overlap."""
        return (
            suffix_length.astype(np.int64) * (self.top + self.bottom) // self.top - size
        )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to log-scale levels that fit in a byte. Level 0 means that a token occurs at most once."""
    return np.ceil(np.log2(np.maximum(counts, 1)) * LEVELS_PER_DOUBLING).astype(
        np.uint8
    )


def get_count_upper_bounds(keys: np.ndarray) -> np.ndarray:
    """Return an upper bound on each token's count from the frequency level in its key."""
    return np.exp2((keys >> LEVEL_SHIFT) / LEVELS_PER_DOUBLING)


def build_rarity_keys(token_hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Pack frequency levels and token hashes into 64-bit sort keys."""
    return levels.astype(np.uint64) << LEVEL_SHIFT | token_hashes >> (64 - LEVEL_SHIFT)


def sort_distinct_pairs(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (group id, code) pairs and sort them by group id, then code. Both must be below 2**31."""
    pairs = np.sort(group_ids << 31 | codes)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 31, pairs & (2**31 - 1)
