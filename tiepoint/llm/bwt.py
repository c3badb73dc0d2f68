"""Find repeated substrings in a block of text using its Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from tiepoint.llm.arrays import (
    expand_group_indices,
    get_lengths,
    mark_run_starts,
    get_start_offsets,
)


def find_repeated_spans(
    texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each run of ``length``-byte substrings repeated in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = get_lengths(texts)
    suffix_array = build_suffix_array(data, length)
    is_interval_end = build_lcp_array(data[suffix_array - 1], length) < length
    interval_idx = np.cumsum(is_interval_end) - is_interval_end

    # No separators are needed: substrings that cross a text boundary are not counted as occurrences.
    text_idx, offset = expand_group_indices(sizes)
    in_bounds = (offset + length <= sizes[text_idx])[suffix_array]
    repeats = np.sort(
        suffix_array[
            in_bounds & (np.bincount(interval_idx, in_bounds) > 1)[interval_idx]
        ]
    )

    is_span_start = mark_run_starts(
        repeats - np.arange(len(repeats))
    ) | mark_run_starts(text_idx[repeats])
    first = repeats[is_span_start]
    last = repeats[np.roll(is_span_start, -1)]
    return (
        text_idx[first],
        offset[first],
        last - get_start_offsets(sizes)[text_idx[first]] + length,
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of cyclic ``data``, sorted on at least ``depth`` bytes, by generalized prefix doubling."""
    keys = np.ndarray(len(data), ">u8", np.resize(data, len(data) + 8), 0, (1,)).astype(
        np.uint64
    )
    rank_bits = len(data).bit_length()
    prefix_length = 8
    while prefix_length < depth:
        keys = ranks = np.unique(keys, return_inverse=True)[1].view(np.uint64)
        for part in range(1, 64 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -part * prefix_length)
        prefix_length *= 64 // rank_bits
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the next, capped at ``limit``.

    Suffixes with a common prefix form an interval. Step n extends the previous step's intervals by one byte to
    the left. If an interval ends at a row whose LCP is still unset, that row's LCP is exactly n, and only those
    intervals are extended further. Rows still unset after ``limit`` steps have an LCP of at least ``limit``.
    """
    backward_search = _BackwardSearch(bwt)
    lcp = np.full(len(bwt), limit, np.min_scalar_type(limit))
    first = np.array([0])
    last = np.array([len(bwt) - 1])
    for length in range(limit):
        first, last = backward_search.of(first, last)
        is_unset = lcp[last] == limit
        first, last = first[is_unset], last[is_unset]
        lcp[last] = length
        if not len(last):
            break
    return lcp


class _BackwardSearch:
    """Backward search over a run-length encoded BWT, vectorized across all preceding bytes."""

    def __init__(self, bwt: np.ndarray):
        self.step_back = np.empty(len(bwt), np.int32)
        self.step_back[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        is_run_start = mark_run_starts(bwt)
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.run_first = np.flatnonzero(is_run_start)
        self.run_last = np.append(self.run_first[1:], len(bwt)) - 1

        symbols = bwt[self.run_first]
        sorted_runs = np.argsort(symbols, kind="stable")
        repeat_idx = np.flatnonzero(~mark_run_starts(symbols[sorted_runs]))
        self.previous_run = np.full(len(symbols), -1)
        self.next_run = np.full(len(symbols), len(symbols))
        self.previous_run[sorted_runs[repeat_idx]] = sorted_runs[repeat_idx - 1]
        self.next_run[sorted_runs[repeat_idx - 1]] = sorted_runs[repeat_idx]

    def of(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last rows of every one-byte left extension of the given disjoint intervals."""
        low, high = self.run_of[first], self.run_of[last]
        is_single_run = low == high
        multi_run_idx = np.flatnonzero(low != high)
        group_idx, run_offset = expand_group_indices(
            high[multi_run_idx] - low[multi_run_idx] + 1
        )
        parent = multi_run_idx[group_idx]
        run = low[parent] + run_offset
        start_idx = np.flatnonzero(self.previous_run[run] < run - run_offset)
        end_idx = np.flatnonzero(self.next_run[run] > high[parent])
        first_rows = self.step_back[
            np.maximum(self.run_first[run[start_idx]], first[parent[start_idx]])
        ]
        last_rows = self.step_back[
            np.minimum(self.run_last[run[end_idx]], last[parent[end_idx]])
        ]
        return (
            np.concatenate(
                [self.step_back[first[is_single_run]], np.sort(first_rows)],
                dtype=np.intp,
            ),
            np.concatenate(
                [self.step_back[last[is_single_run]], np.sort(last_rows)], dtype=np.intp
            ),
        )
