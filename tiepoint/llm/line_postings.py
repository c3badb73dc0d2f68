"""Executor-side steps of the line similarity join: building and scanning posting lists of prefix tokens."""

import numpy as np
import pyarrow as pa

from tiepoint.llm.arrays import (
    encode_utf8,
    split_by_weight,
    expand_group_indices,
    hash_words,
    get_lengths,
    mark_run_starts,
    get_start_offsets,
    mix64,
)
from tiepoint.llm.prefixes import (
    LEVEL_SHIFT,
    JaccardThreshold,
    build_rarity_keys,
    sort_distinct_pairs,
)

LINE_KEY_COLUMNS = ("doc", "variant", "line")

# One prefix token of one line. It holds everything the filters need, so the line text is not shuffled with it.
POSTING_DTYPE = np.dtype(
    [
        ("doc", np.int64),
        ("variant", np.int32),
        ("line", np.int32),
        ("size", np.int32),  # number of distinct tokens in the line
        ("rest", np.int32),  # suffix length: number of tokens from this one onward
        ("token", np.uint64),
        (
            "previous",
            np.uint64,
        ),  # preceding token in rarest-first order; 0 for the rarest
        ("bitmap", np.uint64),  # XOR of one bit per token in the suffix
        ("digest", np.uint64),  # hash of the line's full token set
    ]
)

# Maximum number of pairs materialized at once.
PAIRS_PER_BATCH = 1 << 16
MAX_SIZE = 2**31 - 1


def build_prefix_postings(
    chunk: pa.RecordBatch,
    levels: np.ndarray,
    threshold: JaccardThreshold,
    min_words: int,
) -> np.ndarray:
    """Build postings for all lines in ``chunk``, given each counter's frequency level. Unique tokens are skipped."""
    texts = encode_utf8(chunk["text"])
    lines = [text.split(b"\n") for text in texts]
    row_indices, line_numbers = expand_group_indices(get_lengths(lines))
    hashes, counts = hash_words([line for doc_lines in lines for line in doc_lines])
    vocabulary, codes = np.unique(
        build_rarity_keys(hashes, levels[get_counter_indices(hashes, len(levels))]),
        return_inverse=True,
    )
    line_idx, codes = sort_distinct_pairs(
        np.repeat(np.arange(len(counts)), counts), codes
    )
    tokens = vocabulary[codes]
    sizes = np.bincount(line_idx, minlength=len(counts))
    starts = get_start_offsets(sizes)
    stops = np.cumsum(sizes)

    line_idx, position = expand_group_indices(
        np.where(
            sizes >= max(min_words, 1), sizes - threshold.smallest_partner(sizes) + 1, 0
        )
    )
    is_shared = tokens[starts[line_idx] + position] >> LEVEL_SHIFT > 0
    line_idx, position = line_idx[is_shared], position[is_shared]
    token_idx = starts[line_idx] + position
    zero = np.zeros(1, np.uint64)
    cumulative_xor = np.bitwise_xor.accumulate(
        np.concatenate([zero, 1 << (tokens & 63)])
    )
    cumulative_hash = np.cumsum(np.concatenate([zero, mix64(vocabulary)[codes]]))

    postings = np.empty(len(token_idx), POSTING_DTYPE)
    postings["doc"], postings["variant"] = (
        chunk[name].to_numpy()[row_indices[line_idx]] for name in ("doc", "variant")
    )
    postings["line"], postings["size"], postings["rest"] = (
        line_numbers[line_idx],
        sizes[line_idx],
        sizes[line_idx] - position,
    )
    postings["token"], postings["previous"] = tokens[token_idx], tokens[
        token_idx - 1
    ] * (position > 0)
    postings["bitmap"] = cumulative_xor[stops[line_idx]] ^ cumulative_xor[token_idx]
    postings["digest"] = (
        cumulative_hash[stops[line_idx]] - cumulative_hash[starts[line_idx]]
    )
    return postings


def get_counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map each word hash to a counter index. ``num_counters`` must be a power of two."""
    return (hashes & (num_counters - 1)).view(np.int64)


def split_duplicate_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split postings into the earliest line per (token, token set) and the later lines that duplicate it."""
    _, group_ids, counts = np.unique(
        mix64(postings["token"]) + postings["digest"],
        return_inverse=True,
        return_counts=True,
    )
    duplicate_idx = np.flatnonzero(counts[group_ids] > 1)
    order = duplicate_idx[
        np.lexsort(
            (
                *(postings[name][duplicate_idx] for name in reversed(LINE_KEY_COLUMNS)),
                group_ids[duplicate_idx],
            )
        )
    ]

    def mark_key_changes(*names: str) -> np.ndarray:
        return np.logical_or.reduce(
            [mark_run_starts(postings[name][order]) for name in names]
        )

    # A document ingested twice emits its postings twice, but a line does not count as a duplicate of itself.
    is_duplicate = ~mark_key_changes("token", "digest", "bitmap")
    return (
        np.delete(postings, order[is_duplicate]),
        postings[order[is_duplicate & mark_key_changes(*LINE_KEY_COLUMNS)]],
    )


def find_earlier_candidates(
    postings: np.ndarray,
    posting_list_ids: np.ndarray,
    probes: np.ndarray,
    probe_list_ids: np.ndarray,
    limits: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan each probe's posting list for earlier lines that pass all filters, up to the probe's candidate limit.

    Returns the pairs as indices into ``probes`` and ``postings``, and a mask of the probes that reached their limit.
    """
    # Sort each list by set size, separating the postings whose token is early enough to match a larger set.
    can_match_larger = (
        threshold.largest_partner(postings["size"], postings["rest"]) > postings["size"]
    )
    sort_keys = (2 * posting_list_ids + can_match_larger) << 31 | postings["size"]
    posting_order = np.argsort(sort_keys)
    sort_keys = sort_keys[posting_order]
    bitmaps = postings["bitmap"][posting_order]
    budgets = _compute_mismatch_budget(postings, threshold)[posting_order]

    probe_order = np.argsort(probe_list_ids << 31 | probes["size"])
    sizes = probes["size"][probe_order]
    probe_bitmaps = probes["bitmap"][probe_order]
    probe_budgets = _compute_mismatch_budget(probes, threshold)[probe_order]
    max_sizes = np.minimum(
        threshold.largest_partner(sizes, probes["rest"][probe_order]), MAX_SIZE
    )
    remaining = limits[probe_order].astype(np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for segment, min_sizes in enumerate((sizes, threshold.smallest_partner(sizes))):
        key_prefix = (2 * probe_list_ids[probe_order] + segment) << 31
        cursors = np.searchsorted(sort_keys, key_prefix | min_sizes)
        stops = np.searchsorted(sort_keys, key_prefix | max_sizes, "right")
        active, stride = np.arange(len(probes)), 32
        while len(
            active := active[
                (cursors[active] < stops[active]) & (remaining[active] > 0)
            ]
        ):
            counts = np.minimum(stops[active] - cursors[active], stride)
            for batch in split_by_weight(counts, PAIRS_PER_BATCH):
                probe_idx = np.repeat(active[batch], counts[batch])
                posting_idx = np.repeat(
                    cursors[active[batch]] - get_start_offsets(counts[batch]),
                    counts[batch],
                ) + np.arange(len(probe_idx))
                within_budget = np.flatnonzero(
                    np.bitwise_count(probe_bitmaps[probe_idx] ^ bitmaps[posting_idx])
                    <= probe_budgets[probe_idx] + budgets[posting_idx]
                )
                probe_idx = probe_idx[within_budget]
                posting_idx = posting_order[posting_idx[within_budget]]
                passes = _passes_candidate_filters(
                    probes[probe_order[probe_idx]], postings[posting_idx], threshold
                )
                probe_idx = probe_idx[passes]
                posting_idx = posting_idx[passes]
                within_limit = (
                    np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx)
                    < remaining[probe_idx]
                )
                np.subtract.at(remaining, probe_idx[within_limit], 1)
                pairs.append(
                    np.stack(
                        [
                            probe_order[probe_idx[within_limit]],
                            posting_idx[within_limit],
                        ]
                    )
                )
            cursors[active] += counts
            stride = min(4 * stride, PAIRS_PER_BATCH)
    reached_limit = np.zeros(len(probes), bool)
    reached_limit[probe_order] = remaining == 0
    return *np.concatenate(pairs, axis=1), reached_limit


def _compute_mismatch_budget(
    postings: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Compute budgets whose sum for two lines bounds how many suffix tokens, and hence bitmap bits, may differ."""
    return (
        postings["rest"]
        - 2 * threshold.top / (threshold.top + threshold.bottom) * postings["size"]
        + 1e-6
    )


def _passes_candidate_filters(
    probe: np.ndarray, candidate: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    is_earlier = np.zeros(len(probe), bool)
    for name in reversed(LINE_KEY_COLUMNS):
        is_earlier = (candidate[name] < probe[name]) | (
            (candidate[name] == probe[name]) & is_earlier
        )
    shares_previous_token = (probe["previous"] == candidate["previous"]) & (
        probe["previous"] > 0
    )
    can_reach_overlap = np.minimum(
        probe["rest"], candidate["rest"]
    ) >= threshold.overlap(probe["size"], candidate["size"])
    return is_earlier & ~shares_previous_token & can_reach_overlap
