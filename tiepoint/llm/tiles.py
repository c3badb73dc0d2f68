"""Candidate pair filtering and verification for one tile (task) of the shingle join (Xiao et al., 2008)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiepoint.llm.arrays import (
    encode_utf8,
    split_by_weight,
    expand_group_indices,
    get_lengths,
)
from tiepoint.llm.prefixes import JaccardThreshold
from tiepoint.llm.tasks import Columns

# Maximum number of pairs, or 64-bit bitset words across pairs, materialized at once.
ELEMENTS_PER_BATCH = 1 << 18
SUFFIX_PARTS = 4


class Tile:
    """The shingle sets from one or two slices of a group, and the prefix ``tokens`` that are the group's join keys."""

    def __init__(self, members: pa.Table, threshold: JaccardThreshold):
        members = members.sort_by("node")
        self.threshold = threshold
        self.nodes, self.sizes, self.copies = (
            members[name].to_numpy() for name in ("node", "n_shingles", "copies")
        )
        self.slices = members["slice"].to_numpy()
        self.within_slice = members["low"][0] == members["high"][0]

        sets = encode_utf8(members["keys"])
        keys = np.frombuffer(b"".join(sets), np.uint64)
        self.vocabulary, self.codes, self.counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.member = np.repeat(np.arange(len(sets)), get_lengths(sets) // 8)
        self.ends = np.cumsum(get_lengths(sets) // 8)
        self.joined_on = np.zeros(len(self.vocabulary), bool)
        tokens = pc.list_flatten(members["tokens"]).to_numpy().view(np.uint64)
        self.joined_on[np.searchsorted(self.vocabulary, tokens)] = True

    def pairs(self) -> Columns:
        """Return every matching pair assigned to this tile, with its Jaccard similarity."""
        left, right, overlap = self._links()
        union = self.sizes[left] + self.sizes[right] - overlap
        return {
            "node": self.nodes[left],
            "other": self.nodes[right],
            "similarity": overlap / union,
        }

    def stars(self) -> Columns:
        """Return the tile's connected components as one row per matched set.

        ``other`` is the smallest node in the set's component, and ``links`` counts the documents the set matches.
        """
        left, right, _ = self._links()
        n_nodes = len(self.nodes)
        degree = np.bincount(left, self.copies[right], n_nodes) + np.bincount(
            right, self.copies[left], n_nodes
        )
        root = np.arange(n_nodes)
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        matched = degree > 0
        return {
            "node": self.nodes[matched],
            "other": self.nodes[root[matched]],
            "links": degree[matched].astype(np.int64),
        }

    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, token_ids = self._join_on_prefixes()
        min_overlap = self.threshold.overlap(self.sizes[left], self.sizes[right])
        candidates = np.flatnonzero(
            self._suffix_bound(left, right, token_ids) >= min_overlap
        )
        overlap = self._verify(
            left[candidates], right[candidates], token_ids[candidates]
        )
        matched = overlap >= min_overlap[candidates]
        return left[candidates[matched]], right[candidates[matched]], overlap[matched]

    def _join_on_prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct pairs passing the prefix, length and positional filters, with their first matching token."""
        min_size = self.threshold.smallest_partner(self.sizes)
        remaining = self.ends[self.member] - np.arange(len(self.member))
        postings = np.flatnonzero(
            self.joined_on[self.codes] & (remaining >= min_size[self.member])
        )
        postings = postings[np.argsort(self.codes[postings], kind="stable")]
        token_ids = self.codes[postings]
        set_ids = self.member[postings]
        remaining = remaining[postings]
        pair_counts = (
            np.searchsorted(token_ids, token_ids, "right")
            - np.arange(len(token_ids))
            - 1
        )

        n_nodes = len(self.nodes)
        no_match = len(self.vocabulary)
        first_token = np.full(n_nodes * n_nodes, no_match)
        for batch in split_by_weight(pair_counts, ELEMENTS_PER_BATCH):
            x, offset = expand_group_indices(pair_counts[batch])
            x += batch.start
            y = x + offset + 1
            new_pairs = np.flatnonzero(
                first_token[set_ids[x] * n_nodes + set_ids[y]] == no_match
            )
            x, y = x[new_pairs], y[new_pairs]
            a, b = set_ids[x], set_ids[y]
            is_candidate = (
                (self.within_slice | (self.slices[a] != self.slices[b]))
                & (self.sizes[a] >= min_size[b])
                & (self.sizes[b] >= min_size[a])
                & (
                    np.minimum(remaining[x], remaining[y])
                    >= self.threshold.overlap(self.sizes[a], self.sizes[b])
                )
            )
            np.minimum.at(
                first_token, (a * n_nodes + b)[is_candidate], token_ids[x[is_candidate]]
            )
        pair_keys = np.flatnonzero(first_token < no_match)
        return pair_keys // n_nodes, pair_keys % n_nodes, first_token[pair_keys]

    def _suffix_bound(
        self, left: np.ndarray, right: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's overlap by splitting both suffixes at the same pivots.

        The overlap within a part is at most the length of its shorter side.
        """
        vocab_size = len(self.vocabulary)
        sort_keys = self.member * vocab_size + self.codes
        start = np.searchsorted(sort_keys, left * vocab_size + token_ids)
        left_pivots = (
            start
            + np.arange(SUFFIX_PARTS)[:, None]
            * (self.ends[left] - start)
            // SUFFIX_PARTS
        )
        right_pivots = np.searchsorted(
            sort_keys, right * vocab_size + self.codes[left_pivots]
        )
        left_lengths = np.diff(left_pivots, axis=0, append=[self.ends[left]])
        return np.minimum(
            left_lengths, np.diff(right_pivots, axis=0, append=[self.ends[right]])
        ).sum(axis=0)

    def _verify(
        self, left: np.ndarray, right: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's exact overlap.

        A pair that shares a rarer token than its entry in ``token_ids`` belongs to another group and gets 0.
        """
        token_bit = np.cumsum(self.counts > 1) - 1
        shared = np.flatnonzero(self.counts[self.codes] > 1)
        bit_idx = token_bit[self.codes[shared]]
        bitsets = np.zeros((len(self.nodes), token_bit[-1] // 64 + 1), np.uint64)
        flat_idx = self.member[shared] * bitsets.shape[1] + bit_idx // 64
        np.add.at(bitsets.reshape(-1), flat_idx, 1 << (bit_idx % 64).view(np.uint64))
        prefix_bitsets = bitsets[:, : token_bit[token_ids].max(initial=0) // 64 + 1]

        overlap = np.zeros(len(left), np.int64)
        for batch in split_by_weight(
            np.full(len(left), bitsets.shape[1]), ELEMENTS_PER_BATCH
        ):
            intersection = prefix_bitsets[left[batch]] & prefix_bitsets[right[batch]]
            word_idx = (intersection != 0).argmax(axis=1)
            word = intersection[np.arange(len(word_idx)), word_idx]
            rarest_bit = 64 * word_idx + np.bitwise_count((word - 1) & ~word)
            assigned = batch.start + np.flatnonzero(
                rarest_bit == token_bit[token_ids[batch]]
            )
            overlap[assigned] = np.bitwise_count(
                bitsets[left[assigned]] & bitsets[right[assigned]]
            ).sum(axis=1)
        return overlap
