"""Threshold retrieval from an inverted index with block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tiepoint.llm.arrays import split_by_weight, expand_group_indices, mark_run_starts
from tiepoint.llm.prefixes import sort_distinct_pairs

# All posting lists share the same block boundaries, so block maxima can be summed across terms.
ENTRIES_PER_BLOCK = 4
# Fraction of the threshold that a query's lowest-impact terms may add to every block's upper bound without a lookup.
WEAK_SHARE = 0.25
# Maximum number of block maxima materialized at once.
ELEMENTS_PER_BATCH = 1 << 19
ROUNDING = 1e-9


class BlockMaxIndex:
    """An inverted index whose postings hold a ``term`` hash, an ``entry`` ID and the term's ``impact`` on its score."""

    def __init__(self, term: np.ndarray, entry: np.ndarray, impact: np.ndarray):
        max_impacts = pd.Series(impact).groupby(term).max().sort_values(kind="stable")
        self.terms = max_impacts.index
        self.term_max = max_impacts.to_numpy()
        term_ids = self.terms.get_indexer(term)
        order = np.lexsort((entry, term_ids))
        self.entry = entry[order]
        self.impact = impact[order]

        self.block_count = int(entry.max()) // ENTRIES_PER_BLOCK + 1
        cells = term_ids[order] * self.block_count + self.entry // ENTRIES_PER_BLOCK
        starts = np.flatnonzero(mark_run_starts(cells))
        self.cells = pd.Index(cells[starts])
        self.cell_starts = np.append(starts, len(cells))
        self.cell_block, self.cell_max = cells[
            starts
        ] % self.block_count, np.maximum.reduceat(self.impact, starts)
        self.term_starts = np.searchsorted(
            cells[starts], np.arange(len(self.terms) + 1) * self.block_count
        )

    def codes(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's ID, or -1 if it is not indexed. IDs are assigned in ascending order of maximum impact."""
        return self.terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that reaches the threshold, given (query ID, term ID) pairs."""
        threshold -= ROUNDING
        query_ids, term_ids = sort_distinct_pairs(query_ids, term_ids)
        query_starts = np.searchsorted(
            query_ids, np.arange(query_ids.max(initial=0) + 2)
        )
        for queries, blocks in self._live_blocks(
            query_ids, term_ids, query_starts, threshold
        ):
            term_counts = np.diff(query_starts)[queries]
            for batch in split_by_weight(term_counts, ELEMENTS_PER_BATCH):
                pair_idx, offset = expand_group_indices(term_counts[batch])
                query_terms = term_ids[query_starts[queries[batch]][pair_idx] + offset]
                cells = self.cells.get_indexer(
                    query_terms * self.block_count + blocks[batch][pair_idx]
                )
                pair_idx = pair_idx[cells >= 0]
                cells = cells[cells >= 0]
                for candidate in np.flatnonzero(
                    np.bincount(pair_idx, self.cell_max[cells]) >= threshold
                ):
                    cell_slice = slice(
                        *pair_idx.searchsorted([candidate, candidate + 1])
                    )
                    for entry, score in self._wand(cells[cell_slice], threshold):
                        yield int(queries[batch][candidate]), entry, score

    def _live_blocks(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        query_starts: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, block) pairs whose upper bound reaches the threshold, batching WAND's shallow moves."""
        cumulative_impact = np.concatenate([[0.0], np.cumsum(self.term_max[term_ids])])
        is_low_impact = (
            cumulative_impact[1:] - cumulative_impact[query_starts[query_ids]]
            < WEAK_SHARE * threshold
        )
        low_impact_bound = np.bincount(
            query_ids, self.term_max[term_ids] * is_low_impact, len(query_starts)
        )
        block_counts = np.diff(self.term_starts)[term_ids] * ~is_low_impact
        for batch in split_by_weight(
            np.bincount(query_ids, block_counts, len(query_starts) - 1),
            ELEMENTS_PER_BATCH,
        ):
            term_slice = slice(query_starts[batch.start], query_starts[batch.stop])
            term_idx, offset = expand_group_indices(block_counts[term_slice])
            cells = self.term_starts[term_ids[term_slice]][term_idx] + offset
            pair_keys, pair_idx = np.unique(
                query_ids[term_slice][term_idx] * self.block_count
                + self.cell_block[cells],
                return_inverse=True,
            )
            queries, blocks = np.divmod(pair_keys, self.block_count)
            is_candidate = (
                np.bincount(pair_idx, self.cell_max[cells]) + low_impact_bound[queries]
                >= threshold
            )
            yield queries[is_candidate], blocks[is_candidate]

    def _wand(self, cells: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first entry whose cumulative upper bound reaches the threshold."""
        cursors = self.cell_starts[cells]
        stops = self.cell_starts[cells + 1]
        upper_bounds = self.cell_max[cells]
        while upper_bounds.sum() >= threshold:
            current = self.entry[cursors]
            order = np.argsort(current)
            pivot = current[
                order[np.argmax(np.cumsum(upper_bounds[order]) >= threshold)]
            ]
            if current[order[0]] < pivot:
                cursors = cursors + (current < pivot)
            else:
                score = self.impact[cursors[current == pivot]].sum()
                if score >= threshold:
                    yield int(pivot), float(score)
                cursors = cursors + (current == pivot)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
            upper_bounds = upper_bounds[is_active]
