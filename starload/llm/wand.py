"""Inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011).

Blocks are entry id ranges aligned across all posting lists (Dimopoulos, Nepomnyachiy and Suel,
2013). Summing a query's block maxima prunes most ranges without reading any postings. WAND then
runs on the remaining ranges, advancing the cursors of all queries in lockstep.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starload.llm.arrays import (
    RaggedArray,
    bounded_slices,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)

BLOCK_SIZE = 8

# Number of block maxima summed per batch, which bounds memory use during a search.
_BLOCKS_PER_STEP = 2**18
# Tolerance on upper bounds, so rounding error never prunes an entry that meets the threshold.
_ROUNDING_TOLERANCE = 1e-9


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex(NamedTuple):
    """Three-level index of terms, blocks and postings. Each level's offsets index into the next."""

    terms: np.ndarray
    term_offsets: np.ndarray
    block_ranges: np.ndarray
    block_maxima: np.ndarray
    block_offsets: np.ndarray
    # Per posting: block index * BLOCK_SIZE + the entry's position within the block's range.
    slots: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of_postings(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from postings. An impact is a term's contribution to an entry's score."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        term_starts = run_offsets(terms)
        block_offsets = np.union1d(term_starts, run_offsets(entries // BLOCK_SIZE))
        return cls(
            terms=terms[term_starts[:-1]],
            term_offsets=np.searchsorted(block_offsets, term_starts),
            block_ranges=entries[block_offsets[:-1]] // BLOCK_SIZE,
            block_maxima=np.maximum.reduceat(impacts, block_offsets[:-1]),
            block_offsets=block_offsets,
            slots=offsets_to_row_indices(block_offsets) * BLOCK_SIZE
            + entries % BLOCK_SIZE,
            impacts=impacts,
        )

    def search(self, queries: RaggedArray, threshold: float) -> Iterator[Hits]:
        """Yield all hits scoring at least `threshold`. Queries list distinct `terms` indices."""
        range_count = self.block_ranges.max(initial=0) + 1
        block_counts = np.diff(self.term_offsets)[queries.values]
        blocks_per_query = row_sums(block_counts, queries.offsets)
        for batch in bounded_slices(blocks_per_query + range_count, _BLOCKS_PER_STEP):
            term_slice = slice(
                queries.offsets[batch.start], queries.offsets[batch.stop]
            )
            blocks = concat_ranges(
                self.term_offsets[queries.values[term_slice]], block_counts[term_slice]
            )
            # A cell identifies a (query, entry range) pair.
            cells = np.repeat(
                np.arange(batch.stop - batch.start) * range_count,
                blocks_per_query[batch],
            )
            cells += self.block_ranges[blocks]
            is_candidate = (
                np.bincount(cells, self.block_maxima[blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )[cells]
            for cell, position, score in self._pivot(
                cells[is_candidate], blocks[is_candidate], threshold
            ):
                query, entry_range = np.divmod(cell, range_count)
                yield Hits(
                    batch.start + query, entry_range * BLOCK_SIZE + position, score
                )

    def _pivot(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND with one cursor per block and yield the hits' cells, positions and scores.

        With a cell's cursors sorted by entry, the pivot is the first entry where the cumulative
        block maxima reach the threshold. No earlier entry can qualify, so cursors skip to it.
        """
        cursors = self.block_offsets[blocks]
        while len(cursors):
            order = np.argsort(cells * BLOCK_SIZE + self.slots[cursors] % BLOCK_SIZE)
            cells = cells[order]
            blocks, positions = np.divmod(self.slots[cursors[order]], BLOCK_SIZE)
            cell_offsets = run_offsets(cells)
            run_starts = cell_offsets[:-1]
            run_ids = offsets_to_row_indices(cell_offsets)
            bounds = np.cumsum(np.append(0, self.block_maxima[blocks]))
            meets_threshold = (
                bounds[1:] - bounds[run_starts][run_ids]
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, positions, BLOCK_SIZE), run_starts
            )

            has_pivot = pivots[run_ids] < BLOCK_SIZE
            blocks = blocks[has_pivot]
            run_ids = run_ids[has_pivot]
            targets = blocks * BLOCK_SIZE + pivots[run_ids]
            cursors = np.searchsorted(self.slots, targets)
            on_pivot = self.slots.take(cursors, mode="clip") == targets
            scores = np.bincount(
                run_ids[on_pivot], self.impacts[cursors[on_pivot]], len(run_starts)
            )
            is_hit = scores >= threshold
            yield cells[run_starts[is_hit]], pivots[is_hit], scores[is_hit]

            cursors += on_pivot
            is_active = cursors < self.block_offsets[blocks + 1]
            cells = cells[run_starts[run_ids[is_active]]]
            cursors = cursors[is_active]
