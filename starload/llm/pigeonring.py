"""Hamming distance search over 64-bit fingerprints using the pigeonring principle.

The bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, there
is a segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin
and Xiao, 2018). With m = d + 1, a chain starts with an identical segment, and each further segment
allows one more differing bit. The chain's prefix provides the blocking keys for candidate
generation, the remaining segments prune candidates, and only the rest get the full Hamming check.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starload.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets
from starload.llm.corpus import map_groups
from starload.operators.joins import lookup_join

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 15
# Keys are lengthened until at most this many unrelated fingerprints are expected per bucket.
_EXPECTED_BUCKET_SIZE = 64


@dataclass(frozen=True)
class Ring:
    """Segment layout and chain error budgets for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= _MAX_DISTANCE:
            raise ValueError(f"The distance must be between 0 and {_MAX_DISTANCE} bits")

    @property
    def segments(self) -> int:
        """Number of segments: `max_distance + 1`, so a chain's first segment must match exactly."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the number of bits allowed to differ in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def key_length(self, n_fingerprints: int) -> int:
        """Return the number of segments a blocking key must span to keep buckets small."""
        for length in range(2, self.segments):
            key_bits = (length + 1) * _FINGERPRINT_BITS // (2 * self.segments)
            if n_fingerprints <= _EXPECTED_BUCKET_SIZE * 2**key_bits:
                return length
        return self.segments

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return the blocking key masks for a chain.

        If the chain is within budget, two fingerprints are equal under at least one mask: each
        differing bit affects at most one half-segment, so the other half-segments match.
        """
        half_masks = self._halves(start, length)
        exclusions = combinations(half_masks[2:], self.budget(length))
        return [sum(half_masks) - sum(excluded) for excluded in exclusions]

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates whose chains from `starts` are all within budget."""
        candidates = np.arange(len(diff_bits))
        for length, masks in self._chain_masks.items():
            chain_diffs = diff_bits[candidates] & masks[starts[candidates]]
            candidates = candidates[
                np.bitwise_count(chain_diffs) <= self.budget(length)
            ]
        return candidates

    @cached_property
    def _chain_masks(self) -> dict[int, np.ndarray]:
        """Chain bitmasks by length and start, excluding single segments and the full ring."""
        starts = range(self.segments)
        return {
            length: np.array(
                [sum(self._halves(start, length)) for start in starts], np.uint64
            )
            for length in range(2, self.segments)
        }

    def _halves(self, start: int, length: int) -> list[int]:
        n_halves = 2 * self.segments
        bit_offsets = [_FINGERPRINT_BITS * i // n_halves for i in range(n_halves + 1)]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(bit_offsets)]
        return (masks + masks)[2 * start : 2 * (start + length)]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 8192
) -> DataFrame:
    """Return edges (`node`, `neighbour`) that connect near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within `max_distance` would.

    `fingerprints` must have a distinct, non-null bigint column `fingerprint`. Buckets with more
    than `tile_size` rows are split into tiles, and each tile pair (a cell) is searched
    independently. Each search emits at most one edge per fingerprint rather than all pairs.
    """
    ring = Ring(max_distance)
    bucketed_df = _assign_buckets(fingerprints, ring)
    skewed_buckets = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    n_tiles = coalesce("tiles", lit(1))
    tiled_df = lookup_join(bucketed_df, skewed_buckets, ["bucket"]).select(
        "*",
        pmod(xxhash64("fingerprint"), n_tiles).alias("own"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    cell_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    cells_df = tiled_df.select(cell_key.alias("cell"), "start", "fingerprint")

    def find_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _find_edges_within_cells(
            ring, *(column.to_numpy() for column in batch.columns)
        )

    return map_groups(cells_df, "cell", find_edges, "node bigint, neighbour bigint")


def _assign_buckets(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Return one row per fingerprint and blocking key, with its `bucket` and chain `start`."""
    key_length = ring.key_length(fingerprints.count())
    key_structs = ", ".join(
        f"named_struct('start', {start}, 'mask', {np.uint64(mask).view(np.int64)}L)"
        for start in range(ring.segments)
        for mask in ring.key_masks(start, key_length)
    )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({key_structs}))"
    ).selectExpr(
        "xxhash64(start, mask, fingerprint & mask) AS bucket", "start", "fingerprint"
    )


def _find_edges_within_cells(
    ring: Ring, cell_keys: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised breadth-first search of all cells and link each row to its component root.

    Each iteration compares one row per cell with that cell's unvisited rows. Rows in a dense
    cluster of near duplicates are all visited early, which avoids comparing them pairwise.
    """
    cell_offsets = run_offsets(cell_keys)
    cell_indices = offsets_to_row_indices(cell_offsets)
    heads = cell_offsets[:-1].copy()
    tails = cell_offsets[:-1].copy()
    unvisited, roots, queue = (np.arange(len(cell_keys)) for _ in range(3))
    while len(unvisited):
        unvisited_offsets = run_offsets(cell_indices[unvisited])
        seeds = unvisited[unvisited_offsets[:-1]]
        active_cells = cell_indices[seeds]
        # A cell with an empty queue starts a new component from a seed row, which matches itself.
        current_rows = np.where(
            heads[active_cells] < tails[active_cells], queue[heads[active_cells]], seeds
        )
        probes = np.repeat(current_rows, np.diff(unvisited_offsets))
        diff_bits = (fingerprints[unvisited] ^ fingerprints[probes]).view(np.uint64)
        candidates = ring.viable(diff_bits, starts[unvisited])
        matches = candidates[
            np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
        ]

        discovered = unvisited[matches]
        unvisited = np.delete(unvisited, matches)
        match_counts = np.diff(np.searchsorted(matches, unvisited_offsets))
        queue[concat_ranges(tails[active_cells], match_counts)] = discovered
        roots[discovered] = roots[probes[matches]]
        tails[active_cells] += match_counts
        heads[active_cells] += 1
    is_non_root = roots != np.arange(len(cell_keys))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
