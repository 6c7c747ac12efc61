"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (a substring of k characters) is an anchor if its first or last s-mer has the smallest hash
of all its s-mers. This depends only on the k-mer, so identical passages have identical anchors
regardless of position. About 2 in k - s + 1 positions are anchors, and two texts that share
2k - s - 1 consecutive characters always share an anchor.

Both public functions return column expressions. They run row by row on texts of any length without
a shuffle, so duplicate rows get identical results, empty input returns no rows, and other columns
are unaffected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starload.llm.arrays import (
    RaggedArray,
    SpanHasher,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from starload.llm.corpus import make_text_udf
from starload.llm.words import HASHED_AT_ONCE, to_code_points

_SPANS_TYPE = "array<struct<start: int, other_start: int, length: int>>"


class _Anchors(NamedTuple):
    """Ordered anchors for a batch of texts. The anchors of text `i` start at `offsets[i]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def packed_hashes(self) -> pa.Array:
        """Pack each text's hashes into a binary value, eight bytes per anchor."""
        return RaggedArray(self.hashes.astype("<u8"), 8 * self.offsets).to_binary()


def fingerprint(text: Column | str, k: int = 24, s: int = 8) -> Column:
    """Return a struct of the text's anchor `hashes` (eight bytes each) and zero-based `positions`.

    A text too short to contain a syncmer gets one anchor covering the whole text. Null is treated
    as an empty string.
    """
    _check_lengths(k, s)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        anchors = _extract_anchors(texts, k, s)
        positions = RaggedArray(anchors.starts, anchors.offsets).to_lists()
        return _to_struct_array(hashes=anchors.packed_hashes(), positions=positions)

    return make_text_udf(
        fingerprint_batch, "struct<hashes: binary, positions: array<int>>"
    )(text)


def compare_texts(
    text: Column | str, other_cols: dict[str, Column | str], k: int = 24, s: int = 8
) -> Column:
    """Return a struct of the text's anchor `hashes` and one match field per name in `other_cols`.

    Each match contains the other text's `hashes`; `likeness`, the multiset Jaccard similarity of
    the two texts' anchors, from 0 to 1; and the `spans` that match exactly. The n-th occurrence of
    an anchor is paired with its n-th occurrence in the other text, so repetitive texts add no extra
    cost. Null is treated as an empty string, which only matches another empty string.
    """
    _check_lengths(k, s)
    names = list(other_cols)

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        anchors = _extract_anchors(texts, k, s)
        matches = (
            _match_anchors(anchors, _extract_anchors(other, k, s))
            for other in other_texts
        )
        return _to_struct_array(
            hashes=anchors.packed_hashes(), **dict(zip(names, matches))
        )

    match_type = f"struct<hashes: binary, likeness: double, spans: {_SPANS_TYPE}>"
    fields = ["hashes: binary", *(f"`{name}`: {match_type}" for name in names)]
    return make_text_udf(compare_batch, f"struct<{', '.join(fields)}>")(
        text, *other_cols.values()
    )


def _check_lengths(k: int, s: int) -> None:
    if not 0 < s < k:
        raise ValueError("The inner length s must be positive and below k")


def _extract_anchors(texts: pa.Array, k: int, s: int) -> _Anchors:
    characters, offsets = to_code_points(texts)
    block_starts = range(0, len(characters) + 1, HASHED_AT_ONCE)
    block_syncmers = (
        _find_closed_syncmers(characters, block_start, k, s)
        for block_start in block_starts
    )
    starts, hashes = map(np.concatenate, zip(*block_syncmers))
    row_indices = offsets_to_row_indices(np.searchsorted(starts, offsets))
    within_text = starts + k <= offsets[row_indices + 1]
    anchor_offsets = np.searchsorted(starts[within_text], offsets)
    starts = (starts - offsets[row_indices])[within_text].astype(np.int32)
    hashes = hashes[within_text]

    unanchored_rows = np.flatnonzero(np.diff(anchor_offsets) == 0)
    lengths = np.diff(offsets)[unanchored_rows]
    bounds = lengths_to_offsets(lengths)
    full_text_hashes = SpanHasher(
        characters[concat_ranges(offsets[unanchored_rows], lengths)]
    )(bounds[:-1], bounds[1:])
    return _Anchors(
        hashes=np.insert(hashes, anchor_offsets[unanchored_rows], full_text_hashes),
        starts=np.insert(starts, anchor_offsets[unanchored_rows], 0),
        ends=np.insert(starts + k, anchor_offsets[unanchored_rows], lengths),
        offsets=anchor_offsets
        + np.searchsorted(unanchored_rows, np.arange(len(anchor_offsets))),
    )


def _find_closed_syncmers(
    characters: np.ndarray, block_start: int, k: int, s: int
) -> tuple[np.ndarray, ...]:
    """Return the positions and hashes of closed syncmers starting in the block at `block_start`."""
    block = characters[block_start : block_start + HASHED_AT_ONCE + k - 1]
    hash_spans = SpanHasher(block)
    smer_hashes = hash_spans(slice(None, -s), slice(s, None))
    min_hashes = _sliding_minimum(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        np.minimum(smer_hashes[: len(min_hashes)], smer_hashes[k - s :]) == min_hashes
    )
    return block_start + starts, hash_spans(starts, starts + k)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _match_anchors(source: _Anchors, other: _Anchors) -> pa.Array:
    """Match each source text's anchors against those of the other text in the same row."""
    other_indices = _find_matching_indices(source, other)
    matched = np.flatnonzero(other_indices >= 0)
    match_offsets = np.searchsorted(matched, source.offsets)
    match_counts = np.diff(match_offsets)
    similarity = match_counts / (
        np.diff(source.offsets) + np.diff(other.offsets) - match_counts
    )

    # Merge overlapping anchors with the same relative offset in the other text into one span.
    starts = source.starts[matched]
    ends = source.ends[matched]
    shifts = other.starts[other_indices[matched]] - starts
    is_boundary = np.ones(len(matched) + 1, bool)
    is_boundary[1:-1] = (shifts[1:] != shifts[:-1]) | (starts[1:] > ends[:-1])
    is_boundary[match_offsets] = True
    first_anchors = np.flatnonzero(is_boundary[:-1])
    last_anchors = np.flatnonzero(is_boundary[1:])
    spans = _to_struct_array(
        start=starts[first_anchors],
        other_start=starts[first_anchors] + shifts[first_anchors],
        length=ends[last_anchors] - starts[first_anchors],
    )
    span_lists = RaggedArray(
        spans, np.searchsorted(first_anchors, match_offsets)
    ).to_lists()
    return _to_struct_array(
        hashes=other.packed_hashes(), likeness=similarity, spans=span_lists
    )


def _find_matching_indices(source: _Anchors, other: _Anchors) -> np.ndarray:
    """Return each source anchor's index in `other`, matched on row, hash and occurrence, or -1."""

    def build_sorted_keys(anchors: _Anchors) -> tuple[np.ndarray, np.ndarray]:
        keys = anchors.hashes + mix_hashes(
            offsets_to_row_indices(anchors.offsets).view(np.uint64)
        )
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    (keys, order), (other_keys, other_order) = build_sorted_keys(
        source
    ), build_sorted_keys(other)
    positions = np.searchsorted(other_keys, keys) + concat_ranges(
        0, np.diff(run_offsets(keys))
    )
    is_match = (positions < len(other_keys)) & (
        other_keys.take(positions, mode="clip") == keys
    )
    other_indices = np.full(len(keys), -1)
    other_indices[order[is_match]] = other_order[positions[is_match]]
    return other_indices


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
