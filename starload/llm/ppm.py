"""Byte-level prediction by partial matching (PPM): escape method C with exclusion (Moffat, 1990).

A byte is predicted from its longest context seen in training. If it never followed that context,
the model encodes an escape, excludes the bytes that did, and backs off to the next shorter context.
After training, a byte's code length depends only on its n-gram, so it is computed once per distinct
n-gram.

The context trie branches on the most recent byte first. Its top levels are small and shared with
every task; each subtrie is built and traversed by one task, and has at most 256 ** 3 entries.
An n-gram is encoded as a big-endian integer whose least significant byte is the predicted byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from starload.llm.arrays import (
    find_sorted_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from starload.llm.corpus import map_groups
from starload.llm.words import Words

MAX_ORDER = 5
# Sentinel that never occurs in UTF-8. It pads a text's initial context and marks its end.
BOUNDARY_BYTE = 0xFF
_ALPHABET_SIZE = 256


def byte_grams(words: Words, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the byte n-grams of all texts and the per-text offsets.

    Every byte, including the end marker, forms an n-gram with the `order` preceding bytes.
    Each text is represented as its words, each followed by a space.
    """
    text_bounds = words.bounds[words.offsets]
    symbols = np.insert(words.symbols, text_bounds[1:], BOUNDARY_BYTE)
    offsets = text_bounds + np.arange(len(text_bounds))
    padded = np.pad(symbols, (7, 0))
    byte_windows = np.ndarray(len(symbols), ">i8", padded, strides=(1,))
    ngrams = byte_windows & _low_bytes_mask(order + 1)

    prefix_lengths = np.minimum(np.diff(offsets), order)
    in_text_masks = _low_bytes_mask(concat_ranges(1, prefix_lengths))
    ngrams[concat_ranges(offsets[:-1], prefix_lengths)] |= (
        _low_bytes_mask(order + 1) & ~in_text_masks
    )
    return pa.array(ngrams), offsets


def add_code_lengths(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Add `bits`, the code length of each n-gram's last byte.

    `ngram_counts` contains the n-gram (`item`) and its training count (`occurrences`).
    """
    top_depth = max(min(order, 2), order - 2)
    top_table = (
        ngram_counts.groupBy(col("item").bitwiseAND(_low_bytes_mask(top_depth)))
        .agg(F.sum("occurrences"))
        .toArrow()
    )
    top_ngrams, top_counts = (column.to_numpy() for column in top_table.columns)
    top_levels = _extend_trie([], top_ngrams, top_counts, top_depth - 1)

    def score_subtries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ngrams = batch["item"].to_numpy()
        occurrences = batch["occurrences"].to_numpy()
        return (
            ngrams,
            occurrences,
            _compute_code_lengths(
                _extend_trie(top_levels, ngrams, occurrences, order), ngrams
            ),
        )

    subtrie_key = shiftright("item", 8).bitwiseAND(_low_bytes_mask(top_depth))
    schema = "item bigint, occurrences bigint, bits double"
    return map_groups(
        ngram_counts.withColumn("subtrie", subtrie_key),
        "subtrie",
        score_subtries,
        schema,
    )


class _TrieLevel(NamedTuple):
    """Trie nodes for contexts of one length, with their next-byte counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # The parent context's total count for the bytes seen after this context, excluded on escape.
    weight_in_parent: np.ndarray


def _extend_trie(
    levels: list[_TrieLevel], ngrams: np.ndarray, occurrences: np.ndarray, order: int
) -> list[_TrieLevel]:
    """Extend a trie's levels down to contexts of `order` bytes."""
    levels = list(levels)
    in_training = occurrences > 0
    for length in range(len(levels), order + 1):
        suffixes, suffix_indices = np.unique(
            ngrams[in_training] & _low_bytes_mask(length + 1), return_inverse=True
        )
        counts = np.bincount(suffix_indices, occurrences[in_training])
        node_offsets = run_offsets(suffixes >> 8)
        parent_counts = np.zeros(len(suffixes))
        if levels:
            parent_counts = levels[-1].counts[
                find_sorted_indices(
                    levels[-1].grams, suffixes & _low_bytes_mask(length)
                )
            ]
        contexts = suffixes[node_offsets[:-1]] >> 8
        totals = row_sums(counts, node_offsets)
        levels.append(
            _TrieLevel(
                suffixes,
                counts,
                contexts,
                totals,
                np.diff(node_offsets),
                row_sums(parent_counts, node_offsets),
            )
        )
    return levels


def _compute_code_lengths(levels: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Compute the code length of each n-gram's last byte, backing off from its longest context."""
    bits, excluded_weight, n_excluded = np.zeros((3, len(ngrams)))
    is_pending = np.ones(len(ngrams), bool)
    for length, level in reversed(list(enumerate(levels))):
        suffixes = ngrams & _low_bytes_mask(length + 1)
        nodes = find_sorted_indices(level.contexts, suffixes >> 8)
        active = np.flatnonzero(is_pending & (nodes >= 0))
        active_nodes = nodes[active]
        ngram_indices = find_sorted_indices(level.grams, suffixes[active])
        escape_counts = level.distinct[active_nodes] - n_excluded[active]
        total = level.totals[active_nodes] - excluded_weight[active] + escape_counts
        weight = np.where(
            ngram_indices >= 0, level.counts[ngram_indices], escape_counts
        )
        # Escaping from a context whose bytes are all excluded costs zero bits.
        bits[active] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
        is_pending[active] = ngram_indices < 0
        excluded_weight[active], n_excluded[active] = (
            level.weight_in_parent[active_nodes],
            level.distinct[active_nodes],
        )
    bits[is_pending] += np.log2(_ALPHABET_SIZE - n_excluded[is_pending])
    return bits


def _low_bytes_mask(n_bytes: int | np.ndarray) -> int | np.ndarray:
    return (1 << 8 * n_bytes) - 1
