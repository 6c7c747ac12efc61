"""Count the words or n-grams in a corpus and sum per-item weights for each document.

The item tables grow with the corpus, so they stay distributed. A bounded set of the most frequent
items is broadcast for map-side lookup, which covers most occurrences. Weights for the remaining
items are fetched with a join.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from starload.llm.arrays import RaggedArray, row_sums
from starload.llm.corpus import document_id, map_slices
from starload.llm.words import Words, tokenise_whitespace
from starload.operators.joins import lookup_join
from starload.scratch import materialise

# Maps tokenised texts to a flat array of items and per-text offsets.
ItemExtractor = Callable[[Words], tuple[pa.Array, np.ndarray]]

# Larger than the default, because each slice is reduced to distinct items or builds a hash table.
_SLICE_BYTES = 2**21
_MAX_BROADCAST_ITEM_BYTES = 64
_BINS_PER_DOUBLING = 8


class ItemTable(NamedTuple):
    """An item extractor and its table of `item`, `occurrences` and double `weights` columns."""

    itemise: ItemExtractor
    rows: DataFrame
    weights: tuple[str, ...]


def count_items(
    docs: DataFrame, condition: Column, extractor: ItemExtractor, item_type: str
) -> DataFrame:
    """Return every `item` in the corpus with its `occurrences` in documents matching `condition`."""

    def count_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        included, excluded = (
            pc.value_counts(
                extractor(tokenise_whitespace(batch["text"].filter(mask)))[0]
            ).flatten()
            for mask in (batch["counted"], pc.invert(batch["counted"]))
        )
        occurrences = np.pad(included[1].to_numpy(), (0, len(excluded[0])))
        return pa.concat_arrays([included[0], excluded[0]]), occurrences

    flagged = docs.select(condition.eqNullSafe(True).alias("counted"), "text")
    partial_counts = map_slices(
        flagged, count_batch, f"item {item_type}, occurrences bigint", _SLICE_BYTES
    )
    return partial_counts.groupBy("item").agg(F.sum("occurrences").alias("occurrences"))


def sum_weights(
    docs: DataFrame, tables: Mapping[str, ItemTable], max_broadcast_items: int
) -> DataFrame:
    """Return each row's `doc_id`, an item count named after each table, and each weight's sum.

    Items missing from a table have zero weight. `max_broadcast_items` only affects performance.
    """
    extractors = [table.itemise for table in tables.values()]
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        [
            _collect_frequent_items(table, max_broadcast_items)
            for table in tables.values()
        ]
    )

    def sum_frequent_weights(batch: pa.RecordBatch) -> list:
        words = tokenise_whitespace(batch["text"])
        columns = [batch["doc_id"]]
        for extractor, lookup in zip(extractors, broadcast_lookups.value):
            columns += _sum_known_weights(*extractor(words), *lookup)
        return columns

    fields = ["doc_id bigint"]
    for name, table in tables.items():
        fields += [
            f"{name} bigint",
            f"{name}_rest array<{dict(table.rows.dtypes)['item']}>",
        ]
        fields += [f"{weight} double" for weight in table.weights]
    texts = docs.select(document_id(), "text")
    partial_sums = map_slices(
        texts, sum_frequent_weights, ", ".join(fields), _SLICE_BYTES
    )
    partial_sums = materialise(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )

    combined = partial_sums.drop(*(f"{name}_rest" for name in tables))
    for name, table in tables.items():
        unmatched = partial_sums.select("row_no", explode(f"{name}_rest").alias("item"))
        weighted = lookup_join(unmatched, table.rows, ["item"], "inner").select(
            "row_no", *table.weights
        )
        combined = combined.unionByName(weighted, allowMissingColumns=True)
    sums = [
        F.sum(name).alias(name)
        for name in combined.columns
        if name not in ("doc_id", "row_no")
    ]
    return (
        combined.groupBy("row_no")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("row_no")
    )


def _collect_frequent_items(
    table: ItemTable, max_items: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Collect up to `max_items` short, frequent items and their weight arrays.

    Each weight array ends with a zero for lookup misses. The cutoff comes from a frequency
    histogram, because a top-k would send `max_items` rows from every task to a single task.
    """
    is_short = octet_length(col("item").cast("string")) <= _MAX_BROADCAST_ITEM_BYTES
    frequency_bin = floor(_BINS_PER_DOUBLING * log2(col("occurrences") + 1))
    binned = table.rows.filter(is_short).withColumn("grade", frequency_bin)
    histogram = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    cumulative_counts = accumulate(size for _, size in histogram)
    top_bins = [
        row.grade
        for row, total in zip(histogram, cumulative_counts)
        if total <= max_items
    ]
    top_items = binned.filter(col("grade") >= lit(min(top_bins, default=None)))
    items, *weights = top_items.select("item", *table.weights).toArrow().columns
    return items.combine_chunks(), [
        np.append(weight.to_numpy(), 0.0) for weight in weights
    ]


def _sum_known_weights(
    items: pa.Array,
    offsets: np.ndarray,
    known_items: pa.Array,
    weights: list[np.ndarray],
) -> list:
    """Return each text's item count, unmatched items, and weight sums over `known_items`."""
    lookup_indices = (
        pc.index_in(items, value_set=known_items).fill_null(len(known_items)).to_numpy()
    )
    miss_positions = np.flatnonzero(lookup_indices == len(known_items))
    unmatched = RaggedArray(
        items.take(miss_positions), np.searchsorted(miss_positions, offsets)
    )
    sums = [row_sums(weight[lookup_indices], offsets) for weight in weights]
    return [np.diff(offsets), unmatched.to_lists(), *sums]
