"""Length-bucketed batching of token sequences, with buckets chosen to minimise padding.

The length histogram has at most `max_length` entries regardless of corpus size. Dynamic
programming over it finds the optimal bucket boundaries, and each bucket is then split into batches
that fill a token budget.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.arrays import (
    RaggedArray,
    bytes_of,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from starload.llm.corpus import bisect_right, document_id, long_array, map_slices
from starload.llm.tokenizer import Tokenizer
from starload.llm.words import decode_texts
from starload.scratch import materialise
from starload.session import shuffle_partitions

_SEQUENCE_SCHEMA = "doc_id bigint, piece bigint, n_tokens bigint, token_ids binary"
# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and assign each sequence a batch and a position within it.

    Each text, including its end-of-text token, is split into chunks of up to `max_length` tokens
    without truncation. Each row contains `doc_id`, `piece`, `n_tokens`, `token_ids` (packed bytes
    of `tokenizer.dtype`), `bucket_length` (the padded length), `batch_id` and `position`. A batch
    holds as many padded sequences from one bucket as fit `token_budget`, in a seeded random order.
    Only the last batch of a bucket may be smaller.

    A null or empty text yields only the end-of-text token. Null ids and duplicate rows are packed
    normally. Empty input returns no batches, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit the budget"
        )
    tokenise_batch = partial(_tokenise_to_sequences, tokenizer, max_length)
    sequences = materialise(
        map_slices(docs.select(document_id(), "text"), tokenise_batch, _SEQUENCE_SCHEMA)
    )
    lengths, counts = _collect_histogram(sequences, "n_tokens")
    boundaries = find_optimal_boundaries(lengths, counts, buckets)
    bucket_ids = np.searchsorted(boundaries, lengths)
    load_fractions = (
        np.bincount(bucket_ids, load) / load.sum()
        for load in (counts, lengths * counts)
    )
    return _assign_batches(
        sequences,
        boundaries,
        token_budget // boundaries,
        np.maximum(*load_fractions),
        seed,
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to `buckets` bucket upper bounds that minimise padding for a sorted histogram.

    After iteration k, `cost[j]` is the minimum padded size of the j shortest lengths in k buckets.
    The optimal start of the last bucket is non-decreasing in j, so each iteration uses the
    divide-and-conquer optimisation.
    """
    cumulative_counts = lengths_to_offsets(counts)
    cost = np.append(0.0, np.full(len(lengths), np.inf))
    best_starts = np.zeros((min(buckets, len(lengths)), len(cost)), np.int64)
    for best_start in best_starts:
        prev_cost = cost.copy()
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low > high:
                continue
            end = (low + high) // 2
            starts = slice(min_start, min(max_start + 1, end))
            totals = prev_cost[starts] + lengths[end - 1] * (
                cumulative_counts[end] - cumulative_counts[starts]
            )
            best_start[end], cost[end] = min_start + totals.argmin(), totals.min()
            stack.append((low, end - 1, min_start, best_start[end]))
            stack.append((end + 1, high, best_start[end], max_start))
    ends = [len(lengths)]
    for best_start in best_starts[::-1]:
        ends.append(best_start[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def collate(packed_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per batch: `batch_id`, `bucket_length`, `doc_ids`, `lengths` and `input_ids`.

    `input_ids` is a list of sequences, each padded to `bucket_length` with the end-of-text token.
    """

    def pad_sequences(batch: pa.RecordBatch) -> tuple:
        offsets = lengths_to_offsets(batch["bucket_length"].to_numpy())
        padded = np.full(offsets[-1], tokenizer.end_of_text, np.int32)
        token_indices = concat_ranges(offsets[:-1], batch["n_tokens"].to_numpy())
        padded[token_indices] = bytes_of(batch["token_ids"]).values.view(
            tokenizer.dtype
        )
        return *batch.columns[:-1], RaggedArray(padded, offsets).to_lists()

    bigint_cols = ["batch_id", "bucket_length", "position", "doc_id", "n_tokens"]
    schema = ", ".join([*(f"{name} bigint" for name in bigint_cols), "ids array<int>"])
    sorted_sequences = sort_array(
        collect_list(struct("position", "doc_id", "n_tokens", "ids"))
    )
    return (
        map_slices(packed_df.select(*bigint_cols, "token_ids"), pad_sequences, schema)
        .groupBy("batch_id", "bucket_length")
        .agg(
            sorted_sequences["doc_id"].alias("doc_ids"),
            sorted_sequences["n_tokens"].alias("lengths"),
            sorted_sequences["ids"].alias("input_ids"),
        )
    )


def _tokenise_to_sequences(
    tokenizer: Tokenizer, max_length: int, batch: pa.RecordBatch
) -> tuple:
    encoded = [tokenizer.encode(text) for text in decode_texts(batch["text"])]
    offsets = lengths_to_offsets([len(ids) for ids in encoded])
    chunk_counts = -(-np.diff(offsets) // max_length)
    row_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_offsets = np.append(
        offsets[row_indices] + chunk_indices * max_length, offsets[-1]
    )
    token_ids = RaggedArray(
        np.concatenate(encoded), chunk_offsets * tokenizer.dtype.itemsize
    ).to_binary()
    return (
        batch["doc_id"].take(row_indices),
        chunk_indices,
        np.diff(chunk_offsets),
        token_ids,
    )


def _collect_histogram(df: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    counts = df.groupBy(column).count().toArrow().sort_by(column)
    return counts[column].to_numpy(), counts["count"].to_numpy()


def _assign_batches(
    sequences: DataFrame,
    boundaries: np.ndarray,
    batch_sizes: np.ndarray,
    load_fractions: np.ndarray,
    seed: int,
) -> DataFrame:
    """Number each bucket's sequences in hash order and split them into batches.

    Each bucket is split into hash ranges (the `lane` column) in proportion to its fraction of the
    rows or tokens. Each partition sorts consecutive ranges and offsets its row numbers by the row
    count of the preceding ranges, so small buckets share a partition and thus an output file.
    """
    n_partitions = shuffle_partitions(sequences.sparkSession)
    ranges_per_bucket = np.ceil(n_partitions * load_fractions).astype(int)
    range_loads = np.repeat(load_fractions / ranges_per_bucket, ranges_per_bucket)
    partition_ids = (
        n_partitions * (np.cumsum(range_loads) - range_loads / 2) / range_loads.sum()
    ).astype(int)
    first_range_ids = lengths_to_offsets(ranges_per_bucket)
    bucket = col("bucket")
    shuffle_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "piece", "n_tokens"), 32
    )
    range_in_bucket = shiftright(
        col("draw") * long_array(ranges_per_bucket)[bucket], 32
    )
    bucketed_df = sequences.withColumns(
        {"bucket": bisect_right(boundaries, col("n_tokens") - 1), "draw": shuffle_hash}
    ).withColumn(
        "lane", (long_array(first_range_ids)[bucket] + range_in_bucket).cast("int")
    )

    range_offsets = lengths_to_offsets(
        np.bincount(
            *_collect_histogram(bucketed_df, "lane"), minlength=first_range_ids[-1]
        )
    )
    partition_offsets = range_offsets[np.searchsorted(partition_ids, partition_ids)]
    row_number_offsets = partition_offsets - np.repeat(
        range_offsets[first_range_ids[:-1]], ranges_per_bucket
    )
    first_batch_ids = lengths_to_offsets(
        -(-np.diff(range_offsets[first_range_ids]) // batch_sizes)
    )
    row_in_partition = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    numbered_df = (
        bucketed_df.repartitionById(
            n_partitions, long_array(partition_ids)[col("lane")].cast("int")
        )
        .sortWithinPartitions("lane", "draw", "doc_id", "piece", "token_ids")
        .withColumn(
            "number", long_array(row_number_offsets)[col("lane")] + row_in_partition
        )
        .withColumn("batch_size", long_array(batch_sizes)[bucket])
    )
    return numbered_df.select(
        *sequences.columns,
        long_array(boundaries)[bucket].alias("bucket_length"),
        (long_array(first_batch_ids)[bucket] + expr("number DIV batch_size")).alias(
            "batch_id"
        ),
        expr("number % batch_size").alias("position"),
    )
