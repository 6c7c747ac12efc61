"""Pre-filter rows with once-seen and twice-seen Bloom filters to reduce shuffle size.

All bits for a hash are stored in one 64-bit word. Two filter pairs are merged word by word: a bit
is twice-seen if it is twice-seen in either pair or once-seen in both. Duplicate detection therefore
has no false negatives, regardless of partitioning.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from starload.llm.arrays import mix_hashes, run_offsets
from starload.session import shuffle_partitions

MAX_FILTER_BYTES = 2**26

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
# Filters are shuffled as compressed segments of this many words, each merged by a single task.
_SEGMENT_WORDS = 2**11
_SEGMENT_SCHEMA = "start bigint, once binary, twice binary"


def find_candidate_duplicates(
    df: DataFrame, column: str, max_filter_bytes: int
) -> DataFrame:
    """Return rows whose bigint hash in `column` is duplicated, plus some false positives.

    The filters use two bytes per row, capped at `max_filter_bytes` to limit the broadcast size.
    Saturated filters produce more false positives but never false negatives.
    """
    twice_seen = _broadcast_filter(df.select(column), "twice", max_filter_bytes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_might_contain(twice_seen.value, batch[column]))

    return df.mapInArrow(probe, df.schema)


def split_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` might be in `keys` and rows whose key definitely is not.

    `keys` must have a single column. Neither output is shuffled, and only the first needs to be
    joined to `keys`. The filter size is capped as in `find_candidate_duplicates`: saturation only
    adds false positives to the first output.
    """
    once_seen = _broadcast_filter(keys.select(xxhash64("*")), "once", max_filter_bytes)

    @arrow_udf("boolean")
    def might_contain_key(hashes: pa.Array) -> pa.Array:
        return pa.array(_might_contain(once_seen.value, hashes))

    is_candidate = might_contain_key(xxhash64(key))
    return df.filter(is_candidate), df.filter(~is_candidate)


def _broadcast_filter(
    hashes: DataFrame, filter_type: Literal["once", "twice"], max_bytes: int
) -> Broadcast:
    """Build a filter pair per partition, merge on the executors and broadcast the chosen filter."""
    num_words = max(1, min(hashes.count() // _HASHES_PER_WORD, max_bytes // 8))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, num_words), np.int64)
        for batch in batches:
            _insert(*filters, batch[0].to_numpy())
        for start in range(0, num_words, _SEGMENT_WORDS):
            yield _serialise_segment(start, *filters[:, start : start + _SEGMENT_WORDS])

    partials = hashes.coalesce(shuffle_partitions(hashes.sparkSession)).mapInArrow(
        build_filters, _SEGMENT_SCHEMA
    )
    merged = (
        partials.repartition("start")
        .sortWithinPartitions("start")
        .mapInArrow(_merge_segments, _SEGMENT_SCHEMA)
    )
    bloom_filter = np.zeros(num_words, np.int64)
    for start, segment in merged.select("start", filter_type).collect():
        bloom_filter[start : start + _SEGMENT_WORDS] = _deserialise_segment(segment)
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter)


def _might_contain(bloom_filter: np.ndarray, hashes: pa.Array) -> np.ndarray:
    word_indices, masks = _locate_bits(hashes.to_numpy(), len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def _locate_bits(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash."""
    mixed = mix_hashes(hashes.view(np.uint64)).view(np.int64)
    bits = [np.int64(1) << (mixed >> (6 * i) & 63) for i in range(_BITS_PER_HASH)]
    return hashes % num_words, np.bitwise_or.reduce(bits)


def _insert(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Insert hashes into a filter pair in place, updating each word at most once per pass."""
    distinct, counts = np.unique(hashes, return_counts=True)
    word_indices, masks = _locate_bits(
        np.repeat(distinct, np.minimum(counts, 2)), len(once)
    )
    pending = np.argsort(word_indices)
    while len(pending):
        run_starts = run_offsets(word_indices[pending])[:-1]
        current = pending[run_starts]
        pending = np.delete(pending, run_starts)
        twice[word_indices[current]] |= once[word_indices[current]] & masks[current]
        once[word_indices[current]] |= masks[current]


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial segments that share a start offset. Input must be sorted by `start`."""
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for start, partials in groupby(segments, itemgetter("start")):
        once = twice = 0
        for partial in partials:
            partial_once = _deserialise_segment(partial["once"])
            twice = (
                twice | _deserialise_segment(partial["twice"]) | (once & partial_once)
            )
            once = once | partial_once
        yield _serialise_segment(start, once, twice)


def _serialise_segment(
    start: int, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    compressed = [[zstandard.compress(bits.tobytes(), 1)] for bits in (once, twice)]
    return pa.record_batch([[start], *compressed], ["start", "once", "twice"])


def _deserialise_segment(segment: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(segment), np.int64)
