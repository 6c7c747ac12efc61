"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct
from xxhash import xxh64_intdigest

from starload.llm.arrays import lengths_to_offsets, row_sums, sliding_windows
from starload.llm.bloom import MAX_FILTER_BYTES, split_by_keys
from starload.llm.corpus import DOCUMENT_KEY_TYPE, document_key, map_slices
from starload.llm.pigeonring import find_hamming_edges
from starload.llm.words import tokenise_whitespace
from starload.operators.components import find_component_roots
from starload.operators.joins import lookup_join
from starload.scratch import materialise, unique_name

HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, a bigint `fingerprint` and `component_id` for each document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    first, so exact duplicates add no search cost.

    A text with fewer than `shingle_words` words is a single shingle. A null text or one without
    words has fingerprint zero and is linked normally. Duplicate rows are all returned. Null ids
    are linked too, but `component_id` is null only if the whole component has null ids. Long texts
    are not truncated, empty input returns no rows, and other columns are ignored.
    """
    grouped_df = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped_df.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. If rows tie on id, exactly one is kept. A Bloom filter of at most
    `max_filter_bytes` lets unaffected rows skip the shuffle; it affects performance only.
    """
    key_col, keep_col, row_number_col = map(unique_name, ("document", "stays", "copy"))
    duplicates_df = materialise(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("document", col("document").eqNullSafe(col("keeper")).alias(keep_col))
        .count()
        .filter((col("count") > 1) | ~col(keep_col))
    )
    candidates_df, unaffected_df = split_by_keys(
        docs, document_key(), duplicates_df.select("document"), max_filter_bytes
    )
    # Duplicate rows are dropped map-side. The join reuses the shuffle only with a non-struct key.
    keep_flags_df = duplicates_df.select(
        col("document").cast("string").alias(key_col), keep_col
    )
    deduplicated_df = (
        candidates_df.withColumn(key_col, document_key().cast("string"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(keep_flags_df, key_col, "left")
        .filter(coalesce(keep_col, lit(True)))
    )
    return unaffected_df.union(deduplicated_df.drop(key_col, keep_col, row_number_col))


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = tokenise_whitespace(texts)
    shingles = sliding_windows(words.offsets, shingle_words)
    starts = words.bounds[shingles.starts].tolist()
    ends = (words.bounds[shingles.starts + shingles.lengths] - 1).tolist()
    data = words.symbols.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(data[start:end], HASH_SEED)
            for start, end in zip(starts, ends)
        ],
        np.uint64,
    ).view(np.int64)
    shingle_counts = np.bincount(shingles.owners, minlength=len(texts))
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        majority = 2 * row_sums(hashes >> bit & 1, offsets) > shingle_counts
        fingerprints |= majority.astype(np.int64) << bit
    return fingerprints


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `document` with its `fingerprint` and its group's canonical key, `keeper`."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprints_df = materialise(
        map_slices(
            docs.select(document_key().alias("document"), "text"),
            lambda batch: (
                batch["document"],
                compute_simhashes(batch["text"], shingle_words),
            ),
            f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint",
        )
    )
    nulls_last_key = struct(
        col("document.doc_id").isNull().alias("unnamed"), "document"
    )
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    edges_df = find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    roots_df = find_component_roots(edges_df).toDF("fingerprint", "leader")
    components_df = materialise(distinct_df.join(roots_df, "fingerprint"))
    component_min_df = components_df.groupBy("leader").agg(
        F.min("first").alias("group_first")
    )
    resolved_df = lookup_join(components_df.drop("first"), component_min_df, ["leader"])
    canonical_df = distinct_df.join(resolved_df, "fingerprint", "left").select(
        "fingerprint", coalesce("group_first", "first")["document"].alias("keeper")
    )
    return lookup_join(fingerprints_df, canonical_df, ["fingerprint"])
