"""Deduplicate lines across documents to remove boilerplate such as licences, menus and footers."""

from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starload.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from starload.llm.bloom import (
    MAX_FILTER_BYTES,
    split_by_keys,
    find_candidate_duplicates,
)
from starload.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    map_slices,
    text_or_empty,
)
from starload.llm.words import WHITESPACE
from starload.operators.joins import lookup_join
from starload.scratch import materialise, unique_name


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    `min_chars` characters found in at least `min_documents` documents is kept only in the document
    with the smallest ID, or the largest with `keep="last"`. Bloom filters of at most
    `max_filter_bytes` select candidate duplicates, and only their SHA-256 digests are shuffled for
    an exact count. Another filter avoids shuffling documents with no lines to remove.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same ID count
    as one document but are all returned; null IDs sort first. All columns are preserved, except
    that existing `n_lines` and `n_dropped` columns are overwritten. Lines are compared in full
    regardless of length, and empty input returns no rows.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "A line repeats in two or more documents, and the first or last keeps it"
        )
    lines = materialise(_hash_eligible_lines(docs, min_chars)).withColumn(
        "hash", xxhash64("digest")
    )
    candidates = materialise(
        find_candidate_duplicates(lines, "hash", max_filter_bytes).drop("hash")
    )

    id_struct = struct("document.doc_id")
    keep_agg = F.min if keep == "first" else F.max
    duplicates = (
        candidates.select("digest", id_struct.alias("holder"))
        .distinct()
        .groupBy("digest")
        .agg(count("*").alias("holders"), keep_agg("holder").alias("keeper"))
        .filter(col("holders") >= min_documents)
    )
    to_drop = lookup_join(candidates, duplicates, ["digest"], "inner").filter(
        id_struct != col("keeper")
    )
    line_numbers = materialise(to_drop.groupBy("document").agg(collect_set("line_no")))
    affected, unaffected = split_by_keys(
        docs, document_key(), line_numbers.select("document"), max_filter_bytes
    )
    unchanged = unaffected.withColumns(
        _line_count_columns(size(_split_lines()), lit(0))
    )
    return _remove_lines(affected, line_numbers).union(unchanged)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_count_columns(n_lines: Column, n_dropped: Column) -> dict[str, Column]:
    return {"n_lines": n_lines.cast("long"), "n_dropped": n_dropped.cast("long")}


def _hash_eligible_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return `document`, `line_no` and `digest` for each trimmed line of at least `min_chars`."""

    def hash_lines(batch: pa.RecordBatch) -> tuple:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
        doc_indices = offsets_to_row_indices(offsets)[eligible]
        encoded = keys.take(eligible).cast(pa.large_binary()).to_pylist()
        digests = [sha256(key).digest() for key in encoded]
        return (
            batch["document"].take(doc_indices),
            eligible - offsets[doc_indices],
            digests,
        )

    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    schema = f"document {DOCUMENT_KEY_TYPE}, line_no int, digest binary"
    return map_slices(texts, hash_lines, schema)


def _remove_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Remove the lines listed for each document in `line_numbers`."""
    key_col, dropped_col, lines_col, sorted_col = map(
        unique_name, ("document", "dropped", "lines", "cuts")
    )
    joined = docs.join(
        line_numbers.toDF(key_col, dropped_col), document_key() == col(key_col), "left"
    )
    with_lines = joined.withColumns(
        {lines_col: _split_lines(), sorted_col: sort_array(dropped_col)}
    )
    # Slicing between dropped lines takes linear time regardless of how many are dropped.
    retained_slices = zip_with(
        array_prepend(sorted_col, -1),
        array_append(sorted_col, size(lines_col)),
        lambda prev_drop, next_drop: F.slice(
            lines_col, prev_drop + 2, next_drop - prev_drop - 1
        ),
    )
    deduplicated_text = array_join(flatten(retained_slices), "\n")
    output_columns = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        **_line_count_columns(
            size(lines_col), coalesce(array_size(dropped_col), lit(0))
        ),
    }
    return with_lines.withColumns(output_columns).drop(
        key_col, dropped_col, lines_col, sorted_col
    )
