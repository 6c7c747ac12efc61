"""Detect training documents contaminated with benchmark test items.

Spark builds a BM25 index of the items' questions and answers. The index is broadcast and queried
locally for each document, so the corpus is never shuffled. Candidates that reach the threshold are
verified word by word. Each entry's threshold is a lower bound on the score of any leak of it, so
retrieval has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starload.llm.arrays import (
    RaggedArray,
    SpanHasher,
    find_sorted_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    sliding_windows,
)
from starload.llm.corpus import document_id, map_slices, make_text_udf
from starload.llm.wand import BlockMaxIndex
from starload.llm.words import tokenise_alphanumeric
from starload.operators.frames import union_all
from starload.operators.joins import lookup_join
from starload.scratch import materialise

# Standard BM25 parameters: term frequency saturation and length normalisation.
BM25_K1, BM25_B = 1.2, 0.75

# Entries are normalised so that any leak scores at least 1. The epsilon allows for rounding error.
_LEAK_SCORE_THRESHOLD = 1 - 1e-6
_MATCHES_TYPE = (
    "array<struct<item_id: bigint, score: double, "
    "question_words: bigint, question_found: bigint, answer_words: bigint, answer_found: bigint>>"
)
_ITEM_PARTS = ("question", "answer")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine when a benchmark item counts as leaked.

    `segment_words`: longer items are scored in segments of this length. Passages are twice as long
        and overlap by half, so a quoted segment always falls within a single passage.
    `shingle_words`: an item's word matches if it is part of a shingle of this length that also
        occurs in the document. Shorter items must match in full.
    `min_overlap`: fraction of a question's or answer's words that must match to count as a leak.
    `min_lone_words`: minimum length for a question or answer to count on its own, since short
        strings such as "B" or "Why?" occur everywhere.
    `min_item_words`: items with fewer words in total are skipped, as they would match by chance.
    """

    segment_words: int = 64
    shingle_words: int = 5
    min_overlap: float = 0.7
    min_lone_words: int = 8
    min_item_words: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise ValueError("Lengths and thresholds must be positive")


class _Items(NamedTuple):
    """The items in one index shard, their shingles, and the entry-to-item mapping."""

    ids: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    question_words: np.ndarray
    of_entry: np.ndarray
    shingles: np.ndarray
    shingle_sizes: list[int]


class _Segments(NamedTuple):
    """Segment postings, with offsets from items to segments and from segments to sorted terms."""

    item_offsets: np.ndarray
    segment_offsets: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and item (`item_id`, `question`, `answer`) leaked in it.

    The columns are `doc_id`, `item_id`, the best passage's `score`, `question_overlap`,
    `answer_overlap` and `leak` ("question", "answer" or "question+answer"). The score is BM25
    normalised by the self-score of the item, or of a segment for long items; only the overlaps
    determine what has leaked. Words are case-insensitive alphanumeric tokens. Each broadcast index
    holds about `index_words` words. Larger benchmarks are split into shards that share BM25
    statistics, and the corpus is scanned once per shard.

    Null or empty texts and items never match, and a missing question or answer has a null overlap.
    Items are deduplicated. Duplicate documents and null IDs are reported like any others. Texts are
    searched in full regardless of length. The result is empty if either input is empty. Other
    columns are ignored.
    """
    search_columns = _build_search_columns(items, rules, index_words)
    return union_all(
        docs.select(document_id(), inline(leaks)) for leaks in search_columns
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag, preserving all columns."""
    for shard, leaks in enumerate(_build_search_columns(items, rules, index_words)):
        # Materialise between passes so executors don't hold two indexes at once.
        docs = (materialise(docs) if shard else docs).filter(F.size(leaks) == 0)
    return docs


def _build_search_columns(
    items: DataFrame, rules: LeakRules, index_words: int
) -> Iterator[Column]:
    """Yield one array column per index shard, listing the leaks found in each text."""
    tokenised = materialise(_tokenise_items(items, rules))
    parts = materialise(_build_part_postings(tokenised, rules))
    segments = materialise(_build_segment_postings(tokenised, rules.segment_words))
    num_shards = math.ceil(
        (tokenised.agg(F.sum(F.size("words"))).first()[0] or 1) / index_words
    )
    for shard in range(num_shards):
        in_shard = pmod(xxhash64("item_no"), lit(num_shards)) == shard
        index = _broadcast_index(
            tokenised.filter(in_shard),
            parts.filter(in_shard),
            segments.filter(in_shard),
            rules,
        )
        matches = make_text_udf(partial(_match_documents, index, rules), _MATCHES_TYPE)(
            "text"
        )
        classified = transform(matches, lambda match: _classify_match(match, rules))
        yield F.filter(classified, lambda match: match["leak"] != "")


def _tokenise_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Tokenise distinct items into word hashes, drop short items and add a unique `item_no`."""

    def tokenise_batch(batch: pa.RecordBatch) -> tuple:
        hashes, offsets = tokenise_alphanumeric(batch["text"]).hashes()
        question_words = np.diff(tokenise_alphanumeric(batch["question"]).offsets)
        return (
            batch["item_id"],
            RaggedArray(hashes.view(np.int64), offsets).to_lists(),
            question_words,
        )

    full_text = concat_ws(" ", "question", "answer").alias("text")
    distinct_items = items.select(
        col("item_id").cast("long"), "question", full_text
    ).distinct()
    schema = "item_id bigint, words array<bigint>, question_words bigint"
    tokenised = map_slices(distinct_items, tokenise_batch, schema)
    return tokenised.filter(F.size("words") >= rules.min_item_words).select(
        "*", monotonically_increasing_id().alias("item_no")
    )


def _build_part_postings(tokenised: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute the `impact` of each `term` for every question or answer that can leak on its own.

    If neither can, the whole item is indexed instead. A leak contains at least `min_overlap` of an
    entry's words, and scores lowest when those are the lowest-weighted ones. Impacts are normalised
    by that minimum score.
    """
    parts = array(
        F.slice("words", 1, col("question_words").cast("int")),
        F.slice("words", col("question_words").cast("int") + 1, F.size("words")),
    )
    standalone = F.filter(parts, lambda part: F.size(part) >= rules.min_lone_words)
    weighted = _weights(
        tokenised, when(F.size(standalone) > 0, standalone).otherwise(array("words"))
    )
    entry_window = Window.partitionBy("item_no", "entry")
    word_weight = col("weight") / col("frequency")
    preceding_words = F.sum("frequency").over(
        entry_window.orderBy(word_weight, "term")
    ) - col("frequency")
    remaining_words = greatest(
        rules.min_overlap * col("length") - preceding_words, lit(0)
    )
    weighted = weighted.withColumn("needed", least("frequency", remaining_words))
    impact = col("weight") / F.sum(col("needed") * word_weight).over(entry_window)
    return weighted.select("term", "item_no", "entry", impact.alias("impact"))


def _build_segment_postings(tokenised: DataFrame, segment_words: int) -> DataFrame:
    """Compute the `impact` of each `term` as a fraction of its segment's total BM25 weight."""
    length = least(F.size("words"), lit(segment_words))
    segments = transform(
        sequence(lit(0), F.size("words") - 1, lit(segment_words)),
        lambda start: F.slice(
            "words", least(start, F.size("words") - length) + 1, length
        ),
    )
    impact = col("weight") / F.sum("weight").over(
        Window.partitionBy("item_no", "entry")
    )
    return _weights(tokenised, segments).select(
        "term", "item_no", "entry", impact.alias("impact")
    )


def _weights(tokenised: DataFrame, word_lists: Column) -> DataFrame:
    """Compute the BM25 `weight` of each `term` per `entry` (one of an item's `word_lists`)."""
    entries = tokenised.select(
        "item_no", posexplode(word_lists).alias("entry", "words")
    )
    num_entries, mean_length = entries.agg(count("*"), avg(F.size("words"))).first()
    frequencies = (
        entries.withColumn("length", F.size("words"))
        .select("item_no", "entry", "length", explode("words").alias("term"))
        .groupBy("item_no", "entry", "length", "term")
        .agg(count("*").alias("frequency"))
    )
    idf = log1p((num_entries - count("*") + 0.5) / (count("*") + 0.5))
    with_idf = lookup_join(
        frequencies, frequencies.groupBy("term").agg(idf.alias("idf")), ["term"]
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / (mean_length or 1))
    weight = (
        col("idf") * col("frequency") * (BM25_K1 + 1) / (col("frequency") + length_norm)
    )
    return with_idf.withColumn("weight", weight)


def _broadcast_index(
    tokenised: DataFrame,
    part_postings: DataFrame,
    segment_postings: DataFrame,
    rules: LeakRules,
) -> Broadcast:
    items = tokenised.toArrow().sort_by("item_no")
    item_numbers = items["item_no"].to_numpy()
    word_lists = items["words"].combine_chunks()
    entry_offsets, *postings = _collect_postings(part_postings, item_numbers)
    index = BlockMaxIndex.of_postings(*postings)
    item_offsets, terms, entries, impacts = _collect_postings(
        segment_postings, item_numbers
    )
    segments = _Segments(item_offsets, run_offsets(entries), terms, impacts)
    words = word_lists.flatten().to_numpy().view(np.uint64)
    word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    _, starts, sizes = sliding_windows(word_offsets, rules.shingle_words)
    item_data = _Items(
        ids=items["item_id"].combine_chunks(),
        words=words,
        word_offsets=word_offsets,
        question_words=items["question_words"].to_numpy(),
        of_entry=offsets_to_row_indices(entry_offsets),
        shingles=np.unique(SpanHasher(words)(starts, starts + sizes)),
        shingle_sizes=np.unique(sizes).tolist(),
    )
    # Broadcast plain tuples so executors can deserialise them without this package installed.
    return tokenised.sparkSession.sparkContext.broadcast(
        tuple(map(tuple, (index, item_data, segments)))
    )


def _collect_postings(
    postings: DataFrame, item_numbers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Number entries across items and return per-item entry offsets, terms, entries and impacts."""
    terms, items, local_entries, impacts = (
        column.to_numpy() for column in postings.toArrow().columns
    )
    terms = terms.view(np.uint64)
    items = np.searchsorted(item_numbers, items)
    counts = np.zeros(len(item_numbers), local_entries.dtype)
    np.maximum.at(counts, items, local_entries + 1)
    entry_offsets = lengths_to_offsets(counts)
    entries = entry_offsets[items] + local_entries
    order = np.lexsort((terms, entries))
    return entry_offsets, terms[order], entries[order], impacts[order]


def _match_documents(
    broadcast: Broadcast, rules: LeakRules, texts: pa.Array
) -> pa.Array:
    """Return each document's candidate items with their scores and matched word counts."""
    index = BlockMaxIndex(*broadcast.value[0])
    items = _Items(*broadcast.value[1])
    segments = _Segments(*broadcast.value[2])
    words = tokenise_alphanumeric(texts).hashes()
    candidates: set[tuple[int, int]] = set()
    for hits in index.search(
        _extract_query_terms(words, items, index.terms), _LEAK_SCORE_THRESHOLD
    ):
        candidates.update(
            zip(hits.queries.tolist(), items.of_entry[hits.entries].tolist())
        )

    @cache
    def get_shingles(row: int, size: int) -> np.ndarray:
        return np.sort(_hash_shingles(words.row(row), size))

    @cache
    def get_passage_terms(row: int) -> tuple[np.ndarray, np.ndarray]:
        return _extract_passage_terms(words.row(row), rules.segment_words)

    item_words = RaggedArray(items.words, items.word_offsets)
    counts = []
    scores = []
    for row, item in sorted(candidates):
        size = min(rules.shingle_words, len(item_words.row(item)))
        shingle_mask = (
            find_sorted_indices(
                get_shingles(row, size), _hash_shingles(item_words.row(item), size)
            )
            >= 0
        )
        word_mask = np.convolve(shingle_mask, np.ones(size)) > 0
        question, answer = np.split(word_mask, [items.question_words[item]])
        counts.append(
            (row, item, len(question), question.sum(), len(answer), answer.sum())
        )
        scores.append(_best_score(*get_passage_terms(row), segments, item))
    rows, item_indices, *overlaps = np.array(counts, np.int64).reshape(-1, 6).T
    matches = pa.StructArray.from_arrays(
        [items.ids.take(item_indices), np.array(scores, float), *overlaps],
        [
            "item_id",
            "score",
            *(
                f"{part}_{suffix}"
                for part in _ITEM_PARTS
                for suffix in ("words", "found")
            ),
        ],
    )
    return RaggedArray(
        matches, np.searchsorted(rows, np.arange(len(texts) + 1))
    ).to_lists()


def _extract_query_terms(
    words: RaggedArray, items: _Items, terms: np.ndarray
) -> RaggedArray:
    """Return each document's distinct terms that occur in a shingle shared with any item."""
    match_mask = np.zeros(len(words.values), bool)
    for size in items.shingle_sizes:
        starts = np.flatnonzero(
            find_sorted_indices(items.shingles, _hash_shingles(words.values, size)) >= 0
        )
        for offset in range(size):
            match_mask[starts + offset] = True
    positions = np.flatnonzero(match_mask)
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    term_indices = find_sorted_indices(terms, words.values[positions])
    pairs = np.unique((rows * len(terms) + term_indices)[term_indices >= 0])
    row_bases = np.arange(len(words.offsets)) * len(terms)
    return RaggedArray(pairs % len(terms), np.searchsorted(pairs, row_bases))


def _extract_passage_terms(
    words: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's distinct (term, passage) pairs as parallel arrays sorted by term."""
    _, starts, lengths = sliding_windows(
        lengths_to_offsets([len(words)]), 2 * stride, stride
    )
    terms = words[concat_ranges(starts, lengths)]
    passages = offsets_to_row_indices(lengths_to_offsets(lengths))
    order = np.argsort(terms, kind="stable")
    terms, passages = terms[order], passages[order]
    distinct = np.append(
        True, (terms[1:] != terms[:-1]) | (passages[1:] != passages[:-1])
    )
    return terms[distinct], passages[distinct]


def _best_score(
    terms: np.ndarray, passages: np.ndarray, segments: _Segments, item: int
) -> float:
    """Return the highest score over all pairs of document passage and item segment."""
    best = 0.0
    for segment in range(*segments.item_offsets[item : item + 2]):
        term_slice = slice(*segments.segment_offsets[segment : segment + 2])
        starts = np.searchsorted(terms, segments.terms[term_slice])
        counts = np.searchsorted(terms, segments.terms[term_slice], "right") - starts
        impacts = np.repeat(segments.impacts[term_slice], counts)
        best = max(
            best, np.bincount(passages[concat_ranges(starts, counts)], impacts, 1).max()
        )
    return best


def _hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    return SpanHasher(words)(slice(None, -size), slice(size, None))


def _classify_match(match: Column, rules: LeakRules) -> Column:
    """Compute a candidate's question and answer overlaps and label the parts that leaked."""
    word_counts = {part: match[f"{part}_words"] for part in _ITEM_PARTS}
    overlap = {
        part: try_divide(match[f"{part}_found"], word_counts[part])
        for part in _ITEM_PARTS
    }
    all_parts_match = least(*overlap.values()) >= rules.min_overlap
    eligible = {
        part: all_parts_match | (word_counts[part] >= rules.min_lone_words)
        for part in _ITEM_PARTS
    }
    leaked = (
        when((overlap[part] >= rules.min_overlap) & eligible[part], part)
        for part in _ITEM_PARTS
    )
    return struct(
        *(match[name].alias(name) for name in ("item_id", "score")),
        *(overlap[part].alias(f"{part}_overlap") for part in _ITEM_PARTS),
        concat_ws("+", *leaked).alias("leak"),
    )
