"""Format conversations as training text, with the character spans used to compute the loss.

Each turn is rendered as `<|im_start|>ROLE\\nTEXT<|im_end|>\\n`. To prevent delimiter injection, any
`<` followed by zero or more backslashes and `|` is escaped with an extra backslash, which
`unescape` removes. Roles are URL-encoded, which leaves the standard ones unchanged.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    spark_partition_id,
    url_encode,
    xxhash64,
)

from starload.llm.arrays import (
    RaggedArray,
    bounded_slices,
    bytes_of,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from starload.llm.corpus import SLICE_BYTES, map_groups, text_or_empty
from starload.operators.joins import lookup_join
from starload.operators.ordering import number_rows
from starload.scratch import materialise

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 4096

_ESCAPED_PATTERN = re.compile(r"<\\(\\*\|)")
_PART_KEYS = ("conv_id", "part")
_CHUNK_KEYS = (*_PART_KEYS, "piece")
_TURN_ORDER = ("turn", "header", "content")
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, piece bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one `text` per conversation.

    `loss_spans` holds the zero-based, half-open character ranges of the `trained_roles` messages.
    To keep each conversation within a task's memory, every `turns_per_part` turn numbers form a
    `part`. If duplicate or null turn numbers make a part larger than that, it is split into chunks
    (`piece`) of that size. Order by `part`, then `piece`, to reassemble a conversation.

    A null role or text is treated as empty. Ties on turn are broken by role, then text, and
    duplicate rows are kept. Rows with a null turn come last, in the null part. Rows with a null
    `conv_id` form one conversation. Text is never truncated, empty input returns no rows, and
    other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part holds at least one turn")
    encoded_turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        expr(f"turn DIV {turns_per_part:d}").alias("part"),
        "turn",
        url_encode(text_or_empty("role")).alias("header"),
        _escape(text_or_empty()).alias("content"),
        text_or_empty("role").isin(*trained_roles).alias("trained"),
    )
    chunks = _chunk_turns(encoded_turns, turns_per_part).withColumn(
        "key", xxhash64(*_CHUNK_KEYS)
    )
    return map_groups(
        chunks,
        "key",
        _format_batch,
        _FORMATTED_SCHEMA,
        then_by=[*_CHUNK_KEYS, *_TURN_ORDER],
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, original text) pairs."""
    turns = (turn.removesuffix(TURN_END) for turn in formatted.split(TURN_START)[1:])
    split_turns = (turn.partition(ROLE_END) for turn in turns)
    return [(unquote_plus(role), unescape(text)) for role, _, text in split_turns]


def unescape(content: str) -> str:
    """Restore the original text of a turn by removing delimiter escaping."""
    return _ESCAPED_PATTERN.sub(r"<\1", content)


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _chunk_turns(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Add a `piece` column that splits each part into chunks of at most `chunk_size` turns.

    Only oversized parts need row numbers, and their sort is distributed across all tasks.
    """
    oversized_parts = materialise(
        turns.groupBy(*_PART_KEYS).count().filter(col("count") > chunk_size)
    )
    unchunked = turns.withColumn("piece", lit(0).cast("long"))
    if oversized_parts.isEmpty():
        return unchunked
    regular, oversized = (
        lookup_join(unchunked, oversized_parts, _PART_KEYS, how, null_safe=True)
        for how in ("anti", "semi")
    )
    # Duplicate turns are interchangeable. Adding the source partition ID lets the sort split them.
    with_origin = oversized.withColumn("origin", spark_partition_id())
    numbered = number_rows(with_origin, [*_PART_KEYS, *_TURN_ORDER, "origin"], "number")
    part_starts = materialise(
        numbered.groupBy(*_PART_KEYS).agg(F.min("number").alias("first_number"))
    )
    chunked = lookup_join(numbered, part_starts, _PART_KEYS, null_safe=True).select(
        *turns.columns,
        expr(f"(number - first_number) DIV {chunk_size:d}").alias("piece"),
    )
    return regular.unionByName(chunked)


def _format_batch(turns: pa.RecordBatch) -> tuple:
    """Format all conversations in a sorted batch using vectorised operations."""
    delimiters = TURN_START, ROLE_END, TURN_END
    start, role_end, end = (
        pa.repeat(delimiter, len(turns)) for delimiter in delimiters
    )
    segments = [start, turns["header"], role_end, turns["content"], end]
    chunk_offsets = np.unique(
        np.concatenate([_run_offsets(turns[name]) for name in _CHUNK_KEYS])
    )
    assembled = _interleave([bytes_of(segment) for segment in segments])
    texts = (
        RaggedArray(assembled.values, assembled.offsets[chunk_offsets])
        .to_binary()
        .view(pa.string())
    )

    char_offsets = lengths_to_offsets(
        sum(pc.utf8_length(segment).to_numpy() for segment in segments)
    )
    ends = (
        char_offsets[1:]
        - len(TURN_END)
        - np.repeat(char_offsets[chunk_offsets[:-1]], np.diff(chunk_offsets))
    )
    starts = ends - pc.utf8_length(turns["content"]).to_numpy()
    trained_indices = np.flatnonzero(turns["trained"])
    spans = pa.StructArray.from_arrays(
        [starts[trained_indices], ends[trained_indices]], ["start", "end"]
    )
    loss_spans = RaggedArray(
        spans, np.searchsorted(trained_indices, chunk_offsets)
    ).to_lists()
    chunk_keys = turns.select(_CHUNK_KEYS).take(chunk_offsets[:-1])
    return *chunk_keys.columns, np.diff(chunk_offsets), texts, loss_spans


def _interleave(segments: list[RaggedArray]) -> RaggedArray:
    """Interleave the segments row by row into a single Arrow buffer."""
    lengths = np.stack([segment.lengths for segment in segments], axis=1)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        for rows in bounded_slices(lengths[:, i], SLICE_BYTES):
            source = segment.values[
                segment.offsets[rows.start] : segment.offsets[rows.stop]
            ]
            buffer[concat_ranges(starts[rows, i], lengths[rows, i])] = source
    return RaggedArray(buffer, offsets[:: len(segments)])


def _run_offsets(column: pa.Array) -> np.ndarray:
    return run_offsets(
        column.dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
