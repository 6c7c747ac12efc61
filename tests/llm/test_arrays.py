"""Tests for the array and tokenisation helpers against plain Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import arrays
from starload.llm.words import Words, tokenise_alphanumeric, tokenise_whitespace

hypothesis_settings = settings(deadline=None, database=None, max_examples=60)
texts = st.lists(
    st.none() | st.text("aZé世🙂 \t\n\x0b\x00 .,'9", max_size=12), max_size=6
)
lengths = st.lists(st.integers(0, 20), max_size=8)


def spans(words: Words) -> list[list[list[int]]]:
    tokens = [
        words.symbols[start : end - 1].tolist() for start, end in pairwise(words.bounds)
    ]
    return [tokens[start:end] for start, end in pairwise(words.offsets)]


@hypothesis_settings
@given(texts)
def test_tokenise_whitespace_splits_on_ascii_whitespace(values):
    column = pa.array(["skipped", *values], pa.string())[1:]
    expected = [
        [list(word) for word in (text or "").encode().lower().split()]
        for text in values
    ]
    assert spans(tokenise_whitespace(column)) == expected


@hypothesis_settings
@given(texts)
def test_tokenise_alphanumeric_ignores_case_and_punctuation(values):
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in values]
    words = tokenise_alphanumeric(pa.array(values, pa.string()))
    assert spans(words) == [
        [list(map(ord, word)) for word in tokens] for tokens in expected
    ]
    pairs = set(
        zip((word for tokens in expected for word in tokens), words.hashes().values)
    )
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@hypothesis_settings
@given(lengths, st.integers(1, 6), st.integers(1, 6))
def test_sliding_windows_cover_rows_without_crossing_boundaries(sizes, stride, overlap):
    offsets = arrays.lengths_to_offsets(sizes)
    windows = arrays.sliding_windows(offsets, stride + overlap, stride)
    covered = arrays.concat_ranges(windows.starts, windows.lengths)
    assert set(covered) == set(range(sum(sizes)))
    assert (
        arrays.offsets_to_row_indices(offsets)[covered]
        == windows.owners.repeat(windows.lengths)
    ).all()


@hypothesis_settings
@given(lengths)
def test_bounded_slices_respect_limit_unless_single_row_exceeds_it(sizes):
    chunks = [
        sizes[row_slice] for row_slice in arrays.bounded_slices(np.array(sizes), 15)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 15 or len(chunk) == 1 for chunk in chunks)


def test_row_sums_are_zero_for_empty_rows():
    offsets = arrays.lengths_to_offsets([0, 2, 0, 1, 0])
    assert arrays.row_sums(np.array([1, 2, 4]), offsets).tolist() == [0, 3, 0, 4, 0]
