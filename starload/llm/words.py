"""Vectorised character and word tokenisation that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starload.llm.arrays import (
    RaggedArray,
    SpanHasher,
    bounded_slices,
    bytes_of,
    lengths_to_offsets,
)

SPACE = ord(" ")
WHITESPACE = " \t\n\x0b\x0c\r"
# Hashing uses about 30 bytes per character, so long texts are hashed in cache-sized batches.
HASHED_AT_ONCE = 2**16

_ASCII_FOLDING = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE)).lower()
# Basic Multilingual Plane lookup table: lowercases alphanumerics and maps the rest to a space.
_UNICODE_FOLDING = np.array(
    [
        ord(char.lower()[0]) if char.isalnum() else SPACE
        for char in map(chr, range(2**16))
    ],
    np.uint16,
)


class Words(NamedTuple):
    """Tokenised texts in one flat buffer, with a trailing space after each word.

    Word `w` is `symbols[bounds[w]:bounds[w + 1]]`. Text `i` contains the words from `offsets[i]` to
    `offsets[i + 1]` (exclusive).
    """

    symbols: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        hashes = np.empty(len(self.bounds) - 1, np.uint64)
        for batch in bounded_slices(np.diff(self.bounds), HASHED_AT_ONCE):
            start = self.bounds[batch.start]
            bounds = self.bounds[batch.start : batch.stop + 1]
            hash_spans = SpanHasher(self.symbols[start : bounds[-1]])
            hashes[batch] = hash_spans(bounds[:-1] - start, bounds[1:] - start)
        return RaggedArray(hashes, self.offsets)

    def to_binary(self) -> pa.Array:
        """Return a zero-copy Arrow binary array with one value per word."""
        return RaggedArray(
            self.symbols, self.bounds * self.symbols.itemsize
        ).to_binary()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    strings = decode_texts(texts)
    values = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray(values, lengths_to_offsets([len(text) for text in strings]))


def tokenise_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, stored as 16-bit code points."""
    code_points = to_code_points(texts)
    return _split_words(
        _UNICODE_FOLDING.take(code_points.values, mode="clip"), code_points.offsets
    )


def tokenise_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace into UTF-8 words, lowercasing only A-Z."""
    raw = bytes_of(texts)
    normalised = np.frombuffer(raw.values.tobytes().translate(_ASCII_FOLDING), np.uint8)
    return _split_words(normalised, raw.offsets)


def _split_words(symbols: np.ndarray, offsets: np.ndarray) -> Words:
    """Split symbols into words at spaces and text boundaries."""
    delimited = np.insert(symbols, offsets, SPACE)
    keep_mask = delimited != SPACE
    boundaries = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    keep_mask[ends] = True
    text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(
        delimited[keep_mask], lengths_to_offsets(ends - starts + 1), text_offsets
    )
