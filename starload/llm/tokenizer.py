"""Byte-level BPE tokenizer, loaded from a rank file on the driver and rebuilt in each task."""

import os
import re
from base64 import b64decode
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex applied before BPE merges; it must match the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


# The encoder overflows its stack on a million consecutive spaces, so text is encoded in chunks.
# Chunks end on a word boundary when possible, where the split pattern would split anyway.
_TEXT_CHUNK_PATTERN = re.compile(
    r"(?s).{1,100000}\Z|.{1,100000}(?<=\S)(?=[ \n])|.{100000}"
)


@dataclass
class Tokenizer:
    """BPE tokenizer. `rank_file` holds the file contents: one base64 token and its id per line."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a tokenizer from `path`, or from the default rank file in TOKENIZER_DIR."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, one greater than the largest id in the vocabulary."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding. It has no special tokens, so input cannot inject `end_of_text`."""
        fields = self.rank_file.split()
        ranks = {
            b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids and append `end_of_text`."""
        encoded_chunks = (
            self.encoding.encode_ordinary(match[0])
            for match in _TEXT_CHUNK_PATTERN.finditer(text)
        )
        chunks_with_eot = chain(encoded_chunks, [[self.end_of_text]])
        return np.concatenate([np.array(ids, self.dtype) for ids in chunks_with_eot])
