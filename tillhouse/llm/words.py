"""Word tokenization for batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    span_mask,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Token spans within a document: zero-based, with an exclusive end.
SPANS = "array<struct<start: int, end: int>>"

_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened tokens of a batch of texts. The tokens of text `i` start at `offsets[i]`."""

    spellings: RaggedArray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def by_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-token values into one row per text."""
        return RaggedArray(values, self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every n-gram of `size` tokens."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def joined(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the tokens selected by `mask` with single spaces, `counts[i]` tokens in row `i`."""
        tokens = self.spellings.to_binary().filter(mask)
        rows = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts), pa.int32()), tokens
        )
        return pc.binary_join(rows, pa.scalar(b" "))

    def spans_of(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of tokens selected by `mask`, as `SPANS`."""
        starts, ends = self.by_text(mask).runs()
        offsets = np.searchsorted(starts, self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(offsets))
        bounds = [pa.array(bound - text_starts, pa.int32()) for bound in (starts, ends)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens inside each text's `SPANS`, which may overlap or be null."""
        text_starts = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            text_starts + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        return span_mask(len(self), starts, ends)


def tokenize_whitespace(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split on ASCII whitespace, optionally lowercasing A-Z."""
    return _tokenize_ascii(texts, _NOT_SPACE, lower)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return _tokenize_ascii(texts, _ALPHANUMERIC, lower=True)


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Extract runs of Unicode letters as lowercase code points."""
    characters = code_points(texts.to_pylist())
    letters = _build_lowercase_table()[characters.values]
    return _split_by_mask(letters, RaggedArray(letters > 0, characters.offsets))


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Convert each text to a row of code points."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        values, lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def _tokenize_ascii(
    texts: pa.Array, token_byte_table: bytes, lower: bool
) -> TokenizedTexts:
    rows = RaggedArray.from_binary(texts)
    data = rows.values.tobytes()
    token_mask = np.frombuffer(data.translate(token_byte_table), bool)
    symbols = np.frombuffer(data.lower() if lower else data, np.uint8)
    return _split_by_mask(symbols, RaggedArray(token_mask, rows.offsets))


def _split_by_mask(symbols: np.ndarray, token_mask: RaggedArray) -> TokenizedTexts:
    starts, ends = token_mask.runs()
    tokens = RaggedArray(symbols[token_mask.values], lengths_to_offsets(ends - starts))
    return TokenizedTexts(tokens, np.searchsorted(starts, token_mask.offsets))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
