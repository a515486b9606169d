"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

Dynamic programming counts each word prefix as one token more than the prefix before its last token.
Cumulative sums over the words extend this to the whole text. The counts account for truncation
changing a text's final tokens, so truncation and token budget queries need no re-encoding.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, left, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from tillhouse.llm.documents import select_texts
from tillhouse.llm.lattice import Lattice, BpeMerges
from tillhouse.llm.tasks import Columns, map_texts
from tillhouse.llm.words import code_points

# Pre-tokenization rules: a word is a run of one character class, or a contraction suffix.
UNSEEN, LETTER, DIGIT, SPACE, OTHER = range(5)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def count_tokens(
    documents: DataFrame, counter: PrefixCounter, limit: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, `fit_chars` and `fit_tokens` per row.

    The last two describe the longest prefix that, encoded by itself, has at most `limit` tokens.
    Null and empty texts have zero counts. Duplicate rows are counted separately.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative")
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_batch(batch: pa.Array) -> Columns:
        counts = broadcast_counter.value.prefix_counts(batch)
        totals = counts.values[counts.offsets[1:] - 1]
        within_limit = np.flatnonzero(counts.values <= limit)
        longest = within_limit[np.searchsorted(within_limit, counts.offsets[1:]) - 1]
        byte_lengths = RaggedArray.from_binary(batch).lengths
        return (
            byte_lengths,
            totals,
            totals > limit,
            longest - counts.starts,
            counts.values[longest],
        )

    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_texts(select_texts(documents), count_batch, schema)


def prefix_tables(documents: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Return `doc_id`, `text` and `prefix_tokens`, the token counts by prefix length in characters.

    Persist the result to query it repeatedly with `truncated` or by indexing the array.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_prefixes(batch: pa.Array) -> Columns:
        return batch, broadcast_counter.value.prefix_counts(batch).to_lists()

    return map_texts(
        select_texts(documents), count_prefixes, "text string, prefix_tokens array<int>"
    )


def truncated(budget: Column | int) -> Column:
    """Return the longest text prefix of at most `budget` tokens, given `prefix_tables` output."""
    valid_lengths = transform(
        "prefix_tokens", lambda tokens, size: when(tokens <= budget, size)
    )
    return left("text", array_max(valid_lengths))


@dataclass(frozen=True)
class PrefixCounter:
    """Prefix token counter for a byte-level BPE vocabulary. Each special token counts as one."""

    lattice: Lattice
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> PrefixCounter:
        """Load a `tokenizers` JSON file. Only the driver needs access to the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        options = ("single_word", "lstrip", "rstrip")
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or model.get("ignore_merges")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[option] for token in spec["added_tokens"] for option in options
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        to_bytes = _byte_level_mapping()
        pieces = [piece.translate(to_bytes) for piece in model["vocab"]]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        decoded_pairs = (
            tuple(part.translate(to_bytes) for part in pair) for pair in pairs
        )
        ranks = {pair: rank for rank, pair in enumerate(decoded_pairs)}
        special_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(Lattice(pieces, merges=BpeMerges(pieces, ranks)), special_tokens)

    def prefix_counts(self, batch: pa.Array) -> RaggedArray:
        """Return the token counts of each text's first 0, 1, 2, ... characters."""
        text = _CharacterBatch(batch, self.specials)
        char_classes = self._kinds(text.points)
        is_word_start, last_spaces, long_contractions = text.word_starts(char_classes)
        counts_by_byte = lengths_to_offsets(
            self._steps(text.words(np.flatnonzero(is_word_start))).values
        )
        counts = counts_by_byte[text.byte_offsets]

        # If a prefix ends in whitespace, its last space has no word to join and stays in the run.
        run_starts = np.flatnonzero(run_start_mask(char_classes) | text.fresh[:-1])
        run_starts = run_starts[
            np.searchsorted(run_starts, last_spaces, side="right") - 1
        ]
        counts[last_spaces + 1] = (
            counts[run_starts]
            + self._steps(text.cut(run_starts, last_spaces + 1)).sums()
        )
        # A three-character contraction truncated to two splits into an apostrophe and a letter.
        counts[long_contractions + 2] = counts[long_contractions + 1] + 1
        # A special token counts as ordinary text until it is complete, then as a single token.
        tokens_saved = np.zeros(len(counts), np.int64)
        for starts, ends in text.specials:
            tokens_saved[ends] = counts[ends] - counts[starts] - 1
        counts -= np.cumsum(tokens_saved)

        sizes = np.diff(text.offsets) + 1
        table = RaggedArray(counts, text.offsets).slices(text.offsets[:-1], sizes)
        return RaggedArray(
            table.values - np.repeat(counts[text.offsets[:-1]], sizes), table.offsets
        )

    def _steps(self, words: RaggedArray) -> RaggedArray:
        """Return the change in each word's prefix token count at every byte."""
        distinct, inverse = words.distinct()
        deltas = np.diff(self.lattice.search(distinct).piece_count, prepend=np.int32(0))
        deltas[distinct.starts] = 1
        return RaggedArray(deltas, distinct.offsets).take(inverse)

    def _kinds(self, codepoints: np.ndarray) -> np.ndarray:
        for codepoint in np.unique(
            codepoints[self._kind_of.take(codepoints) == UNSEEN]
        ).tolist():
            self._kind_of[codepoint] = _classify_character(chr(codepoint))
        return self._kind_of.take(codepoints)

    @cached_property
    def _kind_of(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


class _CharacterBatch:
    """The concatenated characters of a batch of texts."""

    def __init__(self, batch: pa.Array, special_tokens: tuple[str, ...]):
        characters = code_points(batch.to_pylist())
        self.points = characters.values
        self.offsets = characters.offsets
        self._bytes = RaggedArray.from_binary(batch)
        self.byte_offsets = np.flatnonzero(
            np.append(self._bytes.values & 0xC0 != 0x80, True)
        )
        # Pre-tokenization restarts at each text and after each special token.
        self.fresh = np.zeros(len(self.points) + 1, bool)
        self.fresh[self.offsets] = True
        self.specials = []
        for token in special_tokens:
            starts = self._matching(np.flatnonzero(self.points == ord(token[0])), token)
            self.specials.append((starts, starts + len(token)))
            self.fresh[starts + len(token)] = True

    def word_starts(
        self, char_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a word-start mask and the positions where truncation changes pre-tokenization.

        The two cases are the last of several spaces before a word and three-character contractions.
        """
        is_word_start = np.append(run_start_mask(char_classes), True) | self.fresh
        is_space = char_classes == SPACE
        before_word = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~self.fresh[1:-1])
        last_spaces = before_word[~is_word_start[before_word]]
        is_word_start[before_word] = True
        is_word_start[before_word + 1] = self.points[before_word] != ord(" ")

        apostrophes = np.flatnonzero((self.points == ord("'")) & is_word_start[:-1])
        matches = {
            suffix: self._matching(apostrophes, suffix) for suffix in CONTRACTIONS
        }
        for suffix, starts in matches.items():
            is_word_start[starts + 1] = False
            is_word_start[starts + len(suffix)] = True
        long_contractions = np.concatenate(
            [starts for suffix, starts in matches.items() if len(suffix) == 3]
        )
        return is_word_start, last_spaces, long_contractions

    def words(self, boundaries: np.ndarray) -> RaggedArray:
        """Split the batch's bytes at the given character boundaries."""
        return RaggedArray(self._bytes.values, self.byte_offsets[boundaries])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Return the bytes of the given character ranges."""
        byte_starts = self.byte_offsets[starts]
        return self._bytes.slices(byte_starts, self.byte_offsets[ends] - byte_starts)

    def _matching(self, starts: np.ndarray, pattern: str) -> np.ndarray:
        """Filter `starts`, which match the first character of `pattern`, to full matches."""
        for offset, character in enumerate(pattern[1:], start=1):
            starts = starts[~self.fresh[starts + offset]]
            starts = starts[self.points[starts + offset] == ord(character)]
        return starts


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", DIGIT: "0", SPACE: "\n"}
    return next(
        (k for k, example in examples.items() if len(split(example + character)) == 1),
        OTHER,
    )


def _byte_level_mapping() -> dict[int, int]:
    """Map byte-level BPE placeholders (U+0100 onward) back to space and non-printable bytes."""
    escaped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped, start=0x100))
