"""SentencePiece encoding and decoding for unigram and BPE models, using batched Viterbi search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tillhouse.llm.documents import doc_id, select_texts, valid_text
from tillhouse.llm.lattice import Lattice, BpeMerges
from tillhouse.llm.tasks import Columns, map_partitions, map_texts
from tillhouse.llm.words import code_points

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from SentencePiece's model protobuf.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM_MODEL, BPE_MODEL = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

PAIR_HASH_BITS = 22


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document, returning `doc_id` and `piece_ids` without BOS or EOS tokens.

    A null or empty text has no pieces. Duplicate rows are each encoded.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batch(batch: pa.Array) -> Columns:
        return [broadcast_model.value.encode(batch).to_lists()]

    return map_texts(select_texts(documents), encode_batch, "piece_ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of `doc_id` and `piece_ids` into `doc_id` and `text`.

    A null list decodes to an empty text. A null or out-of-vocabulary id decodes to the unknown
    piece, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            id_lists = batch["piece_ids"]
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            ids = RaggedArray(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
            yield batch["doc_id"], broadcast_model.value.decode(ids)

    rows = encoded.select(doc_id(), col("piece_ids").cast("array<int>"))
    return map_partitions(rows, decode_batches, "doc_id long, text binary").select(
        "doc_id", valid_text()
    )


def encode_and_verify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like `encode`, then decode, adding `n_pieces`, `decoded_sha256` and `round_trip`.

    The round trip fails only where the model itself is lossy: through normalisation, on a literal
    word boundary marker (U+2581), or on an unknown character if it has no byte fallback.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def check_round_trip(batch: pa.Array) -> Columns:
        ids = broadcast_model.value.encode(batch)
        decoded = broadcast_model.value.decode(ids)
        digests = [hashlib.sha256(text).hexdigest() for text in decoded.to_pylist()]
        return (
            ids.lengths,
            ids.to_lists(),
            digests,
            pc.equal(decoded, batch.cast(pa.binary())),
        )

    schema = (
        "n_pieces long, piece_ids array<int>, decoded_sha256 string, round_trip boolean"
    )
    return map_texts(select_texts(documents), check_round_trip, schema)


class PieceModel:
    """A SentencePiece model. The library is used only to read the vocabulary and normalise text."""

    def __init__(self, serialized: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        model_type, types = _parse_model_types(serialized)
        if model_type not in (UNIGRAM_MODEL, BPE_MODEL) or {USER_DEFINED, UNUSED} & set(
            types
        ):
            raise ValueError(
                "The model must be unigram or BPE, without user-defined pieces"
            )
        names = processor.id_to_piece(list(range(len(types))))
        scores = processor.get_score(list(range(len(types))))
        pieces = [name if kind == NORMAL else "" for name, kind in zip(names, types)]
        merges = _merges(pieces, scores) if model_type == BPE_MODEL else None
        self._lattice = Lattice(pieces, scores, merges)
        self._unknown = processor.unk_id()
        self._byte_ids = None
        if BYTE in types:
            self._byte_ids = np.array(
                processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
            )

        piece_chars = code_points(pieces)
        self._inside_a_piece = np.zeros(1 << PAIR_HASH_BITS, bool)
        self._inside_a_piece[
            _hash_char_pairs(piece_chars.values)[np.diff(piece_chars.owners) == 0]
        ] = True

        # The second half of the surface table omits the dummy prefix, for a text's first piece.
        dummy_prefix = (
            WORD_BOUNDARY_MARKER
            if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else ""
        )
        unprefixed = [name.removeprefix(dummy_prefix) for name in names]
        self._surfaces = pa.array(
            map(_surface_bytes, names + unprefixed, types * 2), pa.binary()
        )
        self._visible = np.array(types) != CONTROL

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a `.model` file. Only the driver needs access to the file."""
        return cls(Path(path).read_bytes())

    def encode(self, batch: pa.Array) -> RaggedArray:
        """Return the piece ids of each text.

        Texts are split into words between characters that are never adjacent within a piece. No
        path can cross such a boundary, so each distinct word is segmented independently, once.
        """
        text = code_points(
            [self._library.normalize(raw_text) for raw_text in batch.to_pylist()]
        )
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[_hash_char_pairs(text.values)]
        is_boundary[text.offsets] = True
        words = RaggedArray(text.values, np.flatnonzero(is_boundary))
        unique_words, inverse = words.distinct()
        pieces, ends = self._lattice.divide(unique_words)
        if self._byte_ids is not None:
            pieces = self._unknown_as_bytes(pieces, unique_words.values[ends])
        pieces = pieces.take(inverse)
        ids = RaggedArray(
            pieces.values, pieces.offsets[np.searchsorted(words.offsets, text.offsets)]
        )
        return ids if self._byte_ids is not None else self._unknown_runs_as_one(ids)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to UTF-8 bytes."""
        vocab_size = len(self._visible)
        pieces = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self._unknown
        )
        visible = np.flatnonzero(np.append(self._visible[pieces], True))
        first_visible = visible[np.searchsorted(visible, ids.starts)]
        pieces[first_visible[first_visible < ids.offsets[1:]]] += vocab_size
        surfaces = RaggedArray.from_binary(self._surfaces.take(pieces))
        return RaggedArray(surfaces.values, surfaces.offsets[ids.offsets]).to_binary()

    def _unknown_as_bytes(
        self, pieces: RaggedArray, last_code_points: np.ndarray
    ) -> RaggedArray:
        unknown = np.flatnonzero(pieces.values == self._lattice.unknown)
        utf8 = RaggedArray.from_binary(
            pa.array(map(chr, last_code_points[unknown].tolist()), pa.string())
        )
        widths = np.ones(len(pieces.values), np.int64)
        widths[unknown] = utf8.lengths
        ids = np.repeat(pieces.values, widths)
        offsets = lengths_to_offsets(widths)
        ids[concat_ranges(offsets[unknown], utf8.lengths)] = self._byte_ids[utf8.values]
        return RaggedArray(ids, offsets[pieces.offsets])

    def _unknown_runs_as_one(self, ids: RaggedArray) -> RaggedArray:
        is_known = ids.values != self._lattice.unknown
        keep_mask = is_known.copy()
        keep_mask[RaggedArray(~is_known, ids.offsets).runs()[0]] = True
        values = np.where(is_known, ids.values, self._unknown)[keep_mask]
        return RaggedArray(values, lengths_to_offsets(keep_mask)[ids.offsets])


def _hash_char_pairs(chars: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points. A collision only results in a longer word."""
    return (chars[:-1] * np.uint32(40_503) + chars[1:]) & np.uint32(
        (1 << PAIR_HASH_BITS) - 1
    )


def _merges(pieces: Sequence[str], scores: Sequence[float]) -> BpeMerges:
    """Derive SentencePiece's merge rules: any two pieces that form a piece, highest score first."""
    vocab = set(pieces)
    piece_ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
    ranks = {
        (piece[:split], piece[split:]): rank
        for piece, rank in zip(pieces, piece_ranks)
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    return BpeMerges(pieces, ranks)


def _surface_bytes(name: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(name.strip("<>"), 16)])
    return (
        {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        .get(kind, name.replace(WORD_BOUNDARY_MARKER, " "))
        .encode()
    )


def _parse_model_types(model: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which the library does not expose."""
    fields = list(_iter_protobuf_fields(model))
    trainer = dict(_iter_protobuf_fields(dict(fields).get(TRAINER_FIELD, b"")))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == PIECES_FIELD
    ]
    return trainer.get(TYPE_FIELD, UNIGRAM_MODEL), [
        p.get(TYPE_FIELD, NORMAL) for p in pieces
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
