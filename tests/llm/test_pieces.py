"""Test encoding and decoding against the `sentencepiece` library, and verify round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import assert_rows, collect_rows
from tillhouse.llm.pieces import PieceModel, decode, encode, encode_and_verify
from tillhouse.llm.queries import PIECE_VOCABULARY, vocabulary_path
from tillhouse.sources.inputs import create_literal_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def build_unigram_model(scores):
    """Build a serialized unigram model containing `<unk>` followed by the pieces in `scores`."""

    def serialize_piece(piece, score, piece_type):
        payload = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(payload), payload)

    pieces = [
        serialize_piece(piece.encode(), score, 1) for piece, score in scores.items()
    ]
    return b"".join([serialize_piece(b"<unk>", 0, 2), *pieces])


def test_bpe_ids_match_sentencepiece(model, library):
    rng = random.Random(1)
    fragments = [
        piece.replace("▁", " ")
        for piece in library.id_to_piece(list(range(259, 32_000)))
    ]
    fragments += [" ", "   ", "\n", "😀", "\U0001fae8", "<s>", "▁", "\x00"] * 1000
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    texts += [" " * length for length in range(70)] + ["-" * 300, "ab" * 200]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(2)
    pieces = ["▁", "a", "b", "c", "ab", "bc", "ca", "▁a", "▁ab", "abc", "cab", "▁c"]
    serialized = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(9))) for _ in range(2000)]
    unigram_model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids = unigram_model.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    expected_texts = [
        reference.decode(piece_ids) for piece_ids in reference.encode(texts)
    ]
    assert unigram_model.decode(ids).cast(pa.string()).to_pylist() == expected_texts


def test_edge_case_rows_round_trip(spark, model):
    decoded_df = decode(
        encode(make_documents_df(spark, edge_case_rows()), model), model
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in edge_case_rows()])


def test_verification_flags_lossy_round_trips(spark, model, library):
    rows = [(1, " two  spaces"), (2, "a▁b"), (3, None)]
    results = sorted(
        collect_rows(encode_and_verify(make_documents_df(spark, rows), model))
    )
    for (_, count, ids, digest, _), (_, text) in zip(results, rows, strict=True):
        assert ids == library.encode(text or "") and count == len(ids)
        assert digest == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert [row[-1] for row in results] == [True, False, True]


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    word_id, partial_utf8_id = library.piece_to_id(["▁a", "<0xE2>"])
    id_lists = [
        None,
        [library.bos_id(), word_id, library.eos_id()],
        [None, 99_999],
        [partial_utf8_id],
    ]
    encoded_df = create_literal_df(
        spark, enumerate(id_lists), "doc_id long, piece_ids array<int>"
    )
    assert_rows(decode(encoded_df, model), enumerate(["", "a", " ⁇  ⁇ ", "�"]))


def test_empty_table(spark, model):
    assert decode(encode(make_documents_df(spark, []), model), model).count() == 0
