"""Tests for the unigram tokenizer: optimal Viterbi segmentation, SentencePiece parity and lossless decoding."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from labtally.llm import unigram
from labtally.llm.double_array import STOP_BYTE, DoubleArrayTrie
from labtally.llm.pieces import SPACE_MARKER, PieceVocabulary
from labtally.llm.queries import document_pieces
from labtally.llm.unigram import UnigramTokenizer, decode_documents, encode_documents
from tests.llm.corpus import prose
from tests.results import get_physical_plan, collect_rows

SCORES = st.dictionaries(
    st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=4), st.floats(-9, -1), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer(pieces) -> UnigramTokenizer:
    return UnigramTokenizer(pieces)


def vocabulary(scores: dict[str, float]) -> PieceVocabulary:
    return PieceVocabulary(
        256 + len(scores),
        {piece: 256 + i for i, piece in enumerate(scores)},
        scores,
        tuple(range(256)),
    )


def viterbi_score(text: str, scores: dict[str, float]) -> float:
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = [
            best_scores[start] + scores.get(text[start:end], -math.inf)
            for start in range(end)
        ]
        best_scores.append(
            max(*candidates, best_scores[-1] + min(scores.values()) - 10)
        )
    return best_scores[-1]


def serialize_unigram_model(pieces: PieceVocabulary) -> bytes:
    """Serialize the pieces and scores as a SentencePiece unigram model with byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    special = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    fallback = [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    normal = [encode_piece(text, score, 1) for text, score in pieces.scores.items()]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    return b"".join(
        [
            *special,
            *fallback,
            *normal,
            encode_field(2, unigram_with_fallback),
            encode_field(3, keep_whitespace),
        ]
    )


@settings(database=None, deadline=None)
@given(st.sets(st.text("\0abé", min_size=1, max_size=4)), st.text("\0abé"))
def test_trie_finds_all_key_occurrences(keys, text):
    key_ids = {key.encode(): i for i, key in enumerate(keys)}
    data = text.encode()

    matches = DoubleArrayTrie(key_ids).matches(
        np.frombuffer(data + STOP_BYTE, np.uint8)
    )

    expected = [
        (start, key)
        for key in key_ids
        for start in range(len(data))
        if data.startswith(key, start)
    ]
    assert sorted(zip(*matches, strict=True)) == sorted(
        (start, start + len(key), key_ids[key]) for start, key in expected
    )


@settings(database=None, deadline=None)
@given(SCORES, st.lists(st.text("abéc ", min_size=1), min_size=1))
def test_segmentation_has_optimal_score(scores, texts):
    piece_scores = list(scores.values())
    fallback_score = min(scores.values()) - 10

    encoded = UnigramTokenizer(vocabulary(scores)).encode(pa.array(texts)).to_pylist()

    for text, ids in zip(texts, encoded, strict=True):
        score = sum(
            (
                piece_scores[piece_id - 256]
                if piece_id >= 256
                else fallback_score * (piece_id >> 6 != 0b10)
            )
            for piece_id in ids
        )
        assert score == pytest.approx(
            viterbi_score(f" {text}".replace(" ", SPACE_MARKER), scores)
        )


def test_prefers_optimal_over_greedy_segmentation_and_breaks_ties_by_longer_last_piece():
    scores = {
        SPACE_MARKER: -1,
        "ab": -1,
        "c": -5,
        "a": -2,
        "bc": -2,
        "xy": -1,
        "z": -1,
        "x": -1,
        "yz": -1,
    }
    ids = vocabulary(scores).ids

    encoded = UnigramTokenizer(vocabulary(scores)).encode(pa.array(["abcxyz"]))

    assert encoded.to_pylist() == [
        [ids[piece] for piece in (SPACE_MARKER, "a", "bc", "x", "yz")]
    ]


def test_ids_match_sentencepiece_library(pieces, tmp_path):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(pieces))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        prose(seed, 12, language)
        for seed in range(40)
        for language in ("en", "de", "fr")
    ]
    texts += [
        "",
        " ",
        "  Two  spaces,\ta tab\nand \N{TOOTH} 漢字 12345 ",
        "def f(x):\n        return x",
    ]

    encoded = UnigramTokenizer(
        PieceVocabulary.load(str(tmp_path / "unigram.model"))
    ).encode(pa.array(texts))

    assert encoded.to_pylist() == reference.encode(texts)


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text() | st.text(f" a{SPACE_MARKER}<s>"), min_size=1))
def test_arbitrary_text_round_trips(tokenizer, texts):
    decoded = tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string())))

    assert decoded.cast(pa.large_string()).to_pylist() == texts


def test_segmentation_is_unchanged_when_word_exceeds_lattice_size(
    tokenizer, monkeypatch
):
    texts = pa.array(
        [
            "a" * 1001,
            f"x{' ' * 777}\N{TOOTH}",
            prose(0, 300).replace(" ", "") + "the" * 200,
        ]
    )
    single_lattice_ids = tokenizer.encode(texts)

    monkeypatch.setattr(unigram, "LATTICE_BYTES", 7)

    assert tokenizer.encode(texts) == single_lattice_ids


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        UnigramTokenizer(PieceVocabulary(1, {"a": 0}, {"a": -1.0}, ()))


def test_edge_case_rows_round_trip_without_shuffle(odd_documents, table, tokenizer):
    encoded_df = encode_documents(odd_documents, tokenizer, verify=True)

    decoded_df = decode_documents(encoded_df, tokenizer)

    assert Counter(decoded_df.collect()) == Counter(
        odd_documents.select("doc_id", "text").collect()
    )
    assert collect_rows(encoded_df.filter("doc_id < 2")) == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert (
        decode_documents(encode_documents(table([]), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(
    spark, pieces, tokenizer
):
    ids = [
        1,
        pieces.ids[f"{SPACE_MARKER}the"],
        None,
        -1,
        10**12,
        pieces.byte_ids[0xC3],
        2,
    ]

    decoded_df = decode_documents(
        spark.createDataFrame([(0, ids)], "doc_id int, piece_ids array<long>"),
        tokenizer,
    )

    assert decoded_df.collect() == [(0, "the\N{REPLACEMENT CHARACTER}")]


def test_all_sample_documents_round_trip(spark, sample):
    assert collect_rows(
        document_pieces(spark, sample).groupBy("round_trip").count()
    ) == [(True, 1000)]
