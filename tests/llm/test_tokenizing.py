"""Tests for the transducer-based tokenizer against ``sentencepiece``, using a published model and small handwritten models."""

import struct
from itertools import product
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ordermart.llm import piece_model as spec
from ordermart.llm.piece_model import read_piece_model
from ordermart.llm.queries import (
    PIECE_MODEL_FILE,
    load_default_piece_model,
    sentencepiece_tokens,
)
from ordermart.llm.tables import read_corpus_table
from ordermart.llm.tokenizing import decode_ids, encode_texts
from ordermart.workspace import create_local_dataframe
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=str(Path(tokenizer_dir) / PIECE_MODEL_FILE)
    )


def encode_message(*fields) -> bytes:
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def write_model(
    path: Path,
    scores: dict[str, float],
    model_type: int,
    add_prefix: int = 1,
    fallback: int = 1,
) -> str:
    pieces = [
        ("<unk>", 0.0, spec.UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, spec.BYTE) for byte in range(256)),
    ]
    pieces += [(piece, score, spec.NORMAL) for piece, score in scores.items()]
    piece_fields = (
        (spec.PIECE, encode_message(*enumerate((text.encode(), *rest), 1)))
        for text, *rest in pieces
    )
    trainer_spec = encode_message(
        (spec.MODEL_TYPE, model_type), (spec.BYTE_FALLBACK, fallback)
    )
    normaliser_spec = encode_message(
        (spec.ADD_PREFIX, add_prefix), (spec.SQUEEZE_SPACES, 0)
    )
    path.write_bytes(
        encode_message(
            *piece_fields,
            (spec.TRAINER, trainer_spec),
            (spec.NORMALISER, normaliser_spec),
        )
    )
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng = Random(17)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, 32_000)
    ]
    edge_cases = [
        " ",
        "   ",
        "▁",
        "ā",
        "\n",
        "\r",
        "<s>",
        "<0x41>",
        "𝔘",
        "ͳ",
        "\x00",
        "=",
        "a",
        "e",
    ]
    texts = [
        "".join(rng.choices(fragments, k=30))
        for fragments in (pieces, pieces[:900], edge_cases)
        for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, "a" * 5001, " " * 333, "漢字" * 9000]),
        *make_edge_case_rows(),
    ]
    model = load_default_piece_model()
    decoded_df = decode_ids(encode_texts(documents(spark, rows), model), model)
    expected = [
        (
            (
                doc_id,
                ids := library.encode(text),
                len(ids),
                "▁" not in text,
                text.replace("▁", " "),
            )
            if text is not None
            else (doc_id, None, 0, True, None)
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        decoded_df, "doc_id", "token_ids", "n_tokens", "round_trip", "decoded"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("kind", "prefix", "seed"), list(product((spec.BPE, spec.UNIGRAM), (0, 1), (1, 2)))
)
def test_encoding_with_random_scores_matches_sentencepiece(
    spark, tmp_path, kind, prefix, seed
):
    rng = Random(seed)
    multi_char_pieces = [
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(120)
    ]
    draw_score = (
        (lambda: float(-rng.randint(1, 30)))
        if kind == spec.BPE
        else (lambda: -rng.randint(64, 640) / 64)
    )
    scores = {piece: draw_score() for piece in [*"abc▁", *multi_char_pieces]}
    path = write_model(tmp_path / "small.model", scores, kind, prefix)
    texts = [
        "".join(rng.choices("abc é", [5, 5, 5, 3, 1], k=rng.randint(0, 25)))
        for _ in range(500)
    ]
    encoded_df = encode_texts(
        documents(spark, enumerate(texts)), read_piece_model(path)
    )
    processor = SentencePieceProcessor(model_file=path)
    for (_, ids, round_trip), text in zip(
        collect_sorted_rows(encoded_df, "doc_id", "token_ids", "round_trip"),
        texts,
        strict=True,
    ):
        assert round_trip
        if kind == spec.BPE:
            assert ids == processor.encode(text)
        else:
            # Compare total scores, since several segmentations can be equally likely.
            assert sum(map(processor.get_score, ids)) == sum(
                map(processor.get_score, processor.encode(text))
            )


@pytest.mark.parametrize(
    ("rules", "squeeze", "prefix"),
    [("nmt_nfkc", 1, 1), ("nmt_nfkc_cf", 1, 0), ("nfkc", 0, 1), ("identity", 1, 1)],
)
def test_normalisation_matches_sentencepiece(spark, tmp_path, rules, squeeze, prefix):
    rng = Random(20)
    base_model_path = write_model(
        tmp_path / "plain.model",
        dict.fromkeys([*"aefié▁", "fi", "▁a", "▁▁"], -1.0),
        spec.BPE,
        prefix,
    )
    whitespace_spec = encode_message(
        (
            spec.NORMALISER,
            encode_message((spec.SQUEEZE_SPACES, squeeze), (spec.ESCAPE_SPACES, 1)),
        )
    )
    character_map = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    path = tmp_path / "normalising.model"
    path.write_bytes(
        character_map + Path(base_model_path).read_bytes() + whitespace_spec
    )
    # Ligatures, fullwidth and halfwidth forms, combining marks, Hangul jamo, control characters and whitespace variants.
    alphabet = "aeAÉ   ▁\t\n\x00\x01\u00a0\u200b\u3000ﬁＡ½™¨ｶﾞ\u0301\u0302\u0323\u1100\u1161\u11a8\ufdfa😀"
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in [*range(20)] * 100 + [100_000]
    ]
    encoded_df = encode_texts(
        documents(spark, [*enumerate(texts), (-1, None)]), read_piece_model(path)
    )
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == [
        (-1, None),
        *enumerate(expected),
    ]


def test_decodes_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("hello")
    cases = [
        ([1, *hello_ids, 2, *hello_ids], "hello hello"),
        ([1], ""),
        ([0, None, -5, 10**6], " ⁇ " * 4),
        ([3 + 0xFF], "�"),
    ]
    tokens_df = create_local_dataframe(
        spark,
        [(i, ids) for i, (ids, _) in enumerate(cases)],
        "at int, token_ids array<int>",
    )
    decoded_rows = collect_sorted_rows(
        decode_ids(tokens_df, load_default_piece_model()), "at", "decoded"
    )
    assert [text for _, text in decoded_rows] == [text for _, text in cases]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        read_piece_model(
            write_model(tmp_path / "lossy.model", {"a": -1.0}, spec.BPE, fallback=0)
        )


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, library):
    sample_rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        sentencepiece_tokens(spark, sample_dir), "doc_id", "token_ids", "round_trip"
    )
    assert actual == [
        (doc_id, library.encode(text), True) for doc_id, text in sample_rows
    ]
