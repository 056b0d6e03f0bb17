import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loanloom.llm import queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.piece_model import PieceType
from loanloom.llm.pieces import (
    DEFAULT_MODEL,
    compile_model,
    decode_pieces,
    encode_pieces,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def transducer():
    return compile_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def assert_matches_reference_tokenizer(transducer, reference, texts: list[str]) -> None:
    encoded = transducer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert transducer.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


def test_piece_encodings_query_matches_sentencepiece(spark, sample, library):
    texts = to_sorted_tuples(read_corpus(spark, sample).select("doc_id", "text"))
    encoded = [(doc_id, library.encode(text)) for doc_id, text in texts]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert to_sorted_tuples(queries.piece_encodings(spark, sample)) == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab the\n\r▁=-*<s>é", max_size=300), max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(transducer, library, texts):
    assert_matches_reference_tokenizer(transducer, library, texts)


def test_encodes_concatenated_pieces_and_long_unbroken_runs(transducer, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    alpha_pieces = [
        piece for piece in pieces[:3000] if piece.isalpha() and piece.isascii()
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(3000)]
    texts += ["".join(rng.choices(alpha_pieces, k=400)).lower() for _ in range(20)]
    texts += [
        unit * count
        for unit in (" ", "a", "=", "ab")
        for count in (*range(90, 100), 5001)
    ]
    assert_matches_reference_tokenizer(transducer, library, pieces + texts)


def field(field_number: int, payload: bytes) -> bytes:
    header = [field_number << 3 | 2]
    size = len(payload)
    while size > 0x7F:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + payload


def encode_piece_field(text: str, piece_type: PieceType, score: float = 0.0) -> bytes:
    return field(
        1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
    )


def extended(model_path: Path | str, output_dir: Path, extra_fields: bytes) -> tuple:
    """Append protobuf fields to a model copy; return its transducer and SentencePiece processor."""
    path = output_dir / "extended.model"
    path.write_bytes(Path(model_path).read_bytes() + extra_fields)
    return compile_model(str(path)), SentencePieceProcessor(model_file=str(path))


def write_unigram_model(output_dir: Path, byte_fallback: bool = True) -> str:
    """Write a small unigram model with synthetic pieces and scores that collapses extra spaces."""
    rng = random.Random(2)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 4)) for n in range(150)
    }
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        *((f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256)),
    ]
    pieces += [(text, PieceType.NORMAL) for text in sorted(texts - {""})]
    message = field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback])) + field(3, b"")
    for text, piece_type in pieces:
        message += encode_piece_field(text, piece_type, -rng.uniform(1, 9))
    (output_dir / "unigram.model").write_bytes(message)
    return str(output_dir / "unigram.model")


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    path = write_unigram_model(tmp_path)
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_file=path)
    compiled = compile_model(path)
    texts = ["".join(rng.choices("aabbcc  é", k=n)) for n in range(60)]
    texts.append("".join(rng.choices("abc", k=900)))
    encoded = compiled.encode(pa.array(texts))
    assert compiled.decode(encoded).to_pylist() == [
        " ".join(text.split()) for text in texts
    ]
    for actual_ids, expected_ids in zip(encoded.to_pylist(), reference.encode(texts)):
        assert sum(map(reference.get_score, actual_ids)) == pytest.approx(
            sum(map(reference.get_score, expected_ids))
        )


def test_unigram_model_prefers_rarest_piece_to_byte_fallback(tmp_path):
    rare_piece = encode_piece_field("xy", PieceType.NORMAL, -30.0)
    assert_matches_reference_tokenizer(
        *extended(write_unigram_model(tmp_path), tmp_path, rare_piece), ["xy", "xxyy"]
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    "prefix, squeeze", [(True, True), (True, False), (False, False)]
)
def test_normalization_and_user_defined_pieces_match_sentencepiece(
    tmp_path, rules, prefix, squeeze
):
    normalizer = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=prefix,
        remove_extra_whitespaces=squeeze,
        escape_whitespaces=True,
    )
    # Synthetic pieces that overlap, contain a space, or would be changed by normalization.
    user_pieces = ["<sep>", "<sep><sep>", "p><", "ﬁ!", "x▁y"]
    extra_fields = b"".join(
        encode_piece_field(text, PieceType.USER_DEFINED) for text in user_pieces
    )
    extra_fields += field(3, normalizer.serialized_normalizer_spec())
    model_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    blank_chars = "  \t\n\x01\xa0"
    combining_chars = "\u0301\u0323\u1100\u1161\u11a8"
    fragments = [
        *user_pieces,
        "the",
        "＜ｓｅｐ＞",
        *"aeExy!ﬁ½ｶﾞ㍿¨İ",
        *blank_chars,
        *combining_chars,
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=n % 15)) for n in range(3000)]
    assert_matches_reference_tokenizer(
        *extended(model_path, tmp_path, extra_fields), texts
    )


def test_compile_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        compile_model(write_unigram_model(tmp_path, byte_fallback=False))


def test_edge_case_rows_round_trip(spark, transducer):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "<s> </s> <unk> <0x41>")]
    )
    conflicting_df = with_conflicting_columns(docs)
    encoded_df = encode_pieces(conflicting_df, transducer, conflicting_df.columns)
    assert (
        to_sorted_tuples(
            encoded_df.filter("NOT round_trip OR n_pieces != size(piece_ids)")
        )
        == []
    )
    assert_same_rows(
        decode_pieces(encoded_df, transducer), docs.select("doc_id", "text")
    )


def test_handles_lossy_text_and_special_or_invalid_ids(spark, transducer):
    assert (
        not encode_pieces(documents(spark, [(1, "a▁b")]), transducer).first().round_trip
    )
    rows = [
        (1, [1, 264, 2]),
        (2, [264, None, -1, 32_000, 99_999]),
        (3, [3 + 0xFF]),
        (4, []),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, piece_ids array<int>"), transducer
    )
    assert to_sorted_tuples(decoded_df) == [
        (1, "a"),
        (2, "a" + " ⁇ " * 4),
        (3, "�"),
        (4, ""),
    ]


def test_handles_empty_input(spark, transducer):
    assert (
        to_sorted_tuples(
            decode_pieces(encode_pieces(documents(spark, []), transducer), transducer)
        )
        == []
    )
