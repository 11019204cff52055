import os
import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from quotelake.llm.jobs import TOKENIZER_FILE, read_table
from quotelake.llm.token_counts import UnigramModel, count_tokens, iter_trie_branches
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    capture_plan,
    prose,
    with_conflicting_columns,
)

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def serialize_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialize a unigram model with the given piece scores as a SentencePiece protobuf."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(*entry, NORMAL) for entry in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    keep_spaces = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, encode_field(1, b"identity") + keep_spaces)
    )


@pytest.fixture(scope="module")
def public_model() -> UnigramModel:
    return UnigramModel.load(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_sentencepiece(spark, tmp_path, public_model, byte_fallback):
    # Multiples of 1/16 sum exactly, even in SentencePiece's single-precision arithmetic.
    scores = {
        piece: round(score * 16) / 16 for piece, score in public_model.scores.items()
    }
    (path := tmp_path / "unigram.model").write_bytes(
        serialize_unigram_model(scores, byte_fallback)
    )
    rng = random.Random(3)
    texts = [*BLANK_TEXTS, "  two  spaces \n\nand▁more ", "漢字𠀀𠀁 🦔x", "ab" * 20_000]
    texts += ["inter intern internal international internationally", *["the"] * 2]
    texts += [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_tokens", "count")
    actual = count_tokens(docs_df, UnigramModel.load(str(path))).collect()
    encode = SentencePieceProcessor(model_file=str(path)).encode
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        (doc_id, len(encode(text or ""))) for doc_id, text in rows
    )
    assert_columns_preserved(actual[0], "count")


def test_counts_with_bpe_vocabulary_approximate_bpe_counts(
    spark, sample_data, public_model
):
    actual = count_tokens(
        read_table(spark, sample_data, "documents"), public_model
    ).collect()
    encode = SentencePieceProcessor(model_proto=public_model.serialized).encode
    bpe_token_count = sum(len(encode(row.text or "")) for row in actual)
    assert sum(row.n_tokens for row in actual) == pytest.approx(
        bpe_token_count, rel=0.06
    )


def test_trie_inserts_shared_prefix_once():
    assert list(iter_trie_branches(["car", "card", "care", "cat", "do"])) == [
        (0, "car"),
        (3, "d"),
        (3, "e"),
        (2, "t"),
        (0, "do"),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(
    spark, public_model, capsys
):
    counts_df = count_tokens(documents(spark, []), public_model)
    assert counts_df.collect() == []
    assert "Exchange" not in capture_plan(counts_df, capsys)
