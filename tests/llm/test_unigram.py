import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from boxspark.llm.corpus import get_tokenizer_path
from boxspark.llm.double_array import NONE, ROOT, build_trie
from boxspark.llm.jobs import PIECE_MODEL
from boxspark.llm.piece_model import read_vocabulary
from boxspark.llm.unigram import UnigramTokenizer, decode_pieces, encode_pieces
from boxspark.sources.literals import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def tokenizer() -> UnigramTokenizer:
    return UnigramTokenizer(read_vocabulary(get_tokenizer_path(PIECE_MODEL)))


def make_unigram_model(scores: list[float], squeezes_spaces: bool = False) -> bytes:
    """Serialize the public vocabulary as a SentencePiece unigram model with the given scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    pieces = []
    for piece_id, score in enumerate(scores):
        piece_type = (
            1
            + processor.is_unknown(piece_id)
            + 2 * processor.is_control(piece_id)
            + 5 * processor.is_byte(piece_id)
        )
        text_field = encode_field(1, processor.id_to_piece(piece_id).encode())
        pieces.append(
            encode_field(
                1,
                text_field
                + b"\x15"
                + struct.pack("<f", score)
                + bytes([0x18, piece_type]),
            )
        )
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    return (
        b"".join(pieces)
        + unigram_with_byte_fallback
        + encode_field(3, bytes([0x20, squeezes_spaces]))
    )


def test_unigram_token_ids_match_sentencepiece(tokenizer, tmp_path):
    # Multiples of 0.25 sum exactly even in float32, so both implementations see the same ties.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model([round(score * 4) / 4 for score in tokenizer.scores])
    )
    texts = [generate_prose(random.Random(seed), 3) for seed in range(100)]
    texts += [
        "",
        " ",
        "  two  spaces   ",
        "Ünï ÉÈ İß 漢字 🙂 𓀀\x00\r\n12345",
        "x" * 300,
    ]
    ids, offsets = UnigramTokenizer(read_vocabulary(str(path))).encode(pa.array(texts))
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_rejects_model_with_normalisation(tokenizer, tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        make_unigram_model(tokenizer.scores, squeezes_spaces=True)
    )
    with pytest.raises(ValueError, match="normalises"):
        read_vocabulary(str(tmp_path / "lossy.model"))


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1))
def test_encode_decode_round_trip(tokenizer, texts):
    assert tokenizer.decode(*tokenizer.encode(pa.array(texts))).to_pylist() == texts


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.binary(max_size=4), st.integers(0, 99)), st.binary(max_size=4)
)
def test_trie_contains_exactly_the_inserted_keys(entries, probe_key):
    base, check, value = build_trie(entries)

    def look_up(key: bytes, node: int = ROOT) -> int:
        if not key:
            return value[node]
        child = base[node] + key[0]
        return look_up(key[1:], child) if check[child] == node else NONE

    assert all(look_up(key) == entries.get(key, NONE) for key in [*entries, probe_key])


def test_edge_case_rows_round_trip_through_encode_and_decode_jobs(spark, tokenizer):
    rows = [*EDGE_CASE_TEXTS.items(), (None, "no id"), (9004, "one")]
    encoded_df = encode_pieces(make_documents_df(spark, rows), tokenizer)
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    decoded_rows = map(tuple, decode_pieces(encoded_df, tokenizer).collect())
    assert sorted(decoded_rows, key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, tokenizer):
    rows = [(1, None), (2, [1, None, 2]), (3, [tokenizer.byte_ids[0xFF]])]
    decoded_df = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id long, ids array<int>"), tokenizer
    )
    assert decoded_df.collect() == [(1, ""), (2, ""), (3, "�")]
