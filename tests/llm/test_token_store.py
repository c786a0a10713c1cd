import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxspark.llm import byte_bpe, rans
from boxspark.llm.byte_bpe import TextEncoder
from boxspark.llm.corpus import get_tokenizer_path
from boxspark.llm.jobs import BYTE_TOKENIZER
from boxspark.llm.rans import Coder, CorruptBlockError, scale_counts
from boxspark.llm.token_store import read_token_range, read_tokens, write_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

EDGE_CASE_FRAGMENTS = [*"ab1 \n\t.,!'é\x85\xa0 　—\x1c🙂", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("memory", "asked_again"), [(1 << 20, []), (0, [b"one", b" two"])]
)
def test_words_are_cached_across_blocks_up_to_memory_limit(
    monkeypatch, memory, asked_again
):
    monkeypatch.setattr(byte_bpe, "MEMORY_BYTES", memory)
    encoder = TextEncoder(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8"))
    encoder(pa.array(["one two"]))
    cache_misses = []
    encode_parts = encoder._encode_parts
    monkeypatch.setattr(
        encoder,
        "_encode_parts",
        lambda p: cache_misses.extend(p.to_pylist()) or encode_parts(p),
    )
    ids, _ = encoder(pa.array(["one two three"]))
    assert cache_misses == [*asked_again, b" three"]
    assert (
        ids.tolist()
        == encoder.tokenizer.encode("one two three", add_special_tokens=False).ids
    )


def make_skewed_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.2, count) % 70_000).astype(np.int32)


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 10_001, 262_144, 600_001])
def test_frame_slices_round_trip(count):
    ids = make_skewed_ids(count)
    coder = Coder(scale_counts(np.bincount(ids, minlength=3)))
    frame = coder.encode(ids)
    for start, stop in [
        (0, None),
        (count // 2, count // 2 + 9),
        (max(count - 3, 0), count + 5),
    ]:
        np.testing.assert_array_equal(coder.decode(frame, start, stop), ids[start:stop])


def test_frame_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(1_000_000)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        entropy_bytes
        < len(Coder(scale_counts(counts)).encode(ids))
        < 1.05 * entropy_bytes
    )
    assert len(Coder(scale_counts(np.array([0, 9]))).encode(np.ones(200, int))) < 60


def test_decode_detects_corruption_and_frequency_table_mismatch():
    ids = make_skewed_ids(5000)
    coder = Coder(scale_counts(np.bincount(ids)))
    frame = bytearray(coder.encode(ids))
    with pytest.raises(CorruptBlockError, match="another"):
        Coder(scale_counts(np.ones(9))).decode(bytes(frame))
    frame[-500] ^= 1
    with pytest.raises(CorruptBlockError, match="frame does not match"):
        coder.decode(bytes(frame))
    body = bytes(frame[:-4]) + bytes(400)
    with pytest.raises(CorruptBlockError, match="decoded ids"):
        coder.decode(body + rans._crc_trailer(body))


def test_store_round_trips_all_documents_in_order(spark, tmp_path):
    rng = random.Random(6)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    texts = {
        i * 7 % 101 - 9: generate_prose(rng, rng.randint(1, 30)) for i in range(101)
    }
    texts |= EDGE_CASE_TEXTS
    write_tokens(
        make_documents_df(spark, [*texts.items(), (3, texts[3])]),
        str(tmp_path),
        tokenizer_path,
        2,
        9000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        + [2]
        for doc_id in sorted(texts)
    }
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_id(read_tokens(spark, str(tmp_path))) == {
        doc_id: (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, ids), start in zip(expected.items(), starts)
    }
    files = sorted((tmp_path / "blocks").glob("part-*"))
    blocks = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > 10 and sum(blocks, []) == sorted(texts)

    chunks = sorted(read_token_range(spark, str(tmp_path), 1234, 12_345).collect())
    assert (
        sum((chunk.ids for chunk in chunks), [])
        == sum(expected.values(), [])[1234:12_345]
    )


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, {}),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
