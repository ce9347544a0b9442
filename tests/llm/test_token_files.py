"""Test encoding and token file round trips against the reference tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimsieve.llm import queries, simple8b
from claimsieve.llm.token_files import (
    Shard,
    preserve_row_order,
    read_token_files,
    write_token_files,
)
from claimsieve.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=5)
TEXT_FRAGMENTS = st.sampled_from(
    [*"ab é1.,'s\n\t\r 　\u0085\x1c😀<", "  ", "'ll", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    )


def build_reference_stream(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    """Return `(doc_id, start, n_tokens, ids_crc32, ids)` for each row, in input order."""
    result, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    return result


@given(RUNS, st.floats(0, 1), st.floats(0, 1))
@settings(deadline=None, database=None)
def test_simple8b_round_trips_any_slice(runs, fraction_a, fraction_b):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(1 << bits, size=count) for bits, count in runs)]
    ).astype(np.uint32)
    start, end = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    packed = simple8b.pack(ids)
    assert np.array_equal(packed.unpack(), ids) and np.array_equal(
        packed.unpack(start, end), ids[start:end]
    )


def test_simple8b_packs_maximum_ids_per_word():
    packed = simple8b.pack(
        np.array([0] * 240 + [1] * 60 + [4095] * 5 + [7, 2**32 - 1, 9], np.uint32)
    )
    assert (packed.words >> 60).tolist() == [
        0,
        2,
        11,
        13,
    ] and packed.escapes.tolist() == [2**32 - 1]
    assert packed.words[-1] == 13 << 60 | 9 << 40 | simple8b.ESCAPE << 20 | 7


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=5)
)
@settings(deadline=None, database=None, max_examples=500)
def test_text_splitting_preserves_token_ids(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
        expected, []
    )


def test_encoder_matches_tokenizer_for_low_code_points_within_words(encoder):
    texts = [f"a{chr(code_point)}b {chr(code_point)}s" for code_point in range(0x600)]
    expected = [
        token
        for text in texts
        for token in encoder.tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == expected


def test_edge_case_rows_round_trip_across_shards(spark, tokenizer, tmp_path):
    rows = [
        (-5, "b"),
        (-5, "b"),
        (-5, "c"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(i, f"text {i} " * 9000) for i in range(10, 90)],
    ]
    write_token_files(
        make_documents_df(spark, [*rows[::-1], (None, "lost")]),
        str(tmp_path),
        end_id=2,
        shard_ids=1000,
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    assert tokens_df.drop("file").orderBy("start").collect() == build_reference_stream(
        tokenizer, rows
    )

    last_row = tokens_df.where("doc_id = 89").first()
    shard_bytes = Path(tmp_path, "shards", last_row.file).read_bytes()
    shard = Shard.from_bytes(shard_bytes)
    assert shard.document(len(shard.doc_ids) - 1).tolist() == last_row.ids
    with pytest.raises(ValueError):
        Shard.from_bytes(shard_bytes[:-20])


def test_stored_row_order_can_override_doc_id_order(spark, tmp_path):
    documents_df = make_documents_df(spark, ["a"] * 50)
    documents_df.orderBy("doc_id", ascending=False).write.parquet(
        str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    scan_df, order = preserve_row_order(stored_df)
    write_token_files(scan_df, str(tmp_path / "tokens"), end_id=2, order=order)
    results = (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    assert [row.doc_id for row in results] == list(
        range(49, -1, -1)
    ) and scan_df is stored_df


def test_empty_table(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, tokenizer):
    rows = sorted(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [row[:-1] for row in build_reference_stream(tokenizer, rows)]
    assert sorted(queries.packed_token_ids(spark, sample_dir).collect()) == expected
