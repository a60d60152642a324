"""Exact round-trip tests for tokenization, Elias-Fano encoding and the token store."""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitlake.llm import queries, tokenizing
from orbitlake.llm.elias_fano import EliasFano
from orbitlake.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_file,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sé9\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000€語\U0001f6f0",
    " the",
    "'ll",
    "  ",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    tokenizer_json = Path(get_tokenizer_file(request.param)).read_text(encoding="utf-8")
    return request.param, tokenizing.Encoder(tokenizer_json, 7)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_full_text_tokenization(named_encoder, texts):
    name, encoder = named_encoder
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert actual == [[*library_ids(text, name), 7] for text in texts]


def test_full_cache_does_not_change_token_ids(named_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2_000)
    name, encoder = named_encoder
    for text in (generate_text(200, seed) for seed in (1, 2, 1, 3, 2)):
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *library_ids(text, name),
            7,
        ]


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1),
    st.integers(1, 9),
)
def test_elias_fano_select_after_serialization_round_trip(numbers, copies):
    values = np.sort(np.array(numbers * copies, np.int64))
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    indices = np.random.default_rng(0).permutation(len(values))
    assert (encoded.select(indices) == values[indices]).all()


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 50_000))
    values[40_000:] += 9_000_000
    encoded = EliasFano.of(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.6 + math.log2(
        values[-1] / len(values)
    )
    assert (encoded.select(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        encoded.select(np.array([len(values)]))
    with pytest.raises(ValueError):
        EliasFano.of(values[::-1])


def expected_token_store_rows(rows):
    start = 0
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        ids = [*library_ids(text), 0]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_token_store_round_trips_edge_cases_across_shards(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = make_edge_case_documents() + [
        (n * 37 % 101, generate_text(n, n)) for n in range(100)
    ]
    write_token_store(make_documents_df(spark, rows), str(tmp_path), segment_tokens=500)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert stored_rows == list(expected_token_store_rows(rows))
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 4

    rows_in_range = (
        read_token_store(spark, str(tmp_path), between=(17, 40))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in stored_rows if 17 <= row.doc_id <= 40]
    assert read_token_store(spark, str(tmp_path), between=(500, 600)).isEmpty()


def test_token_store_handles_ids_over_16_bits_and_empty_input(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, None)]),
        f"{tmp_path}/wide",
        get_tokenizer_file(),
        70_000,
    )
    assert read_token_store(spark, f"{tmp_path}/wide").first().ids == (70_000).to_bytes(
        4, "little"
    )
    write_token_store(make_documents_df(spark, []), f"{tmp_path}/empty")
    assert read_token_store(spark, f"{tmp_path}/empty").isEmpty()


def test_query_checksums_match_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_token_store_rows(rows)
    ]
    assert sorted(queries.token_binary_output(spark, data_dir).collect()) == expected
