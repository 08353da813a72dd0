"""Tests for encoding, decoding and token counting against the sentencepiece library."""

import copy
import hashlib
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listinglake.llm import pieces, queries
from listinglake.llm.__main__ import main
from listinglake.llm.token_counts import count_batch, count_tokens, single_token_strings
from listinglake.llm.tokenization import (
    decode_batch,
    decode_pieces,
    encode_and_decode,
    encode_batch,
    encode_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
)

TEXTS = st.lists(st.text() | st.text(" ▁aeinrst.-=\n\r1é"), max_size=8)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encoding_matches_sentencepiece(piece_model, library, texts):
    encoded = encode_batch(piece_model, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        library.encode(t, add_bos=True, add_eos=True) for t in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decoding_matches_sentencepiece(piece_model, library, id_lists):
    decoded = decode_batch(piece_model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize(
    "text", ["-" * 700, " " * 333 + "a", "abab" * 200, "theres" * 150]
)
def test_heap_and_round_based_merges_are_equivalent(
    piece_model, library, monkeypatch, text
):
    for max_length in (1, 10_000):
        monkeypatch.setattr(pieces, "LONGEST_IN_ROUNDS", max_length)
        assert piece_model.encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_edge_case_rows_round_trip_and_preserve_other_columns(
    choppy_spark, piece_model, library
):
    docs = documents(choppy_spark, EDGE_CASE_TEXTS).withColumns(
        {"ids": F.lit("x"), "DECODED": F.lit(1)}
    )
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(docs, piece_model), piece_model)
    )
    assert collect_sorted_by_id(encode_and_decode(docs, piece_model)) == rows
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        assert row.ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert (row.decoded, row.text) == (library.decode(row.ids), text)


def test_null_and_out_of_range_ids_decode_as_unknown(spark, piece_model, library):
    df = spark.createDataFrame([(None,), ([None, -5, 99_999],)], "ids array<int>")
    decoded = [row.decoded for row in decode_pieces(df, piece_model).collect()]
    assert decoded == ["", library.decode([0, 0, 0])]


def test_round_trip_report_hashes_every_sample_document(spark, sample_dir, library):
    rows = collect_sorted_by_id(queries.piece_round_trip(spark, sample_dir))
    for row, doc in zip(rows, read_sample_rows(sample_dir), strict=True):
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        assert tuple(row) == (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        )


def test_single_token_strings_match_sentencepiece(piece_model, library):
    single_tokens = set(single_token_strings(piece_model).to_pylist())
    for piece in piece_model.pieces.to_pylist():
        if piece.startswith(" ") and len(piece) > 1:
            assert (piece in single_tokens) == (len(library.encode(piece[1:])) == 1)


def test_piece_unreachable_by_merges_is_not_a_single_token(piece_model, library):
    pruned_model = copy.copy(piece_model)
    keep_mask = piece_model._pair_ids != library.piece_to_id("▁house")
    pruned_model._pair_keys = pd.Index(
        np.where(keep_mask, pruned_model._pair_keys, -1 - np.arange(len(keep_mask)))
    )
    single_tokens = single_token_strings(pruned_model)
    assert (
        " house" in piece_model.pieces.to_pylist()
        and " house" not in single_tokens.to_pylist()
    )
    assert count_batch(pruned_model, single_tokens, pa.array(["house"]))[0].as_py() > 1


def test_edge_case_token_counts_match_sentencepiece(choppy_spark, piece_model, library):
    docs = documents(choppy_spark, EDGE_CASE_TEXTS).withColumn(
        "n_tokens", F.lit("stale")
    )
    for row, text in zip(
        collect_sorted_by_id(count_tokens(docs, piece_model, limit=1)),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        token_count = len(library.encode(text or ""))
        assert (row.n_tokens, row.over_limit) == (token_count, token_count > 1)
        assert row.n_bytes == len((text or "").encode())


def test_cli_counts_tokens_for_every_sample_document(
    spark, sample_dir, library, tmp_path
):
    main(["token_counts", sample_dir, str(tmp_path / "counts")])
    rows = collect_sorted_by_id(spark.read.parquet(str(tmp_path / "counts")))
    for row, doc in zip(rows, read_sample_rows(sample_dir), strict=True):
        token_count = len(library.encode(doc["text"]))
        assert tuple(row) == (
            doc["doc_id"],
            len(doc["text"].encode()),
            token_count,
            token_count > 4096,
        )


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark, piece_model):
    encoded_df = encode_pieces(
        count_tokens(documents(spark, []), piece_model), piece_model
    )
    result_df = decode_pieces(encoded_df, piece_model)
    assert result_df.collect() == []
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_round_trip_report_uses_one_python_worker_per_task(spark, tmp_path, capsys):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    queries.piece_round_trip(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
