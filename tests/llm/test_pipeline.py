"""Tests for the corpus pipeline using synthetic low-quality, toxic and duplicate documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.llm.test_dedup import apply_random_edits
from tests.llm.test_quality import junk
from tests.llm.test_toxicity import LABELS_DDL, insulting
from tests.support import make_df

SOURCES = ("a", "b", "c", None)


def export(spark, data_dir, docs, labels: list) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, LABELS_DDL, labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def read_outputs(spark, data_dir: str) -> dict[str, list]:
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = docs.collect()
    return outputs


def test_each_stage_produces_expected_output(spark, tmp_path, library):
    clean_texts = list(map(prose, range(150)))
    duplicates = [
        *clean_texts[:5],
        *(apply_random_edits(text, 1, 1) for text in clean_texts[5:10]),
    ]
    texts = [
        *clean_texts,
        *duplicates,
        *map(insulting, range(200, 240)),
        *map(junk, range(300, 330)),
    ]
    labels = [(n, int(160 <= n < 200)) for n in range(len(texts))]
    outputs = read_outputs(
        spark, export(spark, tmp_path, documents(spark, texts, SOURCES), labels)
    )

    for name, count in {
        "quality": 200,
        "toxicity": 160,
        "near_duplicates": 150,
    }.items():
        assert sorted(row.doc_id for row in outputs[name]) == list(range(count))
    mixed_rows = outputs["mix"]
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * 150 * 120, abs=2
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    assert all(
        row.n_chars == len(row.text) and row.text in texts[row.doc_id]
        for row in mixed_rows
    )
    expected = [
        (row.doc_id, library.encode(row.text, add_bos=True, add_eos=True))
        for row in mixed_rows
    ]
    assert sorted((row.doc_id, row.ids) for row in outputs["tokenize"]) == sorted(
        expected
    )
    assert all(row.round_trips for row in outputs["tokenize"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(2)], SOURCES)
    null_columns = dict.fromkeys(["doc_id", "lang", "n_chars"], F.lit(None))
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "size", "ids", "row", "count"], F.lit("own")
    )
    docs = (
        docs.union(docs)
        .union(docs.withColumns(null_columns))
        .withColumns(conflicting_columns)
    )
    result_df = stage(
        spark, docs, export(spark, tmp_path, docs, [(None, 1), (0, None)])
    )
    assert result_df.collect()
    assert name == "tokenize" or result_df.dtypes == docs.dtypes


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, export(spark, tmp_path, documents(spark, []), [])
    )
    assert result_df.columns == ["doc_id", "source", "n_tokens", "round_trips", "ids"]
    assert result_df.collect() == []
