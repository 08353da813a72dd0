"""Tests for text metrics against a Python reference, and the label model on simulated votes."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listinglake.llm import queries
from listinglake.llm.quality import (
    RULES,
    assess_quality,
    estimate_accuracies,
    filter_by_quality,
)
from listinglake.llm.text_measures import TEXT_METRICS, measure_batch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_rows,
    split_words,
)


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_measures(row) -> tuple:
    return tuple(row[name] for name in TEXT_METRICS[:5])


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = split_words(prose(seed).replace(".", ""))
    return ("$$$ ".join(words), " | ".join(words), "!! ".join(words).upper())[seed % 3]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab é#|\n\r\t ", max_size=60), max_size=6))
def test_metrics_match_python_reference(texts):
    metrics = measure_batch(pa.array(texts, pa.string())).to_pylist()
    assert list(map(base_measures, metrics)) == list(map(plain_measures, texts))


def test_known_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.8])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.95])
    is_good = rng.random((200_000, 1)) < 0.75
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.01)


def test_rejects_low_quality_text_but_tolerates_one_negative_vote(spark):
    text_with_menu = prose(7) + "\nHome" * 30
    texts = [text_with_menu, *map(prose, range(60)), *map(junk, range(15))]
    rows = collect_sorted_by_id(assess_quality(documents(spark, texts)))
    assert [row.kept for row in rows] == [True] * 61 + [False] * 15
    assert rows[0].objections == "distinct_lines"
    assert not any(row.base_failed for row in rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        filter_by_quality(documents(spark, list(map(prose, range(80))))).count() == 80
    )


def test_assesses_edge_case_rows(choppy_spark):
    docs = documents(choppy_spark, EDGE_CASE_TEXTS).withColumns(
        {"kept": F.lit("own"), "row": F.lit(1)}
    )
    rows = collect_sorted_by_id(assess_quality(docs))
    assert list(map(base_measures, rows)) == list(map(plain_measures, EDGE_CASE_TEXTS))
    assert [row.kept for row in rows] == [False] * (len(rows) - 1) + [True]
    assert (
        filter_by_quality(docs.union(docs)).collect()
        == collect_sorted_by_id(docs)[-1:] * 2
    )


def test_hard_limits_apply_at_exact_boundaries(spark):
    half_repeated = " ".join(f"w{n}" for n in [*range(25), *range(75)])
    texts = [
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    rows = collect_sorted_by_id(assess_quality(documents(spark, texts)))
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_sample_predictions_agree_with_held_out_labels(spark, sample_dir):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample_dir))
    texts = [doc["text"] for doc in read_sample_rows(sample_dir)]
    assert list(map(base_measures, rows)) == list(map(plain_measures, texts))
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.95
