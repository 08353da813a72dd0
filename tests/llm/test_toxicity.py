"""Tests for the subword toxicity classifier's held-out accuracy, using synthetic insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listinglake.llm import queries
from listinglake.llm.subwords import Bags
from listinglake.llm.toxicity import (
    drop_toxic_documents,
    score_toxicity,
    train_toxicity,
    training_sample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows

LABELS_DDL = "doc_id bigint, toxic int"
INSULTS = ("numbskull", "blockhead", "nincompoop")
MISSPELLED_INSULTS = ("numbskulll", "bl0ckhead", "NINCOMPOOPS")


def insulting(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [insulting(n) if n % 5 == 0 else prose(n) for n in range(300)]
    return documents(spark, texts), make_df(
        spark, LABELS_DDL, [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def predictions(spark, model, texts) -> list[int]:
    return [
        row.predicted
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ]


def test_classifies_unseen_texts(spark, model):
    texts = [insulting(n) for n in range(1000, 1040)] + [
        prose(n) for n in range(2000, 2040)
    ]
    assert predictions(spark, model, texts) == [1] * 40 + [0] * 40


def test_detects_misspellings_not_seen_in_training(spark, model):
    assert (
        sum(
            predictions(
                spark,
                model,
                [insulting(n, MISSPELLED_INSULTS) for n in range(1000, 1040)],
            )
        )
        >= 36
    )


def test_score_matches_softmax_of_mean_embedding_logits(model):
    bags = Bags.of(pa.array(["", prose(1), insulting(2), "numbskull"]))
    logits = model.embed(bags) @ model.weights + model.bias
    softmax = np.exp(logits[:, 1] - np.logaddexp(*logits.T))
    assert model.probabilities(bags) == pytest.approx(softmax, abs=1e-4)


def test_model_is_independent_of_partitioning_and_row_order(labelled, model):
    docs, labels = labelled
    retrained_model = train_toxicity(
        docs.repartition(5), labels.union(labels).orderBy(F.desc("doc_id"))
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(labelled):
    row_limited_df = training_sample(
        *labelled, sample_rows=25, sample_bytes=10**6, seed=1
    )
    assert collect_sorted_rows(row_limited_df.groupBy("toxic").count()) == [
        (0, 25),
        (1, 25),
    ]
    byte_limited_df = training_sample(
        *labelled, sample_rows=1000, sample_bytes=5000, seed=1
    )
    sizes = collect_sorted_rows(
        byte_limited_df.groupBy("toxic").agg(F.sum(F.octet_length("text")))
    )
    assert len(sizes) == 2 and all(4000 < size <= 5000 for _, size in sizes)


def test_training_sample_deduplicates_skewed_doc_id(labelled):
    docs, labels = labelled
    variants_expr = "explode(transform(sequence(1, 2000), n -> concat(text, n)))"
    skewed_df = docs.union(
        docs.filter("doc_id = 5").withColumn("text", F.expr(variants_expr))
    )
    expected_df, actual_df = (
        training_sample(df, labels, 1000, 10**6, 1) for df in (docs, skewed_df)
    )
    assert actual_df.collect() == expected_df.collect()


def test_edge_case_scores_depend_only_on_text(choppy_spark, model):
    docs = documents(choppy_spark, EDGE_CASE_TEXTS).withColumn("score", F.lit("stale"))
    rows = collect_sorted_by_id(score_toxicity(docs, model))
    expected = [
        model.probabilities(Bags.of(pa.array([text or ""])))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[0].predicted == rows[1].predicted == 0


def test_filtering_preserves_all_columns(spark, model):
    docs = documents(spark, [prose(1), insulting(2), None]).withColumn(
        "score", F.lit("own")
    )
    assert collect_sorted_by_id(
        drop_toxic_documents(docs, model)
    ) == collect_sorted_by_id(docs.filter("doc_id != 1"))


@pytest.mark.parametrize(
    "labels, predicted",
    [
        ([], 0),
        ([(None, 1), (0, None), (1, 7), (99, 1)], 0),
        ([(0, 0)], 0),
        ([(0, 0), (0, 1)], 1),
    ],
)
def test_insufficient_labels_produce_constant_score(spark, labels, predicted):
    docs = documents(spark, [prose(1), insulting(2), None])
    rows = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, LABELS_DDL, labels))
    ).collect()
    assert len({row.score for row in rows}) == 1 and rows[0].predicted == predicted


def test_empty_input_returns_no_rows(spark, labelled):
    docs = documents(spark, [])
    assert score_toxicity(docs, train_toxicity(docs, labelled[1])).collect() == []


def test_held_out_sample_meets_recall_and_false_positive_thresholds(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.6
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.03
