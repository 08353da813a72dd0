"""Test the interpolated n-gram model against a Counter-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listinglake.llm import queries
from listinglake.llm.corpus_counts import pack_counts, unpack_counts
from listinglake.llm.interpolation import Events
from listinglake.llm.language_model import score_with_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import make_df

END_TOKEN = " "


def tokens_of(text: str | None) -> list[str]:
    return [*split_words(lower(text)), END_TOKEN]


def expected_base_columns(texts: list, held_out: list[bool]) -> list[tuple]:
    counts = Counter(
        t
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for t in tokens_of(text)
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for tokens, is_held_out in zip(map(tokens_of, texts), held_out)
    ]


def reference_scores(texts: list, held_out: list[bool], order: int) -> list[float]:
    """Score texts with deleted interpolation, fitting on all held-out events without approximation."""

    def extract_ngrams(text: str) -> list[list[tuple]]:
        padded = [None] * order + tokens_of(text)
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def count_ngrams(corpus: list) -> Counter:
        all_ngrams = [
            ngram
            for text in corpus
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        ]
        return Counter(all_ngrams) + Counter((*ngram[:-1], ...) for ngram in all_ngrams)

    def iter_events(text: str, excluded: Counter):
        for ngrams in extract_ngrams(text):
            ngram_counts = [counts[ngram] - excluded[ngram] for ngram in ngrams]
            context_counts = [
                counts[(*ngram[:-1], ...)] - excluded[(*ngram[:-1], ...)]
                for ngram in ngrams
            ]
            bucket = (
                1,
                1,
                *((count.bit_length() + 1) // 2 for count in context_counts[1:]),
            )
            yield bucket, [
                uniform,
                *(
                    count / max(total, 1)
                    for count, total in zip(ngram_counts, context_counts)
                ),
            ]

    def fit_weights(bucket: tuple) -> np.ndarray:
        active_mask = np.sign(bucket)
        probs = np.reshape(probs_by_bucket[bucket], (-1, order + 1))
        weights = active_mask / active_mask.sum()
        for _ in range(300):
            weighted = probs * weights
            expected = (weighted / weighted.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + active_mask
            weights = expected / expected.sum()
        return weights

    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = count_ngrams(train_texts)
    probs_by_bucket = defaultdict(list)
    uniform = 1 / (
        len({token for text in train_texts for token in tokens_of(text)}) + 1
    )
    for text in train_texts:
        for bucket, probs in iter_events(text, count_ngrams([text])):
            probs_by_bucket[bucket].append(probs)
    doc_events = [list(iter_events(text, Counter())) for text in texts]
    weights = {
        bucket: fit_weights(bucket)
        for bucket in {b for events in doc_events for b, _ in events}
    }
    return [
        sum(math.log10(weights[bucket] @ probs) for bucket, probs in events)
        for events in doc_events
    ]


@given(
    st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 16_383, 16_384]))
)
def test_pack_counts_round_trip(counts):
    packed = pack_counts(
        np.array(counts, np.int64), np.array([0, len(counts) // 2, len(counts)])
    )
    assert unpack_counts(packed).tolist() == counts


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model_across_chunks(choppy_spark, order):
    texts = [f"{prose(n % 9, 12)} {prose(n, 25)} {prose(n % 4, 8)}" for n in range(120)]
    held_out = [n % 5 == 0 for n in range(120)]
    scored = score_with_ngrams(
        documents(choppy_spark, texts), F.expr("doc_id % 5 = 0"), order, 400
    )
    rows = collect_sorted_by_id(scored)
    assert [row[1:6] for row in rows] == expected_base_columns(texts, held_out)
    expected = reference_scores(texts, held_out, order)
    assert all(
        abs(row.score - score) < 0.01 * row.n_tokens
        for row, score in zip(rows, expected)
    )


def test_next_word_probabilities_sum_to_one_with_unseen_context():
    unigrams, bigrams, unseen = np.array([[5, 3, 2, 0], [1, 0, 2, 0], [0, 0, 0, 0]])
    events = Events(
        [unigrams, bigrams, unseen], [np.full(4, 10), np.full(4, 3), unseen]
    )
    assert events.probabilities({}, uniform=1 / 4).sum() == pytest.approx(1)


def test_word_order_affects_ngram_model_but_not_unigram_baseline(spark):
    texts = [f"{prose(1, 40)} {prose(n, 20)}" for n in range(2, 40)]
    texts += [prose(1, 40), " ".join(sorted(split_words(prose(1, 40))))]
    *_, original, reordered = collect_sorted_by_id(
        score_with_ngrams(documents(spark, texts), F.expr("doc_id >= 38"))
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.perplexity * 10 < reordered.perplexity


def test_scores_edge_case_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("x"), "trains": F.lit(1)}
    )
    rows = collect_sorted_by_id(
        score_with_ngrams(docs, F.expr("if(doc_id % 3 = 0, true, NULL)"))
    )
    assert [row[1:6] for row in rows] == expected_base_columns(
        EDGE_CASE_TEXTS, [r.doc_id % 3 == 0 for r in rows]
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b"), (None, None)]])
def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark, rows):
    scored = collect_sorted_by_id(
        score_with_ngrams(
            make_df(spark, "doc_id bigint, text string", rows), F.lit(True)
        )
    )
    expected = [(doc_id, 0, 0) for doc_id, _ in rows]
    assert [(row.doc_id, row.base_score, row.score) for row in scored] == expected


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_dir))
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1 for doc in docs]
    assert [row[1:6] for row in rows] == expected_base_columns(
        [doc["text"] for doc in docs], held_out
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
