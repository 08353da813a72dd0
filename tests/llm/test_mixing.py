"""Tests for source mixing: target allocation, block sampling and the mixed output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.llm import queries, queries_sql
from listinglake.llm.block_draws import BlockSampler, allocate_capped_targets, permute
from listinglake.llm.mixing import MixSettings, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_sorted_by_id,
    documents,
    split_words,
)
from tests.support import make_df, collect_sorted_rows

SMALL_BLOCKS = MixSettings(block_tokens=16, shard_blocks=10)


def assert_usage_matches_targets(usage: list) -> None:
    sampled_by_source = Counter()
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
    targets = {row.source: row.target for row in usage}
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in usage))


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in which each word encodes its document ID and position."""
    texts = [
        "\n " + "  ".join(f"{n}:{pos}" for pos in range(n * 7 % 60)) for n in range(90)
    ]
    return documents(spark, texts, ("web", "web", "books", None, "Wiki"))


def test_excess_is_redistributed_until_all_sources_are_within_cap():
    assert allocate_capped_targets([10, 100, 1000], [5, 2, 1], 1665, 2) == [
        20,
        200,
        1445,
    ]
    assert allocate_capped_targets([10, 500, 500], [5, 2, 1], 320, 2) == [20, 200, 100]
    assert allocate_capped_targets([0, 10, 10], [5, 1, 0], 100, 2) == [0, 20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shard_counts_approximate_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 10_000, 0])
    sampler = BlockSampler(quotas, quotas, block_tokens=1, shard_blocks=100, seed=1)
    offsets, counts = np.array(
        [sampler.source_counts(n) for n in range(sampler.shards)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=1) == 100).all() and (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 1 <= counts[:, 0].var() / (100 * 0.6 * 0.4) <= 2.5


def test_weights_are_assigned_in_code_point_order_with_nulls_last(docs):
    usage = mix_sources(docs, (5, 2, 1), MixSettings(budget=0.25)).usage().collect()
    targets = {row.source: row.target for row in usage}
    ratios = [
        targets[source] / targets["web"] for source in ("Wiki", "books", "web", None)
    ]
    assert ratios == pytest.approx([5, 2, 1, 5])


def test_blocks_documents_and_usage_are_consistent(docs):
    mix = mix_sources(docs, (5, 2, 1), SMALL_BLOCKS)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_usage_matches_targets(usage)
    word_counts = Counter(word for block in blocks for word in split_words(block.text))
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(
        w for row in mix.documents().collect() for w in split_words(row.text)
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert all(words_per_doc[row.doc_id] == row.taken for row in usage)

    assert sorted(10 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(block.words == len(split_words(block.text)) <= 16 for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.words < 16).values()) <= 2
    )


def test_excludes_sources_without_a_weight(docs):
    mixed_df = mix_sources(docs, {"web": 1, None: 1}).documents()
    included_df = docs.filter("source = 'web' OR source IS NULL").filter(
        "doc_id % 60 != 0"
    )
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        included_df.union(included_df)
    )


def test_mix_is_independent_of_partitioning_and_row_order(docs, choppy_spark):
    repartitioned_df = choppy_spark.createDataFrame(
        docs.orderBy(F.desc("text")).toArrow()
    ).repartition(5)
    expected_df, actual_df = (
        mix_sources(df, (5, 2, 1), SMALL_BLOCKS).blocks()
        for df in (docs, repartitioned_df)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_usage_includes_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, ("a", None, ""))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    docs = docs.withColumns(
        dict.fromkeys(["size", "row", "hash", "epoch"], F.lit("own"))
    )
    mix = mix_sources(docs, (5, 2, 1))
    usage = collect_sorted_by_id(mix.usage())
    mixed_df = mix.documents()
    assert len(usage) == 3 * len(EDGE_CASE_TEXTS)
    assert_usage_matches_targets(usage)
    assert mixed_df.dtypes == docs.dtypes
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        r.taken for r in usage
    )


def test_duplicate_rows_are_packed_as_separate_documents(spark):
    duplicates_df = make_df(
        spark, "doc_id bigint, text string, source string", [(1, "a b c", "web")] * 200
    )
    blocks = mix_sources(duplicates_df, [1], SMALL_BLOCKS).blocks().collect()
    assert all(block.words == len(split_words(block.text)) for block in blocks)
    assert sum(block.words for block in blocks) == 900


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(
        make_df(spark, "doc_id bigint, text string, source string", rows), [1]
    )
    assert collect_sorted_rows(mix.usage(), "doc_id", "target", "taken") == [
        (row[0], 0, 0) for row in rows
    ]
    assert mix.documents().collect() == mix.blocks().collect() == []


def test_sample_mix_meets_targets(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    assert_matches_corpus_sql(usage_df, queries_sql.SOURCE_SIZES, sample_dir)
    assert_usage_matches_targets(usage_df.collect())
