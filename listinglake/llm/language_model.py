"""Score documents with an n-gram language model trained on the corpus itself.

The model stays distributed. Unpruned n-gram counts are shuffled to the chunks that need them,
and only the mixture weights (a few values per bucket) are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm import corpus_counts
from listinglake.llm.arrays import segment_sums
from listinglake.llm.execution import (
    group_count,
    prepare_workers,
    checkpoint_with_metrics,
    sanitized_text,
)
from listinglake.llm.interpolation import (
    MAX_ORDER,
    Events,
    fit_weights,
    leave_one_out_counts,
)
from listinglake.llm.token_chunks import (
    CHUNK_TOKENS,
    CHUNK_SCHEMA,
    TokenChunk,
    pack_chunks,
)

ORDER = 3

SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""


@dataclass(frozen=True)
class CorpusStats:
    """Training corpus sizes and the n-gram order of the model."""

    order: int
    texts: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform token probability, counting all out-of-vocabulary words as one extra word."""
        return 1 / (self.vocabulary + 1)


def score_with_ngrams(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. Mixture weights are fitted by
    leave-one-out estimation: each training document is predicted from the counts of all others.
    N-grams are identified by 64-bit hashes. Each input row produces one output row with:

    n_tokens, n_known: its token count, and how many of its tokens are in the training vocabulary.
    train_tokens: the total token count of the training documents.
    base_score: its log10 probability under a unigram model with add-0.5 smoothing.
    score, perplexity: its log10 probability under the model, and the per-token perplexity.

    Null or empty text yields only the end token. Duplicate rows each count, a null `doc_id` is
    preserved, rows with null `held_out` are used for training, and other columns are ignored.
    With no training documents, every token is out of vocabulary, so both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 1 to {MAX_ORDER}, not {order}")
    spark = docs.sparkSession
    prepare_workers(spark)
    is_train = (~held_out.eqNullSafe(True)).alias("trains")
    input_df = docs.select(F.col("doc_id").cast("bigint"), sanitized_text(), is_train)
    packed = input_df.mapInArrow(
        partial(pack_chunks, chunk_tokens=chunk_tokens), CHUNK_SCHEMA
    )
    chunks, metrics = checkpoint_with_metrics(
        packed, every="tokens", tokens="train_tokens", texts="train_texts"
    )

    num_shards = group_count(spark, metrics["every"], corpus_counts.KEYS_PER_SHARD)
    counts, distinct_counts = zip(
        *(_count_ngrams(chunks, n, num_shards) for n in range(order, 0, -1))
    )
    corpus = CorpusStats(
        order, metrics["texts"], metrics["tokens"], vocabulary=distinct_counts[-1]
    )

    def apply_per_chunk(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        responses = reduce(DataFrame.union, counts).groupBy("chunk")
        cogrouped = chunks.groupBy("chunk").cogroup(responses)
        return cogrouped.applyInArrow(
            lambda row, chunk_responses: func(row, chunk_responses), schema
        )

    event_counts = apply_per_chunk(
        partial(_count_leave_one_out_events, corpus),
        "bucket long, cell long, events long",
    )
    scores = apply_per_chunk(
        partial(_score_chunk, corpus, _fit_interpolation_weights(event_counts, corpus)),
        SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _count_ngrams(
    chunks: DataFrame, order: int, num_shards: int
) -> tuple[DataFrame, int]:
    """Return each chunk's training counts for one order, and the distinct training n-gram count.

    Orders are counted sequentially, so that only one order's keys are on disk at a time.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, packed in zip(batch["chunk"].to_pylist(), batch["packed"]):
                chunk = TokenChunk.unpack(packed.as_py())
                keys, ngram_idx = chunk.ngrams(order)
                counts = np.bincount(ngram_idx[chunk.token_trains], minlength=len(keys))
                yield from corpus_counts.build_count_requests(
                    chunk_id, keys, counts, num_shards
                ).to_batches()

    requests = chunks.select("chunk", "packed").mapInArrow(
        build_requests, corpus_counts.COUNT_REQUEST_SCHEMA
    )
    responses = corpus_counts.aggregate_count_requests(requests).withColumn(
        "order", F.lit(order)
    )
    responses, metrics = checkpoint_with_metrics(responses, different="different")
    return responses, metrics["different"]


def _fit_interpolation_weights(
    event_counts: DataFrame, corpus: CorpusStats
) -> dict[int, list[float]]:
    def fit_bucket(histogram: pa.Table) -> pa.Table:
        bucket = histogram["bucket"][0].as_py()
        histogram = histogram.sort_by("cell")
        cells = histogram["cell"].to_numpy()
        counts = histogram["events"].to_numpy()
        weights = fit_weights(bucket, cells, counts, corpus.order, corpus.uniform)
        return pa.table({"bucket": [bucket], "weights": [weights]})

    summed = event_counts.groupBy("bucket", "cell").agg(F.sum("events").alias("events"))
    fitted = summed.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    return dict(checkpoint_with_metrics(fitted)[0].collect())


def _iter_ngram_counts(
    chunk: TokenChunk, answers: pa.Table, order: int
) -> Iterator[tuple]:
    """Yield, for each order, the index and training count of the n-gram ending at each token."""
    for n in range(1, order + 1):
        _, ngram_idx = chunk.ngrams(n)
        yield ngram_idx, corpus_counts.decode_count_responses(
            answers.filter(pc.field("order") == n)
        )[ngram_idx]


def _count_leave_one_out_events(
    corpus: CorpusStats, row: pa.Table, answers: pa.Table
) -> pa.Table:
    chunk = TokenChunk.unpack(row["packed"][0].as_py())
    ngram_counts = _iter_ngram_counts(chunk, answers, corpus.order)
    counts = [leave_one_out_counts(chunk, *ngrams) for ngrams in ngram_counts]
    lengths = np.diff(chunk.offsets)
    events = Events.of(
        chunk, counts, corpus.tokens - np.repeat(lengths, lengths), corpus.texts - 1
    )
    return pa.table(
        list(events.tally(chunk.token_trains)), ["bucket", "cell", "events"]
    )


def _score_chunk(
    corpus: CorpusStats,
    weights: dict[int, list[float]],
    row: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    chunk = TokenChunk.unpack(row["packed"][0].as_py())
    counts = [counts for _, counts in _iter_ngram_counts(chunk, answers, corpus.order)]
    events = Events.of(chunk, counts, corpus.tokens, corpus.texts)
    model_probs = events.probabilities(weights, corpus.uniform)
    unigram_probs = (counts[0] + 0.5) / (corpus.tokens + 0.5 * (corpus.vocabulary + 1))
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "held_out": ~chunk.trains,
            "n_tokens": np.diff(chunk.offsets),
            "n_known": segment_sums(counts[0] > 0, chunk.offsets),
            "train_tokens": np.full(len(chunk.trains), corpus.tokens),
            "base_score": segment_sums(np.log10(unigram_probs), chunk.offsets),
            "score": segment_sums(np.log10(model_probs), chunk.offsets),
        }
    )
