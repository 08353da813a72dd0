"""Token counting with a fast path that skips merges for known single-token words."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import segment_sums
from listinglake.llm.execution import apply_batch_udf, sanitized_text
from listinglake.llm.pieces import PieceModel

CONTEXT_LENGTH = 4096


def count_tokens(
    docs: DataFrame, model: PieceModel, limit: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` (excluding BOS and EOS) and `over_limit` columns.

    Both counts are 0 for null or empty text. Does not build per-document ID arrays or shuffle.
    """
    count_fn = partial(count_batch, model, single_token_strings(model))
    with_counts = docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"),
            "n_tokens": apply_batch_udf(
                docs.sparkSession, count_fn, "bigint", sanitized_text()
            ),
        }
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def single_token_strings(model: PieceModel) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not sufficient, because higher-priority merges can prevent a piece
    from forming. Each string is therefore merged once, before any document is read.
    """
    _, offsets = model.merge(model.pieces)
    return model.pieces.filter(np.diff(offsets) == 1)


def count_batch(model: PieceModel, whole: pa.Array, texts: pa.Array) -> pa.Array:
    vocabulary, word_ids, offsets = model.pre_tokenize(texts)
    needs_merge = ~pc.is_in(vocabulary, whole).to_numpy(zero_copy_only=False)
    token_counts = np.ones(len(vocabulary), np.int64)
    token_counts[needs_merge] = np.diff(model.merge(vocabulary.filter(needs_merge))[1])
    return pa.array(segment_sums(token_counts[word_ids], offsets))
