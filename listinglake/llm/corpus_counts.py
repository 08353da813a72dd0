"""Compute corpus-wide counts of 64-bit keys and return them to the chunks containing each key.

Joining every occurrence of a word or n-gram to its count would cause data skew on frequent keys.
Instead, each document chunk pre-aggregates its counts and requests each distinct key once. The
shard that owns a key range sums the counts and responds in request order, so responses omit keys.

    chunks --requests--> shards --responses--> chunks, which call `decode_count_responses`
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from listinglake.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

KEYS_PER_SHARD = 1_000_000

COUNT_REQUEST_SCHEMA = "chunk bigint, owner int, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "chunk bigint, owner int, totals binary, different bigint"


def build_count_requests(
    chunk_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a chunk's `COUNT_REQUEST_SCHEMA` rows from distinct, ascending, unsigned `keys`."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "chunk": np.full(len(starts), chunk_id, np.int64),
            "owner": shard_ids[starts].astype(np.int32),
            "keys": binary_array(keys, offsets),
            "counts": pack_counts(counts, offsets),
        }
    )


def aggregate_count_requests(questions: DataFrame) -> DataFrame:
    """Aggregate count requests by shard into `COUNT_RESPONSE_SCHEMA` rows.

    The `different` column sums to the number of distinct keys with a positive total.
    """
    return questions.groupBy("owner").applyInArrow(
        _aggregate_shard_counts, COUNT_RESPONSE_SCHEMA
    )


def decode_count_responses(responses: pa.Table) -> np.ndarray:
    """Decode the totals for one chunk, in the order its keys were requested."""
    return unpack_counts(responses.sort_by("owner")["totals"])


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode segments of counts as base-128 varints, so most counts take a single byte."""
    widths = np.searchsorted(128 ** np.arange(1, 9), counts, "right") + 1
    byte_offsets = lengths_to_offsets(widths)
    digits = np.repeat(counts, widths) >> 7 * ranges(np.zeros_like(widths), widths)
    packed = digits.astype(np.uint8) | 0x80
    packed[byte_offsets[1:] - 1] &= 0x7F
    return binary_array(packed, byte_offsets[offsets])


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = flatten_bytes(packed)
    end_positions = np.flatnonzero(data < 0x80)
    counts = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        counts[pending] = (
            counts[pending] << 7 | data[end_positions[pending] - offset] & 0x7F
        )
    return counts


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    data, byte_offsets = flatten_bytes(questions["keys"])
    key_codes, _ = pd.factorize(data.view(np.uint64))
    totals = np.bincount(key_codes, unpack_counts(questions["counts"])).astype(np.int64)
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "chunk": questions["chunk"],
            "owner": questions["owner"],
            "totals": pack_counts(totals[key_codes], byte_offsets // 8),
            "different": distinct_counts,
        }
    )
