"""Pack whole documents into compressed chunks of about one million hashed tokens."""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

from listinglake.llm.arrays import lengths_to_offsets, splitmix64
from listinglake.llm.words import Words

CHUNK_TOKENS = 1_000_000

CHUNK_SCHEMA = """chunk bigint, doc_ids array<bigint>, packed binary, tokens bigint,
    train_tokens bigint, train_texts bigint"""

_BEGIN, _END = np.uint64(0), np.uint64(1)
_CHUNKS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class TokenChunk:
    """Hashed tokens for a group of documents.

    Text i is `hashes[offsets[i]:offsets[i + 1]]`, including a trailing EOS token. `trains[i]`
    indicates whether it belongs to the training set.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    trains: np.ndarray

    @property
    def token_trains(self) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.offsets))

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram keys and the index of the n-gram ending at each token."""
        keys = self.hashes
        for _ in range(order - 1):
            keys = splitmix64(self.preceding(keys, _BEGIN)) + self.hashes
        return np.unique(keys, return_inverse=True)

    def pack(self) -> bytes:
        """Compress the chunk as distinct hashes plus per-token frequency ranks in byte planes."""
        token_ids, vocabulary = pd.factorize(self.hashes)
        by_frequency = np.argsort(-np.bincount(token_ids), kind="stable")
        ranks = np.argsort(by_frequency).astype("<u4")[token_ids]
        byte_planes = np.ascontiguousarray(ranks.view(np.uint8).reshape(-1, 4).T)
        buffer = io.BytesIO()
        for array in (vocabulary[by_frequency], byte_planes, self.offsets, self.trains):
            np.save(buffer, array)
        return zstandard.compress(buffer.getvalue(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> "TokenChunk":
        buffer = io.BytesIO(zstandard.decompress(packed))
        vocabulary, byte_planes, offsets, train_mask = (
            np.load(buffer) for _ in range(4)
        )
        return cls(
            vocabulary[byte_planes.T.copy().view("<u4").ravel()], offsets, train_mask
        )


def pack_chunks(
    batches: Iterable[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition of (doc_id, text, trains) into `CHUNK_SCHEMA` rows, lowercasing A-Z."""
    chunk_id = TaskContext.get().partitionId() * _CHUNKS_PER_TASK
    pending, token_count = [], 0
    for batch in batches:
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes = np.insert(words.hashes(), words.offsets[1:], _END)
        train_mask = batch["trains"].to_numpy(zero_copy_only=False)
        pending.append(
            (batch["doc_id"].to_pylist(), hashes, words.counts + 1, train_mask)
        )
        token_count += len(hashes)
        if token_count >= chunk_tokens:
            yield _build_chunk_row(chunk_id, pending)
            chunk_id = chunk_id + 1
            pending = []
            token_count = 0
    if token_count:
        yield _build_chunk_row(chunk_id, pending)


def _build_chunk_row(chunk_id: int, parts: list[tuple]) -> pa.RecordBatch:
    doc_ids, *arrays = zip(*parts)
    hashes, lengths, train_mask = map(np.concatenate, arrays)
    return pa.record_batch(
        {
            "chunk": [chunk_id],
            "doc_ids": pa.array(
                [[id_ for part in doc_ids for id_ in part]], pa.list_(pa.int64())
            ),
            "packed": [
                TokenChunk(hashes, lengths_to_offsets(lengths), train_mask).pack()
            ],
            "tokens": [len(hashes)],
            "train_tokens": [lengths[train_mask].sum()],
            "train_texts": [train_mask.sum()],
        }
    )
