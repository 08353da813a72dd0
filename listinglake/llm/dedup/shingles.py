"""Shingle sets, Jaccard similarity checks and MinHash sketches."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    splitmix64,
    segment_sums,
    remaining_in_segment,
)
from listinglake.llm.words import Words

SKETCH_FIELDS = ("n_shingles", "fingerprint", "paths", "bits")
SKETCH_SCHEMA = (
    "struct<n_shingles bigint, fingerprint binary, paths binary, bits binary>"
)
SKETCH_BITS = 128


@dataclass(frozen=True)
class DedupSettings:
    """Settings for near-duplicate detection.

    threshold: minimum Jaccard similarity of shingle sets for two documents to match.
    width: number of words per shingle.
    trees, max_depth: each tree sorts documents by a path of `max_depth` MinHash labels.
    min_depth: minimum common path prefix length for a candidate pair.
    leaf_size: a tree region is split on the next label until it has at most this many documents.

    A pair of similarity s is missed with probability at most (1 - s ** max_depth) ** trees, and
    in sparse regions (1 - s ** min_depth) ** trees: by default 3e-7 and 6e-14 at s = 0.85.
    """

    threshold: float = 0.8
    width: int = 5
    trees: int = 32
    min_depth: int = 3
    max_depth: int = 6
    leaf_size: int = 16
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.min_depth <= self.max_depth):
            raise ValueError(
                f"Need 0 < threshold <= 1 and 1 <= min_depth <= max_depth: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        numer, denom = self.ratio
        return (
            overlap.cast("bigint") * (numer + denom)
            >= (size + other_size).cast("bigint") * numer
        )

    def are_linked(self, left_column: str, right_column: str) -> Column:
        overlap = F.size(F.array_intersect(left_column, right_column))
        return self.is_enough(overlap, F.size(left_column), F.size(right_column))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles as sorted 64-bit hashes, and their offsets."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    remaining = remaining_in_segment(words.offsets)
    shingles = hashes
    for step in range(1, width):
        shingles = np.where(
            remaining > step, splitmix64(shingles) + np.roll(hashes, -step), shingles
        )
    is_shingle = remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
    shingles = shingles[is_shingle]
    offsets = lengths_to_offsets(segment_sums(is_shingle, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_last_occurrence = (shingles != np.roll(shingles, -1)) | (
        remaining_in_segment(offsets) == 1
    )
    return shingles[is_last_occurrence], lengths_to_offsets(
        segment_sums(is_last_occurrence, offsets)
    )


def shingle_lists(settings: DedupSettings, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, settings.width)
    return list_array(shingles.view(np.int64), offsets)


def sketch_batch(settings: DedupSettings, texts: pa.Array) -> pa.Array:
    """Compute a `SKETCH_SCHEMA` struct for each document.

    fingerprint: a 128-bit hash of the full shingle set.
    paths: for each tree, the tree index and `max_depth` labels, two bytes each.
    bits: one extra bit from each of the first MinHash values, for a cheap similarity estimate.
    """
    shingles, offsets = shingle_sets(texts, settings.width)
    signatures = _min_hashes(
        shingles, offsets, settings.trees * settings.max_depth, settings.seed
    )
    labels = (signatures >> np.uint64(48)).reshape(
        len(texts), settings.trees, settings.max_depth
    )
    paths = np.insert(labels, 0, np.arange(settings.trees), axis=2).astype(">u2")
    bits = np.packbits(
        (signatures[:, :SKETCH_BITS] & np.uint64(1)).astype(bool), axis=1
    )
    set_buffers = (
        shingles[start:end].data for start, end in pairwise(offsets.tolist())
    )
    fingerprints = pa.array(map(xxhash.xxh3_128_digest, set_buffers), pa.binary())
    fields = [
        np.diff(offsets),
        fingerprints,
        _rows_to_binary(paths),
        _rows_to_binary(bits),
    ]
    return pa.StructArray.from_arrays(fields, SKETCH_FIELDS)


def _min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash signature using `num_perm` random permutations."""
    salts = splitmix64(
        splitmix64(np.array([seed])) + np.arange(num_perm, dtype=np.uint64)
    )
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    values = shingles.astype(np.uint32) | 1
    factors = salts.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    minima = np.zeros((num_perm, len(offsets) - 1), np.uint64)
    for row, factor in zip(minima, factors):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, factor, out=permuted), starts
        )
    return splitmix64(minima.T + salts)


def _rows_to_binary(rows: np.ndarray) -> pa.Array:
    return binary_array(
        rows.ravel(), np.arange(len(rows) + 1) * np.prod(rows.shape[1:])
    )
