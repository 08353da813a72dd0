"""Vectorized word splitting for batches of text, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from listinglake.llm.arrays import binary_array, flatten_bytes

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word j is `data[starts[j]:ends[j]]`, and text i contains words `offsets[i]:offsets[i + 1]`.
    `borders` holds the byte offsets of the texts in `data`.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split `texts` into words on the ASCII characters in `separators`."""
        data, text_offsets = flatten_bytes(texts)
        in_word = ~byte_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = binary_array(self.data, boundaries).view(pa.string())
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocabulary, word_ids = self.distinct()
        return hash_strings(vocabulary)[word_ids]


def byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
