"""SentencePiece byte-pair encoding (BPE) using NumPy lookup tables and vectorized merges."""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from listinglake.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from listinglake.llm.words import code_points, is_continuation_byte

SPACE_MARK = "▁"

# Vectorized merging takes one round per merge, so its cost is quadratic in word length. Words with
# more symbols than this (e.g. a long line of dashes) use an equivalent heap-based merge.
LONGEST_IN_ROUNDS = 512

_NO_PAIR = -1
_MERGED = -1
_POSITION_BITS = 32
_PROBE_TEXT = (
    "  Tokenising Ünïcode,\tﬁne ２ ways:\n 1234 日本語 \U0001f9d0 <s> unbelievably  "
)


class PieceModel:
    """Lookup tables for a `.model` file. Pieces store the space marker as a plain space.

    The model must use BPE with byte fallback, a dummy prefix and no other normalization;
    anything else raises a ValueError. SentencePiece is used only to load and validate the model.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        all_ids = range(processor.get_piece_size())
        raw_pieces = [processor.id_to_piece(piece_id) for piece_id in all_ids]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            raw_pieces[piece_id].replace(SPACE_MARK, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.size = len(all_ids)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.unknown_id = processor.unk_id()
        self.pieces = pa.array(list(ids), pa.string())
        self.byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._index_characters(ids)
        self._index_pairs(
            ids, np.array([processor.get_score(piece_id) for piece_id in all_ids])
        )
        self._index_surfaces(ids, processor.decode([self.unknown_id]))
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} is no plain byte-pair model with byte fallback")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Each distinct word is encoded only once."""
        unique_words, word_indices, text_offsets = self.pre_tokenize(texts)
        ids, word_offsets = self.merge(unique_words)
        lengths = np.diff(word_offsets)[word_indices]
        return (
            ids[ranges(word_offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into words between bytes never adjacent in any piece, preserving all merges.

        Returns the distinct words, each occurrence's index into them, and per-text offsets.
        """
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, byte_offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, byte_offsets),
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each non-empty word independently and return token ids and per-word offsets."""
        symbols, offsets = self._characters(words)
        lengths = np.diff(offsets)
        is_long = lengths > LONGEST_IN_ROUNDS
        self._merge_in_rounds(symbols, offsets[:-1][~is_long], lengths[~is_long])
        for word_idx in np.flatnonzero(is_long):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = symbols != _MERGED
        return symbols[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))

    def _characters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to a symbol, with byte fallback for out-of-vocabulary characters."""
        data, byte_offsets = flatten_bytes(words)
        is_lead_byte = ~is_continuation_byte(data)
        char_ids = self._character_ids.take(code_points(data), mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        keep_mask = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self.byte_ids[data], char_ids)
        return symbols[keep_mask], lengths_to_offsets(
            segment_sums(keep_mask, byte_offsets)
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place in vectorized rounds, each taking every word's leftmost best-ranked pair.

        `active` indexes the remaining symbols of unfinished words, and `pairs` holds the pair each
        forms with the next symbol. Both are compacted after every round until no pairs remain.
        """
        active = ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        pairs = self._find_pairs(symbols[active], np.roll(symbols[active], -1))
        while len(active):
            pairs[offsets[1:] - 1] = _NO_PAIR
            sort_keys = self._pair_ranks[pairs] | np.arange(len(active))
            best_pos = np.minimum.reduceat(sort_keys, offsets[:-1]) & (
                (1 << _POSITION_BITS) - 1
            )
            can_merge = pairs[best_pos] != _NO_PAIR
            left = best_pos[can_merge]
            symbols[active[left]] = self._pair_ids[pairs[left]]
            symbols[active[left + 1]] = _MERGED

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            pos_in_word = left - offsets[:-1][can_merge]
            active = active[keep_mask]
            pairs = pairs[keep_mask]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)
            merged_pos = offsets[:-1] + pos_in_word
            stale = np.concatenate(
                [merged_pos[pos_in_word > 0] - 1, merged_pos[pos_in_word < lengths - 1]]
            )
            pairs[stale] = self._find_pairs(
                symbols[active[stale]], symbols[active[stale + 1]]
            )

    def _merge_by_heap(self, word: np.ndarray) -> None:
        symbols, end = word.tolist(), len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < end:
                key = symbols[left] * self.size + symbols[right]
                if key in self._pair_keys:
                    pair_idx = self._pair_keys.get_loc(key)
                    rank = int(self._pair_ranks[pair_idx])
                    pair = (symbols[left], symbols[right])
                    heapq.heappush(heap, (rank, left, right, pair, pair_idx))

        for position in range(end - 1):
            push_pair(position, position + 1)
        while heap:
            _, left, right, pair, pair_idx = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = int(self._pair_ids[pair_idx]), _MERGED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left], left)
                push_pair(left, next_pos[left])
        word[:] = symbols

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_keys.get_indexer(left.astype(np.int64) * self.size + right)

    def _index_characters(self, ids: dict[str, int]) -> None:
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())
        encoded = [piece.encode() for piece in ids]
        byte_bigrams = {
            a << 8 | b for piece in encoded for a, b in zip(piece, piece[1:])
        }
        self._never_adjacent = ~is_continuation_byte(np.arange(1 << 16))
        self._never_adjacent[list(byte_bigrams)] = False

    def _index_pairs(self, ids: dict[str, int], scores: np.ndarray) -> None:
        merge_table = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pair_keys = pd.Index(list(merge_table), dtype=np.int64)
        self._pair_ids = np.int32(list(merge_table.values()))
        # Equal scores share a rank so that position breaks ties. The last entry is for _NO_PAIR.
        ranks = np.unique(-scores, return_inverse=True)[1][self._pair_ids]
        self._pair_ranks = np.append(ranks, self.size) << _POSITION_BITS

    def _index_surfaces(self, ids: dict[str, int], unknown: str) -> None:
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces[self.unknown_id] = unknown.encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)]
        )
        self.opens_word = np.zeros(self.size, bool)
        self.opens_word[
            [piece_id for piece, piece_id in ids.items() if piece[0] == " "]
        ] = True
