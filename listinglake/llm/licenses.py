"""Detect license notices with fuzzy matching that tolerates typos, spelling variants and OCR errors.

If a phrase is split into k + 1 segments, a match with at most k edits contains at least one of
them unchanged. A single Aho-Corasick pass finds these exact seeds, and the regex library's fuzzy
matching verifies only the text around them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import list_array, lengths_to_offsets
from listinglake.llm.execution import (
    apply_batch_udf,
    sanitized_text,
    with_struct_fields,
)
from listinglake.llm.words import Words, is_continuation_byte

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCH_ARROW_TYPES = {
    "label": pa.string(),
    "phrase": pa.string(),
    "word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "edits": pa.int64(),
}
_SCAN_SCHEMA = """struct<n_words bigint, matches array<struct<
    label string, phrase string, word bigint, start bigint, end bigint, edits bigint>>>"""


@dataclass(frozen=True)
class Notice:
    """A labeled license phrase (lowercase, single-spaced) and its maximum edit distance."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"A phrase must be longer than its number of edits: {self}"
            )


# The most common names of the four major license families.
BASE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)

# Additional license names and the opening phrases of well-known license texts.
NOTICES = (
    *BASE_NOTICES,
    Notice("agpl", "affero general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("public-domain", "cc0 1 0"),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words`, `matches`, `labels` and `score` columns without a shuffle.

    Text is tokenized into words of letters, digits and non-ASCII characters, with A-Z lowercased,
    so punctuation and line breaks do not count as edits. Matches align to word boundaries.

    matches: in text order, each with the notice's `label` and `phrase`, the zero-based index of
        its first `word`, its `start` and `end` code point offsets, and its number of `edits`. When
        matches of the same notice overlap, the closest one and all exact ones are kept.
    labels: the distinct labels, sorted and comma-separated.
    score: the best match's similarity, 1 - edits / phrase length.

    Texts with no match, including null and empty ones, get labels '' and score 0.
    """
    scan_result = apply_batch_udf(
        docs.sparkSession, NoticeFinder(notices).scan, _SCAN_SCHEMA, sanitized_text()
    )
    similarities = "transform(matches, match -> 1 - match.edits / length(match.phrase))"
    return with_struct_fields(docs, scan_result, ["n_words", "matches"]).withColumns(
        {
            "labels": label_list(F.col("matches")),
            "score": F.expr(f"nvl(array_max({similarities}), 0)"),
        }
    )


def label_list(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


class NoticeFinder:
    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("Give at least one notice to look for")
        seeds, self._patterns = defaultdict(list), {}
        for notice in dict.fromkeys(notices):
            num_seeds, phrase = notice.max_edits + 1, notice.phrase
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice, end))
            # Include the trailing space in the pattern to allow insertions before it.
            group = f"(?:{regex.escape(phrase)} )"
            self._patterns[notice] = [
                regex.compile(f"{group}{{e<={n}}}") for n in range(num_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts), _SEPARATORS)
        tokens = words.strings()
        normalized_texts = pc.binary_join(
            list_array(tokens, words.offsets), " "
        ).to_pylist()
        normalized_starts = lengths_to_offsets(pc.utf8_length(tokens).to_numpy() + 1)
        continuation_offsets = np.flatnonzero(is_continuation_byte(words.data))

        def to_char_offset(byte_offset: int) -> int:
            return byte_offset - continuation_offsets.searchsorted(byte_offset)

        def iter_matches(doc_idx: int) -> Iterator[tuple]:
            first, last = words.offsets[doc_idx : doc_idx + 2]
            word_starts = normalized_starts[first : last + 1] - normalized_starts[first]
            for start_word, end_word, notice, edits in self._find(
                normalized_texts[doc_idx] + " ", word_starts
            ):
                doc_start = to_char_offset(words.borders[doc_idx])
                start = to_char_offset(words.starts[first + start_word]) - doc_start
                end = to_char_offset(words.ends[first + end_word - 1]) - doc_start
                yield notice.label, notice.phrase, start_word, start, end, edits

        matches = [list(iter_matches(doc_idx)) for doc_idx in range(len(texts))]
        fields = [
            pa.array(words.counts),
            pa.array(matches, pa.list_(pa.struct(_MATCH_ARROW_TYPES))),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "matches"])

    def _find(
        self, text: str, word_starts: np.ndarray
    ) -> list[tuple[int, int, Notice, int]]:
        """Return (start word, exclusive end word, notice, edits) for each match.

        Every word in `text` must be followed by a space.
        """
        seed_hits = self._seeds.iter(text)
        candidates = {
            (notice, last + 1 - end)
            for last, entries in seed_hits
            for notice, end in entries
        }
        verified = {
            match
            for candidate in candidates
            for match in self._verify(text, word_starts, *candidate)
        }
        matches, covered = [], defaultdict(set)
        for edits, start_word, end_word, notice in sorted(
            verified, key=lambda match: match[:3]
        ):
            if edits == 0 or covered[notice].isdisjoint(range(start_word, end_word)):
                covered[notice].update(range(start_word, end_word))
                matches.append((start_word, end_word, notice, edits))
        return sorted(
            matches, key=lambda match: (*match[:2], match[2].label, match[2].phrase)
        )

    def _verify(
        self, text: str, word_starts: np.ndarray, notice: Notice, start: int
    ) -> Iterator[tuple]:
        """Fuzzy-match each word span whose boundaries are within `max_edits` of the candidate's."""
        max_edits = notice.max_edits
        end = start + len(notice.phrase) + 1
        bounds = word_starts.searchsorted(
            [
                start - max_edits,
                start + max_edits + 1,
                end - max_edits,
                end + max_edits + 1,
            ]
        )
        for start_word in range(bounds[0], bounds[1]):
            for end_word in range(max(bounds[2], start_word + 1), bounds[3]):
                span, patterns = (
                    text[word_starts[start_word] : word_starts[end_word]],
                    self._patterns[notice],
                )
                if patterns[-1].fullmatch(span):
                    edits = next(
                        n
                        for n, pattern in enumerate(patterns)
                        if pattern.fullmatch(span)
                    )
                    yield edits, start_word, end_word, notice
