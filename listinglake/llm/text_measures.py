"""Per-document text metrics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from listinglake.llm.arrays import segment_ids, segment_sums, remaining_in_segment
from listinglake.llm.execution import (
    apply_batch_udf,
    sanitized_text,
    with_struct_fields,
)
from listinglake.llm.words import Words, byte_mask

SYMBOLS = b"#*$%&|<>"

# Each of these metrics counts the words that match its pattern.
WORD_KINDS = {
    "n_lettered_words": r"\pL",
    "n_plain_words": r"""^[("'“‘«¿¡]?[\pL\pM\pN]+([-'’.,][\pL\pM\pN]+)*[.,;:?!]?[)"'”’»]?[.,]?$""",
    "n_short_words": r"^\pL{1,3}[.,]?$",
    "n_shouted_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_mark_runs": r"[\pP\pS]{3}|[!?]{2}",
    "n_sentence_ends": r"""[\pL\pN][.?!][)"'”’»]?$|[。？！]""",
}

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    *WORD_KINDS,
)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the `TEXT_METRICS` columns, which are all 0 for null or empty text.

    In addition to the `WORD_KINDS` metrics, the columns count:

    n_words, word_chars: words, and the code points they contain.
    n_symbols: characters listed in `SYMBOLS`.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    n_repeat_words: words covered by a trigram that occurs more than once in the text.
    n_echo_words: words identical to the next word.
    """
    fields = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    metrics = apply_batch_udf(
        docs.sparkSession, measure_batch, f"struct<{fields}>", sanitized_text()
    )
    return with_struct_fields(docs, metrics, TEXT_METRICS)


def measure_batch(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocabulary, word_ids = words.distinct()
    remaining = remaining_in_segment(words.offsets)
    per_word = {
        "word_chars": pc.utf8_length(vocabulary).to_numpy()[word_ids],
        "n_repeat_words": _repeated_trigram_mask(word_ids, words.offsets, remaining),
        "n_echo_words": (word_ids == np.roll(word_ids, -1)) & (remaining > 1),
    }
    for name, pattern in WORD_KINDS.items():
        matches = pc.match_substring_regex(vocabulary, pattern)
        per_word[name] = matches.to_numpy(zero_copy_only=False)[word_ids]
    counts = {
        name: segment_sums(values, words.offsets) for name, values in per_word.items()
    }
    counts["n_words"] = words.counts
    counts["n_symbols"] = segment_sums(byte_mask(words.data, SYMBOLS), words.borders)
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts, words)
    return pa.StructArray.from_arrays(
        [counts[name] for name in TEXT_METRICS], TEXT_METRICS
    )


def _repeated_trigram_mask(
    word_ids: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(remaining >= 3)
    trigram_ids = segment_ids(offsets)[starts]
    for i in range(3):
        trigram_ids = pd.factorize(trigram_ids * len(word_ids) + word_ids[starts + i])[
            0
        ]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.of(texts, b"\n")
    _, line_ids = lines.distinct()
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_dup = pd.Index(
        segment_ids(lines.offsets) * len(line_ids) + line_ids
    ).duplicated()
    return segment_sums(has_word, lines.offsets), segment_sums(
        has_word & is_dup, lines.offsets
    )
