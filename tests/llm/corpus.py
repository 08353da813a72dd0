"""Small test corpora and related helpers. All text defined here is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import assert_same_table, make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko ri tu men sol dar vi né qui lo pe schü ta ga wo".split()
_FUNCTION_WORDS = "a of the to in is and".split()


def split_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def prose(seed: int, length: int = 120) -> str:
    """Generate `length` words of multiline text, mixing pseudowords and function words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=length - 1)
    return (
        "".join(random_word() + separator for separator in separators)
        + random_word()
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "one",
    "  Leading and\ttrailing \n",
    "no break spaces\u0085stay \x1c inside",
    "İstanbul STRASSE ÄÖÜ Σοφός K",
    "日本語のテキストには空白がない。" * 40,
    "\U0001f9d0\U0001f600 é \x00 ﻿ �",
    "<s> </s> <unk> <0x41> ▁ ▁▁a",
    "a\r\nb\r\na\r\n\n\n \n \na",
    "x" * 3000,
    " " * 1500 + "z",
    "go go go go " * 300,
    prose(1, 60_000),
]


def documents(spark, texts: list, sources: tuple = ("web",)):
    """Build a documents DataFrame with sequential ids from 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_DDL, rows)


def collect_sorted_by_id(df, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_corpus_sql(actual_df, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` matches the DuckDB result on the columns that `sql` selects."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        expected = conn.sql(sql).to_arrow_table()
    assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)
