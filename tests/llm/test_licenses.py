"""Test license detection against brute-force edit distance over word spans. Typos are deliberate."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listinglake.llm import queries
from listinglake.llm.licenses import BASE_NOTICES, NOTICES, NoticeFinder, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower,
    prose,
    read_sample_rows,
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def add_typos(phrase: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", "é", " "])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def expected_base_columns(text: str | None) -> tuple:
    words = _WORD.findall(lower(text))
    matches = [
        (pos, notice.label)
        for notice in BASE_NOTICES
        for phrase in [notice.phrase.split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_finds_best_fuzzy_match_within_max_edit_distance(notice):
    rng = random.Random(notice.phrase)
    edit_counts = list(range(notice.max_edits + 3)) * 6
    texts = [
        f"so {add_typos(notice.phrase, num_edits, rng)} v2" for num_edits in edit_counts
    ]
    for text, result in zip(
        texts, NoticeFinder([notice]).scan(pa.array(texts)).to_pylist()
    ):
        words = text.split()
        spans = (
            " ".join(words[i:j]) for i in range(4) for j in range(i + 1, len(words) + 1)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        actual = min((match["edits"] for match in result["matches"]), default=None)
        assert actual == (
            min_distance if min_distance <= notice.max_edits else None
        ), text


def test_match_offsets_refer_to_original_text(spark):
    texts = ["\U0001f600 é", "Çà et là: the GNU Genral\nPublic Licence, or (CC-BY-NC)."]
    row = collect_sorted_by_id(scan_licenses(documents(spark, texts)))[1]
    assert [
        (m.label, m.word, row.text[m.start : m.end], m.edits) for m in row.matches
    ] == [
        ("gpl", 4, "GNU Genral\nPublic Licence", 2),
        ("cc-by", 9, "CC-BY", 0),
        ("cc-by-nc", 9, "CC-BY-NC", 0),
    ]
    assert (row.labels, row.score) == ("cc-by,cc-by-nc,gpl", 1)


def test_matches_respect_word_and_document_boundaries(spark):
    texts = ["we permit licensed use", "acc bye", "apache", "license"]
    assert all(
        row.matches == [] for row in scan_licenses(documents(spark, texts)).collect()
    )


def test_edge_case_texts_have_no_labels(choppy_spark):
    docs = documents(choppy_spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("x"), "match": F.lit(1)}
    )
    rows = collect_sorted_by_id(scan_licenses(docs))
    assert [(row.text, row.labels, row.score) for row in rows] == [
        (t, "", 0) for t in EDGE_CASE_TEXTS
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_report_counts_all_exact_matches(spark, sample_dir, tmp_path):
    notice_texts = [
        "cc by " * 500,
        "cc cc by by MIT_License;mit licence",
        prose(1) + " Apache-License",
    ]
    texts = (
        [doc["text"] for doc in read_sample_rows(sample_dir)]
        + EDGE_CASE_TEXTS
        + notice_texts
    )
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(queries.license_notices(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        assert row[1:6] == expected_base_columns(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
