"""Round-trip tests for WARC archives, using synthetic pages and deliberately corrupted files."""

import base64
import hashlib
import io
import random
import struct
from itertools import batched, islice, repeat

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from listinglake.llm import queries, queries_sql
from listinglake.llm.warc import read_archives, write_archives
from listinglake.llm.warc_format import Record, WarcError, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_corpus_sql, prose
from tests.support import NOW, make_df, create_isolated_session

PAGES_DDL = "page_id bigint, url string, html string"


def record(body: bytes = b"hello") -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
        b"WARC-Date: 2020-01-01T00:00:00Z\r\nNote: folded\r\n line\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(body), body)


def parse_archive(archive: bytes) -> list:
    return [result for _, result in read_records([archive])]


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_dictionary_from_leading_frame(pack):
    bodies = [prose(n).encode() for n in range(200)] + [
        b"",
        b"\0" * 500_000,
        b"\r\n\r\n",
    ]
    dictionary = zstandard.train_dictionary(4096, list(map(record, bodies[:200])))
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extension_frame = struct.pack("<II", 0x184D2A53, 3) + b"abc"
    frames = extension_frame.join(compressor.compress(record(body)) for body in bodies)
    dict_bytes = pack(dictionary.as_bytes())
    records = parse_archive(
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes + frames
    )
    assert [result.payload for result in records] == bodies
    assert records[0].fields["note"] == "folded line"
    assert all(isinstance(result, WarcError) for result in parse_archive(frames))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC header"),
        (b"WARC-Date", b"Date", "lacks warc-date"),
        (b"Note: folded", b"Note folded", "malformed header line"),
        (b"Length: 5", b"Length: 4", "Content-Length is 4"),
        (b"Length: 5", b"Length: five", "Content-Length is five"),
        (b"hello\r\n\r\n", b"hello", "does not end"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + record(), "Content-Length is 5"),
        (b"hello", b"jello", "does not match"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, complaint):
    error, valid_record = parse_archive(
        b"".join(map(zstandard.compress, [record().replace(old, new), record()]))
    )
    assert complaint in str(error) and valid_record.payload == b"hello"


def test_truncation_at_any_byte_preserves_complete_records():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    for tail in [
        *(frame[:length] for length in range(1, len(frame))),
        b"not a frame at all",
    ]:
        assert list(map(type, parse_archive(frame + tail))) == [Record, WarcError]


def test_reads_unbounded_stream_lazily_with_any_chunk_size():
    frame = zstandard.compress(record())
    for chunk_size in (1, 7, 1000):
        stream = (byte for frame_bytes in repeat(frame) for byte in frame_bytes)
        first_records = islice(
            read_records(map(bytes, batched(stream, chunk_size))), 20
        )
        actual = [(offset, result.payload) for offset, result in first_records]
        assert actual == [(n * len(frame), b"hello") for n in range(20)]


def test_rejects_oversized_frame_without_reading_further():
    ((_, error),) = read_records(repeat(struct.pack("<II", 0x184D2A50, 2**32 - 1)))
    assert "longer than" in str(error)


def test_reads_large_files_with_embedded_magic_numbers_without_data_loss(
    spark, tmp_path
):
    rng = random.Random(1)
    magic = zstandard.FRAME_HEADER
    expected = []
    for name in ("a b", "c"):
        archive = b""
        for _ in range(40):
            noise = bytes(rng.choices(magic, k=50_000))
            archive += struct.pack("<II", 0x184D2A51, len(noise)) + noise
            body = magic.join(rng.randbytes(2000) for _ in range(3))
            expected.append((len(archive), body))
            archive += zstandard.compress(record(body), -5)
        expected.append((len(archive), None))
        (tmp_path / f"{name}.warc.zst").write_bytes(archive + magic)
    (tmp_path / "empty.warc.zst").touch()
    small_split_spark = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "100k"}
    )
    records_df = read_archives(small_split_spark, str(tmp_path), strict=False).orderBy(
        "archive", "offset"
    )
    assert [(row.offset, row.payload) for row in records_df.collect()] == expected


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid_frame = zstandard.compress(record())
    (tmp_path / "damaged.warc.zst").write_bytes(valid_frame + valid_frame[:-3])
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.offset, row.payload) for row in rows] == [
        (0, b"hello"),
        (len(valid_frame), None),
    ]
    assert "cut off" in rows[1].error
    with pytest.raises(PythonException, match="damaged.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_writes_standard_zstd_files_with_dictionary(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_DDL,
        [(n, f"https://example.org/{n}", prose(n)) for n in range(300)],
    )
    write_archives(pages.coalesce(1), str(tmp_path / "out"), NOW, archive_bytes=50_000)
    archive_paths = sorted(tmp_path.glob("out/*.warc.zst"))
    content = b""
    for archive in map(lambda path: path.read_bytes(), archive_paths):
        magic, length = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + length])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        content += decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
    assert (
        len(archive_paths) > 1
        and content.count(b"WARC/1.1\r\nWARC-Type: response") == 300
    )


def test_edge_case_pages_round_trip(choppy_spark, tmp_path):
    urls = [None, "", "https://example.org/ü\r\nWARC-Type: forged"]
    rows = [
        (n or None, urls[n % 3], html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, "a\r\n\r\nb"])
    ] * 2
    pages = make_df(choppy_spark, PAGES_DDL, rows).withColumn("digest", F.lit(1))
    write_archives(pages, str(tmp_path / "out"), NOW)
    records = read_archives(choppy_spark, str(tmp_path / "out")).collect()
    actual = sorted(
        (int(row.fields.get("page-id", 0)), row.payload.decode()) for row in records
    )
    assert actual == sorted((n or 0, html or "") for n, _, html in rows)
    assert {row.record_type for row in records} == {"response"}
    assert {row.target_uri for row in records} == {
        "about:blank",
        "https://example.org/%C3%BC%0D%0AWARC-Type:%20forged",
    }


def test_duplicates_of_at_least_100_bytes_become_revisits_of_smallest_id(
    large_spark, tmp_path
):
    html_by_id = {
        7: "é" * 50,
        3: "é" * 50,
        9: "é" * 50,
        4: "x" * 99,
        5: "x" * 99,
        1: None,
        2: "",
    }
    pages = make_df(
        large_spark, PAGES_DDL, [(n, None, html) for n, html in html_by_id.items()]
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.archived_pages(large_spark, str(tmp_path)).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        payload = (html_by_id[row.page_id] or "").encode()
        assert row[1:3] == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row[3:] == (
            ("revisit", 3) if row.page_id in (7, 9) else ("response", None)
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, PAGES_DDL, []), str(tmp_path / "out"), NOW)
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_sample_records_match_reference_sql(spark, sample_dir):
    records_df = queries.archived_pages(spark, sample_dir)
    assert_matches_corpus_sql(records_df, queries_sql.ARCHIVE_RECORDS, sample_dir)
