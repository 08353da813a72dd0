"""Read and write Zstandard-compressed WARC files on any file system Spark supports."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from listinglake.llm import warc_format
from listinglake.llm.execution import BATCH_BYTES, prepare_workers
from listinglake.llm.warc_format import Record, WarcError
from listinglake.scale.joins import lookup_join
from listinglake.warehouse.folders import AppendOnlyFolder

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 16 * 1024 * 1024
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3

# WARC extension fields for a record's page ID and, for revisits, the ID of the original page.
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Read raw bytes with Spark's text reader, using the frame magic number as the row delimiter. The
# passthrough codec prevents Spark from decompressing a file or splitting it across tasks.
_RAW_READ_OPTIONS = {
    "pathGlobFilter": f"*{SUFFIX}",
    "lineSep": zstandard.FRAME_HEADER.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting, as named in Spark's bundled shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}

_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "fields": _HEADER_MAP_TYPE,
        "http": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (page_id, url, html) row to archives in a new `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest page ID gets the response record, and the
    others get revisit records with only the payload's digest and length. `captured_at` is in UTC.

    Duplicate rows produce duplicate records. A page with a null ID is always a response, a null or
    empty URL becomes about:blank, and other columns are ignored. Spark commits the files, so a
    failed task leaves no partial output.
    """
    prepare_workers(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    id_ranges = by_digest.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    df = lookup_join(
        df, id_ranges.where("original < last").drop("last"), ["digest"], "left"
    )

    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = df.mapInArrow(
        partial(_pack_archives, date, archive_bytes), "archive binary"
    )
    # The text writer passes bytes through unchanged. Use an empty frame as its row terminator.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode()
    )
    folder = AppendOnlyFolder(pages.sparkSession, output_dir)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.zst` files in `path` into a DataFrame with one row per record.

    archive, offset: the file path and the byte offset of the record's frame.
    record_type, target_uri, fields: the WARC header, with lowercase field names.
    http, payload: the HTTP headers and body, or no headers and the whole block if it is not HTTP.

    A malformed record fails the job if `strict` is true. Otherwise it yields a row with only
    `archive`, `offset` and `error` set. Empty files yield no rows. Each archive is streamed by one
    task, so memory usage depends on the largest record rather than the archive size.
    """
    prepare_workers(spark)
    lines = spark.read.options(**_RAW_READ_OPTIONS).text(path)
    fragments = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value)"
    )
    return fragments.mapInArrow(
        partial(_unpack_archives, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's pages into archives that share a dictionary trained on the first batch."""
    dictionary_frame = b""
    compressor = None
    frames = bytearray()
    for batch in batches:
        records = [_format_page_record(date, **page) for page in batch.to_pylist()]
        if compressor is None:
            dictionary_frame, compressor = warc_format.start_archive(
                records, COMPRESSION_LEVEL
            )
        for record in records:
            frames += compressor.compress(record)
            if len(frames) >= archive_bytes:
                yield pa.record_batch({"archive": [dictionary_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"archive": [dictionary_frame + frames]})


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if page_id is not None:
        fields[PAGE_FIELD] = page_id
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields[ORIGINAL_FIELD] = original
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return warc_format.format_record(
        fields, http_headers, b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _unpack_archives(
    strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, chunks in _iter_archives(batches):
        for offset, record in warc_format.read_records(chunks):
            if isinstance(record, Record):
                rows.append(
                    {"archive": path, "offset": offset, **_record_to_row(record)}
                )
                buffered_bytes += len(record.payload) + sum(
                    map(len, record.fields.values())
                )
            elif strict:
                raise WarcError(f"{path} at byte {offset}: {record}")
            else:
                rows.append({"archive": path, "offset": offset, "error": str(record)})
                buffered_bytes += len(path) + len(str(record))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and byte stream from consecutive (path, file size, fragment) rows."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (path, file_size), file_rows in groupby(rows, key=lambda row: row[:2]):
        yield path, _restore_frame_magic(
            (fragment for *_, fragment in file_rows), file_size
        )


def _restore_frame_magic(
    fragments: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Restore the magic numbers stripped by the text reader, which can also occur mid-frame."""
    for fragment in fragments:
        chunk = (fragment + zstandard.FRAME_HEADER)[:remaining_bytes]
        remaining_bytes -= len(chunk)
        yield chunk


def _record_to_row(record: Record) -> dict[str, object]:
    return {
        "record_type": record.fields["warc-type"],
        "target_uri": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http": record.http,
        "payload": record.payload,
    }
