"""Serialize and parse Zstandard-compressed WARC files (`.warc.zst`) per the IIPC specification.

A leading skippable frame holds the compression dictionary. After it, each WARC record is one
Zstandard frame, which allows random access to records. Other skippable frames are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import zstandard

DICTIONARY_BYTES = 64 * 1024
MAX_RECORD_BYTES = 256 * 1024 * 1024
MAX_FRAME_BYTES = 2 * MAX_RECORD_BYTES
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_SKIPPABLE_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGICS.start, 0)

_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase field names. `http` is empty for non-HTTP blocks."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


class _Cursor:
    """Buffered byte stream cursor. Positions are relative, and consumed bytes are discarded."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._ahead = bytearray()
        self.offset = 0

    def peek(self, start: int, length: int) -> bytes:
        end = start + length
        while (
            len(self._ahead) < end and (chunk := next(self._chunks, None)) is not None
        ):
            self._ahead += chunk
        return bytes(self._ahead[start:end])

    def exactly(self, start: int, length: int) -> bytes:
        if start + length > MAX_FRAME_BYTES:
            raise WarcError(f"the frame is longer than {MAX_FRAME_BYTES} bytes")
        if len(data := self.peek(start, length)) < length:
            raise WarcError("the archive is cut off")
        return data

    def advance(self, length: int) -> None:
        del self._ahead[:length]
        self.offset += length


def format_record(
    fields: Mapping[str, object], http_headers: Mapping[str, object], payload: bytes
) -> bytes:
    """Serialize a WARC record whose block is an HTTP 200 response."""
    http_head = _format_header("HTTP/1.1 200 OK", http_headers)
    warc_fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + len(payload),
    }
    return b"".join(
        [_format_header(_VERSIONS[-1], warc_fields), http_head, payload, _BLANK_LINE]
    )


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return the archive's dictionary frame and compressor.

    Falls back to compression without a dictionary if there are too few samples to train on.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=512, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    dictionary_frame = (
        _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield (frame offset, parsed record or error) for each record in an archive.

    `chunks` may be split at arbitrary byte positions and are consumed only up to the current
    frame. A malformed record does not affect later ones. Reading stops at a corrupt dictionary, an
    invalid frame structure, or a frame whose compressed size exceeds `MAX_FRAME_BYTES`.
    """
    cursor = _Cursor(chunks)
    decompressor = zstandard.ZstdDecompressor()
    try:
        while cursor.peek(0, 1):
            magic, length = _SKIPPABLE_HEADER.unpack(
                cursor.exactly(0, _SKIPPABLE_HEADER.size)
            )
            if magic in _SKIPPABLE_MAGICS:
                content = cursor.exactly(_SKIPPABLE_HEADER.size, length)
                if magic == _DICTIONARY_MAGIC and cursor.offset == 0:
                    decompressor = _create_decompressor(content)
                cursor.advance(_SKIPPABLE_HEADER.size + length)
                continue
            frame = cursor.exactly(0, _frame_length(cursor))
            try:
                yield cursor.offset, parse_record(_decompress(decompressor, frame))
            except (WarcError, zstandard.ZstdError) as exc:
                yield cursor.offset, WarcError(str(exc))
            cursor.advance(len(frame))
    except (WarcError, zstandard.ZstdError) as exc:
        yield cursor.offset, WarcError(f"unreadable from here on: {exc}")


def parse_record(content: bytes) -> Record:
    """Parse one record, validating its version, required fields, length and payload digest."""
    head, blank_line, rest = content.partition(_BLANK_LINE)
    version, fields = _parse_header(head, strict=True)
    if version not in _VERSIONS or not blank_line:
        raise WarcError(f"no WARC header, but {content[:20]!r}")
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    content_length = fields["content-length"]
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest):
        raise WarcError("the record does not end in a blank line")
    if content_length.lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {content_length}, but the block has {len(block)} bytes"
        )

    http_headers, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_header(http_head, strict=False)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(fields, http_headers, payload)


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(head: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if name and colon:
            fields[name.lower()] = value.strip()
        elif strict:
            raise WarcError(f"malformed header line {line[:40]!r}")
    return first_line, fields


def _check_digest(digest_field: str, payload: bytes) -> None:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, payload).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcError("the payload does not match WARC-Payload-Digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _create_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content[:4] == zstandard.FRAME_HEADER:
        content = _decompress(zstandard.ZstdDecompressor(), content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise WarcError(f"the frame claims more than {MAX_RECORD_BYTES} bytes")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _frame_length(cursor: _Cursor) -> int:
    """Compute the current frame's length by scanning its three-byte block headers (RFC 8878)."""
    header = cursor.peek(0, _MAX_FRAME_HEADER_BYTES)
    checksum_size = 4 * zstandard.get_frame_parameters(header).has_checksum
    length = zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(cursor.exactly(length, 3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        length += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return length + checksum_size
