"""Serialization and parsing of WARC 1.1 records and Zstandard WARC files, following the IIPC specifications.

A file starts with a skippable frame that holds its dictionary. Each record is then compressed as a separate frame,
which allows random access by offset. Other skippable frames may appear between records and are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# RFC 8878 magic numbers for data frames and skippable frames. WARC reserves one skippable magic for the dictionary.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MAX_RECORD_BYTES = 1 << 30

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1


class WarcError(ValueError):
    """An archive or record is malformed."""


class Record(NamedTuple):
    """A validated record. Header names are lowercase, and ``payload`` is the content after any HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line and headers, followed by a blank line. Headers set to ``None`` are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, adding the ``Content-Length`` header."""
    return (
        serialize_headers(_VERSIONS[-1], {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Wrap ``content`` in a frame that Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def parse_record(data: bytes) -> Record:
    """Parse one record, validating its version, mandatory headers, length, terminator and SHA-1 digests."""
    version, headers, body = _split_headers(data)
    if version not in _VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    required_headers = (
        *_MANDATORY_HEADERS,
        *_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    )
    if missing := [name for name in required_headers if name not in headers]:
        raise WarcError(f"missing header {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end with a blank line")
    block = body[: -len(_BLANK_LINE)]
    if parse_int_header(headers, "content-length") != len(block):
        raise WarcError(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    _check_digest(headers, "warc-block-digest", block)

    is_http = block and headers.get("content-type", "").startswith("application/http")
    _, http_headers, payload = (
        _split_headers(block, strict=False) if is_http else ("", {}, block)
    )
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header as a 64-bit integer. Return ``None`` if it is absent, and raise if it is invalid."""
    if (value := headers.get(name)) is None:
        return None
    if not (
        len(value) <= 20
        and value.removeprefix("-").isdecimal()
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        raise WarcError(f"{name} is not a number: {value[:30]!r}")
    return int(value)


def read_archive(archive: memoryview) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each record's frame offset with either the parsed record or its error.

    Reading continues after a malformed record, but stops if the dictionary or a frame boundary cannot be read.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(archive):
            magic, end = _read_little_endian(archive, offset, 4), _find_frame_end(
                archive, offset
            )
            if magic == DATA_MAGIC:
                yield offset, _decode_record(decompressor, archive[offset:end])
            elif magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = _create_decompressor(archive[8:end])
            offset = end
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"{error}; the rest of the archive is lost")


def _create_decompressor(dictionary: memoryview) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if int.from_bytes(dictionary[:4], "little") == DATA_MAGIC:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _decode_record(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview
) -> Record | WarcError:
    try:
        return parse_record(_decompress(decompressor, frame))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: memoryview) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise WarcError(f"the frame claims more than {MAX_RECORD_BYTES} bytes")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Return a frame's end offset by scanning its block headers, without decompressing it."""
    magic = _read_little_endian(archive, start, 4)
    if magic in SKIPPABLE_MAGICS:
        end = start + 8 + _read_little_endian(archive, start + 4, 4)
    elif magic == DATA_MAGIC:
        end = start + zstandard.frame_header_size(archive[start:])
        is_last = False
        while not is_last:
            header = _read_little_endian(archive, end, 3)
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += 4 * zstandard.get_frame_parameters(archive[start:]).has_checksum
    else:
        raise WarcError("no Zstandard frame starts here")
    if end > len(archive):
        raise WarcError("the archive ends within a frame")
    return end


def _read_little_endian(archive: memoryview, start: int, size: int) -> int:
    if start + size > len(archive):
        raise WarcError("the archive ends within a frame")
    return int.from_bytes(archive[start : start + size], "little")


def _split_headers(
    data: bytes, strict: bool = True
) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, headers and body. Server responses are archived verbatim, so they may be malformed."""
    head, blank_line, body = data.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = [line.partition(":") for line in lines]
    if strict and not (blank_line and all(name and colon for name, colon, _ in fields)):
        raise WarcError("malformed header lines")
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").upper().partition(":")
    if algorithm == "SHA1":
        digest = hashlib.sha1(content).digest()
        if expected_digest not in (
            base64.b32encode(digest).decode(),
            digest.hex().upper(),
        ):
            raise WarcError(f"{name} does not match the content")
