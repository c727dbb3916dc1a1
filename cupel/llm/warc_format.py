"""Serialize and parse Zstandard-compressed web archives (WARC 1.1, ISO 28500, and the IIPC Zstandard proposal).

A file may begin with a skippable frame containing a compression dictionary. Each remaining frame holds one record, so
records can be read independently and a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for skippable frames, the dictionary frame, and the dictionary itself.
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)

# Skippable frame header: magic number, then content length.
_SKIPPABLE_HEADER = "<II"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")

_DICTIONARY_BYTES = 64 * 2**10
_MIN_SAMPLES = 16
_READ_BYTES = 8 * 2**10


class WarcError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """Result of parsing the frame at `offset`: a valid record with headers keyed by lowercased name, or an `error`."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding its Content-Length header. Headers must not contain line breaks."""
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records. Return the leading dictionary frame and a compressor for later frames."""
    training_samples = list(samples) * -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=256, d=8, level=level
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME, len(compressed_dict))
        + compressed_dict,
        compressor,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Decode a seekable archive, holding one frame in memory at a time. After corruption, resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    file_size = stream.seek(0, 2)
    stream.seek(0)
    while (offset := stream.tell()) < file_size:
        magic, length = struct.unpack(
            _SKIPPABLE_HEADER, stream.read(8).ljust(8, b"\xff")
        )
        try:
            if magic not in _SKIPPABLE_FRAMES:
                stream.seek(offset)
                yield parse_record(_read_frame(stream, decompressor), offset)
            elif stream.tell() + length > file_size:
                raise WarcError("a skippable frame is cut off")
            elif magic == _DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(stream.read(length))
                )
            else:
                stream.seek(length, 1)
        except (WarcError, zstandard.ZstdError) as exc:
            yield Record(offset, error=str(exc))
            stream.seek(_find_next_frame(stream, offset + 1))


def parse_record(data: bytes, offset: int = 0) -> Record:
    """Parse a decompressed frame as exactly one record, validating its required headers, length and digests."""
    head, _, rest = data.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise WarcError("the record does not begin with a known WARC version")
    headers = _parse_headers(lines)
    length = headers["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or rest[int(length) :] != _BLANK_LINE:
        raise WarcError(f"the block does not have its Content-Length of {length}")
    block = rest[: int(length)]

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = http_head.decode("latin-1")
    _check_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records don't contain the full payload, so their payload digest can't be verified.
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _parse_headers(lines: Sequence[str]) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcError("a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"required headers are missing: {', '.join(missing)}")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if _BASE32_SHA1.fullmatch(headers.get(name, "")) and headers[
        name
    ] != compute_digest(content):
        raise WarcError(f"the content does not match {name}")


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if not content.startswith(_DICTIONARY_MAGIC):
        raise WarcError("the dictionary frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _read_frame(stream: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    decoder, chunks = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise WarcError("the frame is cut off")
        chunks.append(decoder.decompress(compressed))
    stream.seek(-len(decoder.unused_data), 1)
    return b"".join(chunks)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next frame magic number (possibly a false match), or the end of the stream if none."""
    while True:
        stream.seek(offset)
        window = stream.read(_READ_BYTES)
        if (match_idx := window.find(zstandard.FRAME_HEADER)) >= 0:
            return offset + match_idx
        if len(window) < _READ_BYTES:
            return offset + len(window)
        offset += _READ_BYTES - len(zstandard.FRAME_HEADER) + 1
