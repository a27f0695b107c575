"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping

from pagelag.llm.zip_directory import CorruptArchiveError

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)(?:;.*)?\r?\n")


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (with lowercased names) and content block of each record in a plain or gzipped stream."""
    reader = maybe_decompress(stream)
    while version := reader.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a WARC record, found {version[:20]!r}")
        headers = _read_headers(reader)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := reader.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"the record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP block, decoding chunked transfer encoding. Other blocks are returned unchanged."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    http_headers, body, *_ = *_BLANK_LINE.split(block, 1), b""
    if not (_CHUNKED.search(http_headers) and _CHUNK_SIZE.match(body)):
        return body
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks)


def maybe_decompress(stream: io.BufferedReader) -> io.BufferedIOBase:
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _read_headers(reader: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, None
    while line := reader.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers
