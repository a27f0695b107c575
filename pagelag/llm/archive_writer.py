"""Write web pages as WACZ packages: ZIP files containing a WARC file, its index and package metadata."""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.llm.archive_reader import MANIFEST, resolve_file_system, list_packages
from pagelag.llm.tasks import map_partitions, to_utf8_bytes
from pagelag.llm.warc import format_record
from pagelag.operators.joins import dimension_join
from pagelag.sources.files import Folder
from pagelag.sources.scratch import materialize, release

MIN_REVISIT_BYTES = 1000
PAGE_ID_HEADER = "Page-ID"

# The writer rolls over to a new package at either limit. Each package's index is sorted in memory.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 100_000

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class _Capture(NamedTuple):
    page_id: int | None
    url: str | None
    record_id: str
    original: dict | None
    payload: bytes


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new ``folder`` and return the package paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response
    record, and the others get revisit records that reference it. Null html becomes an empty payload, a null
    URL defaults to the record's URN, and null ids sort first. Duplicate rows produce duplicate records, and
    rows that tie for the largest id are all responses. Pages are never truncated. Empty input produces no
    packages, and other columns are ignored regardless of their names.

    Each task attempt writes uniquely named files, and the manifest lists only those from committed
    attempts. Orphaned files from a lost executor are therefore never read.
    """
    spark = pages.sparkSession
    payload = to_utf8_bytes("html")
    content_hash = F.sha2(payload, 256)
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        content_hash.alias("content"),
        payload.alias("payload"),
    ).withColumn("record_id", _build_record_id())
    dedup_candidates = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    revisits = materialize(_find_revisits(dedup_candidates))

    rows = captures.join(revisits, "record_id", "left").select(*_Capture._fields)
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    write_fn = partial(
        _write_partition,
        folder=Folder(spark, folder).path,
        moment=capture_time,
        max_bytes=max_package_bytes,
    )
    map_partitions(rows, write_fn, "file_name string, n_records bigint").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    release(dedup_candidates, revisits)
    return list_packages(spark, folder)


def _build_record_id() -> Column:
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _find_revisits(candidates: DataFrame) -> DataFrame:
    original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    duplicate_groups = (
        candidates.groupBy("content")
        .agg(original, F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    duplicates = dimension_join(candidates, duplicate_groups, "content")
    return (
        duplicates.filter("NOT page_id <=> original.page_id")
        .select("record_id", "original")
        .distinct()
    )


def _write_partition(
    rows: Iterator[tuple], folder: str, moment: datetime, max_bytes: int
) -> Iterator[tuple]:
    file_system, path = resolve_file_system(folder)
    captures = map(_Capture._make, rows)
    for first_capture in captures:
        file_name = f"{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", buffer_size=1 << 20
        ) as file:
            n_records = _write_package(
                file, chain([first_capture], captures), moment, max_bytes
            )
        yield file_name, n_records


def _write_package(
    file: BinaryIO, captures: Iterator[_Capture], moment: datetime, max_bytes: int
) -> int:
    """Write captures until the package reaches its size or record limit, and return the record count."""
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    index_lines = []
    page_lines = []
    page_lines.append(
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    )

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            url = _build_target_uri(capture.url, capture.record_id)
            digest = f"sha1:{hashlib.sha1(capture.payload).hexdigest()}"
            record = gzip.compress(
                _build_warc_record(capture, url, digest, date), compresslevel=3, mtime=0
            )
            mime = "warc/revisit" if capture.original else "text/html"
            location = {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            entry = json.dumps(
                {"url": url, "mime": mime, "status": 200, "digest": digest, **location}
            )
            index_lines.append(f"{_to_surt(url)} {moment:%Y%m%d%H%M%S} {entry}")
            page_lines.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)
            yield record
            if offset >= max_bytes or len(index_lines) >= MAX_PACKAGE_RECORDS:
                return

    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _add_member(package, "archive/data.warc.gz", generate_records()),
            _add_member(
                package,
                "indexes/index.cdxj",
                (f"{line}\n".encode() for line in sorted(index_lines)),
            ),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{line}\n".encode() for line in page_lines),
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterator[bytes]) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            n_bytes += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": n_bytes,
    }


def _build_warc_record(capture: _Capture, url: str, digest: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if capture.original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(capture.payload)
    if not capture.original:
        return format_record(headers, http_header + capture.payload)
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": capture.original["record_id"],
        "WARC-Refers-To-Target-URI": _build_target_uri(
            capture.original["url"], capture.original["record_id"]
        ),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _build_target_uri(url: str | None, record_id: str) -> str:
    """Percent-encode the URL so spaces and newlines cannot break a header or index line. Defaults to the record URN."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else record_id.strip("<>")


def _to_surt(url: str) -> str:
    """Convert a URL to the SURT form used as the index sort key: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url.lower())
    except ValueError:
        return url.lower()
    if not parts.hostname:
        return url.lower()
    host = ",".join(reversed(parts.hostname.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}"
