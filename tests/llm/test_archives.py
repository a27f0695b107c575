"""Tests for writing and range-reading WACZ web archives. All corrupt data is intentional and synthetic."""

import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagelag.llm import archive_reader, duckdb_sql, jobs
from pagelag.llm.archive_reader import (
    list_packages,
    read_index,
    read_members,
    read_records,
)
from pagelag.llm.archive_writer import write_packages
from pagelag.llm.warc import format_record, extract_payload
from pagelag.llm.zip_directory import CorruptArchiveError, open_member, read_directory
from pagelag.sources.tables import create_small_dataframe
from tests.llm.corpora import PAGES_SCHEMA, generate_prose
from tests.support import assert_matches_sql


def record(record_id):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Target-URI": f"http://x/{record_id}",
    }
    return format_record(headers, b"body %d" % record_id)


def build_cdx_index(records, filename):
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    entries = (
        {
            "url": f"http://x/{i}",
            "filename": filename,
            "offset": str(offset),
            "length": str(len(data)),
        }
        for i, (offset, data) in enumerate(zip(offsets, records))
    )
    return "".join(
        f"x)/ 20240101000000 {json.dumps(entry)}\n" for entry in entries
    ).encode()


def test_archived_pages_round_trip(spark, corpus_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, corpus_dir), corpus_dir, duckdb_sql.ARCHIVED_PAGES
    )


def test_packages_are_valid_wacz_and_orphan_files_are_ignored(spark, tmp_path):
    folder = tmp_path / "crawl 100%"
    pages = create_small_dataframe(
        spark,
        [
            (i, f"https://www.example.com/{i}?q", generate_prose(i % 10, 300))
            for i in range(30)
        ],
        PAGES_SCHEMA,
    )
    write_packages(pages.coalesce(1), str(folder), max_package_bytes=5000)
    paths = list(folder.glob("*.wacz"))
    assert len(paths) > 2
    n_records = 0
    for path in paths:
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").startswith(b"com,example)/")
            n_records += gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            )
    assert n_records == 30

    (folder / "from-a-lost-executor.wacz").write_bytes(paths[0].read_bytes()[:100])
    counts_by_type = (
        read_records(list_packages(spark, str(folder))).groupBy("record_type").count()
    )
    assert dict(counts_by_type.collect()) == {"response": 10, "revisit": 20}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10], ids=["zip", "zip64"])
def test_read_directory_matches_zipfile(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {
        "a": b"",
        "é/b": b"0123456789" * 50,
        "c": generate_prose(1, 400_000).encode(),
    }
    with zipfile.ZipFile(tmp_path / "p.zip", "w") as package:
        package.comment = b"PK\x05\x06 is no end record, though it looks like one"
        for name, data in contents.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "c" else zipfile.ZIP_STORED
            )
        expected = [
            (m.filename, m.compress_type, m.header_offset, m.compress_size)
            for m in package.infolist()
        ]
    assert (b"PK\x06\x06" in (tmp_path / "p.zip").read_bytes()[-200:]) == (limit == 10)
    with pa.OSFile(str(tmp_path / "p.zip")) as file:
        members = list(read_directory(file))
        assert members == expected
        assert {
            member.name: open_member(file, member).read() for member in members
        } == contents
        assert open_member(file, members[1], 13, 4).read() == b"3456"
        for member, offset in ((members[1], 498), (members[2], 1)):
            with pytest.raises(CorruptArchiveError):
                open_member(file, member, offset, 4)


@pytest.mark.parametrize("data", [b"", b"PK\x05\x06", b"no archive at all" * 10])
def test_rejects_file_without_central_directory(data):
    with pytest.raises(CorruptArchiveError):
        list(read_directory(pa.BufferReader(data)))


def test_reads_third_party_packages_with_and_without_indexes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    gzipped_records = [gzip.compress(record(i)) for i in range(3)]
    with zipfile.ZipFile(tmp_path / "a b.wacz", "w") as package:
        package.writestr("archive/one.warc.gz", b"".join(gzipped_records))
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(
                b"!meta 0 {}\n" + build_cdx_index(gzipped_records, "one.warc.gz")
            ),
        )
        package.writestr(
            "indexes/again.cdxj",
            build_cdx_index(gzipped_records, "one.warc.gz"),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/unindexed.warc", record(3) + record(4))
        package.writestr("archive/deflated.warc", record(5), zipfile.ZIP_DEFLATED)
    records = (
        read_records(list_packages(spark, str(tmp_path)))
        .select("url", "payload")
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (f"http://x/{i}", b"body %d" % i) for i in range(6)
    ]


@pytest.mark.parametrize("split_bytes", [1, 150])
def test_reads_only_byte_ranges_matching_filter(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(archive_reader, "SPLIT_BYTES", split_bytes)
    records = [b"?" * 100, record(1), b"?" * 100]
    with zipfile.ZipFile(tmp_path / "p.wacz", "w") as package:
        package.writestr("archive/one.warc", b"".join(records))
        package.writestr("indexes/index.cdxj", build_cdx_index(records, "one.warc"))
    packages = list_packages(spark, str(tmp_path))
    assert read_index(read_members(packages)).count() == 3
    assert [
        row.payload
        for row in read_records(packages, F.col("url") == "http://x/1").collect()
    ] == [b"body 1"]
    with pytest.raises(Exception, match="p.wacz: expected a WARC record"):
        read_records(packages).collect()


def test_extract_payload_decodes_chunked_transfer_encoding():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\na\r\n\r\n2;x\r\nbc\r\n0\r\n\r\n"
    assert extract_payload({"content-type": "application/http"}, block) == b"a\r\nbc"
    assert extract_payload({}, block) == block
