"""Read ZIP-packaged web archives, such as WACZ, without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes with each record's byte range.
The ZIP directories, indexes and records are read in turn, each as a DataFrame that Spark can filter and
repartition. A large package is therefore read in parallel, and a selective read fetches only matching records.

Tasks open packages through Arrow's file systems, which cover shared mounts, HDFS, S3, GCS and Azure.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.llm.tasks import map_partitions
from pagelag.llm.warc import parse_records, extract_payload, maybe_decompress
from pagelag.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    open_member,
    read_directory,
)
from pagelag.operators.joins import dimension_join
from pagelag.session import get_shuffle_partitions
from pagelag.sources.files import Folder
from pagelag.sources.scratch import materialize

MANIFEST = "manifest.parquet"

# Input split size. Records and uncompressed index lines that start in the same split go to the same task.
SPLIT_BYTES = 4 << 20

_MEMBER = ("package", *ZipMember._fields)
_MEMBERS = (
    "package string, name string, method int, header_offset bigint, stored_bytes bigint"
)
_INDEX_FIELDS = "url string, mime string, status string, digest string, filename string, offset string, length string"
_RECORDS = "package string, headers map<string, string>, payload binary"


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` paths in a folder's manifest, or all its WACZ and ZIP files if it has no manifest."""
    if Folder(spark, folder).contains(MANIFEST):
        manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
        return manifest.select(
            F.concat(F.lit(f"{Folder(spark, folder).path}/"), "file_name").alias(
                "package"
            )
        )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def read_members(packages: DataFrame) -> DataFrame:
    """Return each ZIP member's ``name``, compression ``method``, ``header_offset`` and ``stored_bytes``."""
    return map_partitions(
        _repartition_for_io(packages.select("package"), "package").distinct(),
        _iter_members,
        _MEMBERS,
    )


def read_index(members: DataFrame) -> DataFrame:
    """Parse CDXJ members into ``url``, ``timestamp``, ``mime``, ``status``, ``digest`` and record location columns."""
    indexes = members.filter(
        F.col("name").rlike(r"\.cdxj?(\.gz)?$") & (F.col("stored_bytes") > 0)
    )
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    split_size = F.when(is_splittable, SPLIT_BYTES).otherwise(F.col("stored_bytes"))
    start = F.explode(
        F.sequence(F.lit(0), F.col("stored_bytes") - 1, split_size)
    ).alias("start")
    splits = indexes.select(
        *_MEMBER, start, F.when(is_splittable, SPLIT_BYTES).alias("length")
    )
    lines = map_partitions(
        _repartition_for_io(splits, "package", "name", "start"),
        _iter_index_lines,
        "package string, line string",
    )
    parts = F.split("line", " ", 3)
    entry = F.from_json(F.get(parts, 2), _INDEX_FIELDS, {"mode": "FAILFAST"})
    entries = lines.select(
        "package", F.get(parts, 1).alias("timestamp"), F.inline(F.array(entry))
    )
    return entries.withColumns(
        {name: F.col(name).cast("bigint") for name in ("offset", "length")}
    )


def read_records(packages: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Read the packages' indexed records, optionally filtered by a ``predicate`` on :func:`read_index` entries.

    Returns ``package``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``headers`` and ``payload``.
    An unindexed or ZIP-compressed WARC member is streamed in full by one task, regardless of ``predicate``.
    Duplicate packages and index entries are read once. A corrupt package fails the job with an error naming it.
    """
    members = materialize(read_members(packages))
    index = materialize(
        read_index(members).withColumn(
            "filename", F.substring_index("filename", "/", -1)
        )
    )
    files = members.withColumn("filename", F.substring_index("name", "/", -1))
    warc_files = files.filter(F.col("name").rlike(r"\.warc(\.gz)?$"))

    entries = index if predicate is None else index.filter(predicate)
    entries_with_member = dimension_join(
        entries, warc_files, ["package", "filename"], "left"
    )
    range_reads = entries_with_member.filter(
        F.coalesce("method", F.lit(STORED)) == STORED
    ).select(*_MEMBER, "offset", "length")
    indexed_files = index.select(
        "package", "filename", F.lit(STORED).alias("method")
    ).distinct()
    full_scans = warc_files.join(
        indexed_files, indexed_files.columns, "left_anti"
    ).select(*_MEMBER, F.lit(0), "stored_bytes")

    byte_ranges = _repartition_for_io(
        range_reads.union(full_scans),
        "package",
        "name",
        F.floor(F.col("offset") / SPLIT_BYTES),
    )
    records = map_partitions(
        byte_ranges.sortWithinPartitions(*_MEMBER, "offset"), _iter_records, _RECORDS
    )
    column_to_header = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    header_cols = (
        F.col("headers")[f"warc-{header}"].alias(column)
        for column, header in column_to_header.items()
    )
    return records.select("package", *header_cols, "headers", "payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits, else from the record itself.

    It is null if the referenced record is missing. ``records`` is scanned twice, so materialize it if it is expensive.
    """
    with_original = records.withColumn("original", F.struct(*columns))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = with_original.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"), "original"
    )
    revisits = dimension_join(
        records.filter(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        "left",
    )
    return with_original.filter(~is_revisit).unionByName(revisits)


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-formatted path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _repartition_for_io(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count. Rows are small but I/O-heavy, so size-based partitioning would limit parallelism."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_file_system(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"Cannot read {package}: {error}") from error


def _iter_members(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (package,) in rows:
        with _open_package(package) as file:
            yield from ((package, *member) for member in read_directory(file))


def _iter_index_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield CDXJ entry lines, skipping metadata lines and legacy CDX lines without JSON."""
    for package, *member_fields, start, length in rows:
        with _open_package(package) as file:
            member = ZipMember(*member_fields)
            lines = (
                _read_lines_in_range(file, member, start, length)
                if length
                else maybe_decompress(open_member(file, member))
            )
            entries = (
                line for line in lines if b" {" in line and not line.startswith(b"!")
            )
            yield from (
                (package, line.decode(errors="replace").rstrip()) for line in entries
            )


def _read_lines_in_range(
    file: pa.NativeFile, member: ZipMember, start: int, length: int
) -> Iterator[bytes]:
    """Yield the lines of an uncompressed member that begin in the byte range ``[start, start + length)``."""
    position = max(0, start - 1)
    stream = open_member(file, member, position, member.stored_bytes - position)
    if start:
        position += len(stream.readline())
    while position < start + length and (line := stream.readline()):
        position += len(line)
        yield line


def _iter_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (package, *member_fields), member_rows in groupby(
        rows, itemgetter(slice(len(_MEMBER)))
    ):
        with _open_package(package) as file:
            if member_fields[0] is None:
                raise CorruptArchiveError(
                    "its index names a WARC file that it does not hold"
                )
            for start, end in _merge_byte_ranges(row[-2:] for row in member_rows):
                for headers, block in parse_records(
                    open_member(file, ZipMember(*member_fields), start, end - start)
                ):
                    yield package, headers, extract_payload(headers, block)


def _merge_byte_ranges(
    byte_ranges: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping sorted ``(offset, length)`` pairs into ``(start, end)`` ranges to reduce requests."""
    start = end = None
    for offset, length in byte_ranges:
        if offset is None or length is None:
            raise CorruptArchiveError("an index entry has no place")
        if end is not None and offset <= end:
            end = max(end, offset + length)
            continue
        if end is not None:
            yield start, end
        start, end = offset, offset + length
    yield start, end
