"""Dump sources: a landing folder of gzipped files, or an archive table of dump lines."""

import logging
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from pagelag.dumps.headers import collect_header_lines, parse_header
from pagelag.dumps.rows import (
    DumpColumn,
    resolve_dump_columns,
    parse_rows,
    to_typed_rows,
)
from pagelag.dumps.validation import profile_lines, validate_dumps
from pagelag.functions.dump_syntax import extract_validated_fields, is_data_line
from pagelag.functions.file_names import dump_file_name
from pagelag.schemas import DEFAULT_WIKI, REQUIRED_COLUMNS
from pagelag.session import run_in_parallel
from pagelag.sources.files import Folder
from pagelag.sources.warehouse import Transaction

log = logging.getLogger(__name__)

# Gzip is not splittable, so part files above this size are repartitioned right after decompression.
MAX_GZIP_BYTES_PER_TASK = 4 << 20

# Number of leading lines to search for a header before falling back to a full scan of the dump.
LINES_BEFORE_DATA = 100

_ABSENT = "absent: no lines have landed"

# Decompressor error messages that indicate a corrupt file. Any other read error may be an outage and must fail
# the run rather than be treated as a corrupt dump.
_CORRUPT_GZIP = re.compile(
    r"Exception: (Unexpected end of input stream|not a gzip file|gzip stream CRC failure|stored gzip size.*"
    r"|incorrect \w+ check|invalid (?:bit|block|code|distance|literal|stored).*|too many length.*)"
)


@dataclass(frozen=True)
class Dump:
    """Validation result for the dump of one table and date. The dump can be loaded if ``problem`` is ``None``."""

    table: str
    dump_date: date
    problem: str | None = None
    columns: tuple[DumpColumn, ...] = ()

    @property
    def is_sound(self) -> bool:
        return self.problem is None


class DumpSource(ABC):
    """Base class for validating, reading and loading the dumps of one wiki."""

    def __init__(self, spark: SparkSession, wiki: str):
        self.spark = spark
        self.wiki = wiki

    @abstractmethod
    def dates(self, table: str) -> list[date]:
        """Return the available dump dates for ``table`` in ascending order."""

    @abstractmethod
    def _inspect(self, table: str, dump_date: date) -> Dump:
        """Read and validate the entire dump."""

    @abstractmethod
    def _data_lines(self, table: str, dump_date: date) -> DataFrame:
        """Return the dump's data lines without duplicates."""

    def _open(self, table: str, dump_date: date) -> Dump:
        """Run the validation required before calling :meth:`_store`."""
        return self._inspect(table, dump_date)

    def _store(self, transaction: Transaction, dump: Dump) -> Dump:
        """Overwrite the target table unless the dump turns out to be invalid."""
        transaction.replace(dump.table, self.read(dump))
        return dump

    def check(self, table: str, dump_date: date) -> Dump:
        """Fully validate one dump, logging the reason if it is invalid or missing."""
        return _log_dump(self._inspect(table, dump_date))

    def check_all(self, dump_keys: Iterable[tuple[str, date]]) -> list[Dump]:
        return run_in_parallel(
            self.spark,
            [partial(self.check, table, dump_date) for table, dump_date in dump_keys],
        )

    def newest_sound(self, table: str) -> tuple[Dump | None, list[Dump]]:
        """Return the latest valid dump, if any, and the newer dumps that were rejected."""
        return _find_latest_valid_dump(partial(self.check, table), self.dates(table))

    def load_newest(
        self,
        transaction: Transaction,
        table: str,
        candidate_dates: Iterable[date] | None = None,
    ) -> tuple[Dump | None, list[Dump]]:
        """Overwrite a table with its latest valid dump. Return that dump, if any, and the rejected dumps."""

        def load(dump_date: date) -> Dump:
            dump = self._open(table, dump_date)
            return _log_dump(self._store(transaction, dump) if dump.is_sound else dump)

        return _find_latest_valid_dump(
            load, self.dates(table) if candidate_dates is None else candidate_dates
        )

    def load_all(
        self, transaction: Transaction, dump_keys: Iterable[tuple[str, date]]
    ) -> list[Dump]:
        """Overwrite several tables with their dumps. Discard the entire transaction if any dump is rejected."""
        dumps = run_in_parallel(
            self.spark,
            [partial(self._open, table, dump_date) for table, dump_date in dump_keys],
        )
        if all(dump.is_sound for dump in dumps):
            dumps = run_in_parallel(
                self.spark, [partial(self._store, transaction, dump) for dump in dumps]
            )
        if not all(dump.is_sound for dump in dumps):
            transaction.discard()
        return [_log_dump(dump) for dump in dumps]

    def read(self, dump: Dump) -> DataFrame:
        """Return the typed rows of a valid dump, including every declared column."""
        if not dump.is_sound:
            raise ValueError(
                f"The {dump.table} dump of {dump.dump_date} is refused: {dump.problem}"
            )
        return parse_rows(self._data_lines(dump.table, dump.dump_date), dump.columns)


class LineArchive(DumpSource):
    """Dumps stored as rows of ``file_name``, ``dump_date``, ``line_no`` and ``line_text``, possibly duplicated."""

    def __init__(self, lines: DataFrame, wiki: str = DEFAULT_WIKI):
        super().__init__(lines.sparkSession, wiki)
        self._all_lines = lines

    def dates(self, table: str) -> list[date]:
        return sorted(
            row.dump_date
            for row in self._of_table(table).select("dump_date").distinct().collect()
        )

    def _inspect(self, table: str, dump_date: date) -> Dump:
        return _validate_dump(
            table, dump_date, profile_lines(self._lines(table, dump_date)).distinct()
        )

    def _data_lines(self, table: str, dump_date: date) -> DataFrame:
        data_lines = self._lines(table, dump_date).filter(
            is_data_line(F.col("line_text"))
        )
        return data_lines.select("line_no", "line_text").distinct()

    def _of_table(self, table: str) -> DataFrame:
        return self._all_lines.filter(
            F.col("file_name") == dump_file_name(self.wiki, table)
        )

    def _lines(self, table: str, dump_date: date) -> DataFrame:
        return self._of_table(table).filter(F.col("dump_date") == dump_date)


class LandingFolder(DumpSource):
    """Raw downloaded dumps at ``<root>/<yyyy-MM-dd>/<wiki>-latest-<table>.sql.gz``.

    A dump is a single gzipped file, or a directory of gzipped part files whose names sort in line order.
    Part files are read in parallel. The two path segments may also use Hive-style partition names
    (``dump_date=...`` and ``file_name=...``), as produced by a partitioned Spark write.

    Loading decompresses and parses the data in a single pass. Rows are written to a staging directory, invisible
    to readers, while bad lines are counted. The directory is published as the table only if that count is zero.
    """

    def __init__(self, spark: SparkSession, root: str, wiki: str = DEFAULT_WIKI):
        super().__init__(spark, wiki)
        self._folder = Folder(spark, root)

    def dates(self, table: str) -> list[date]:
        return sorted(self._paths(table))

    def _inspect(self, table: str, dump_date: date) -> Dump:
        if not (part_sizes := self._parts(table, dump_date)):
            return Dump(table, dump_date, _ABSENT)
        key_cols = {
            "file_name": F.lit(dump_file_name(self.wiki, table)),
            "dump_date": F.lit(dump_date),
        }
        return _read_or_mark_corrupt(
            table,
            dump_date,
            lambda: _validate_dump(
                table,
                dump_date,
                profile_lines(self._lines(part_sizes).withColumns(key_cols)),
            ),
        )

    def _data_lines(self, table: str, dump_date: date) -> DataFrame:
        return self._lines(self._parts(table, dump_date)).filter(
            is_data_line(F.col("line_text"))
        )

    def _open(self, table: str, dump_date: date) -> Dump:
        if not (part_sizes := self._parts(table, dump_date)):
            return Dump(table, dump_date, _ABSENT)

        def read_header() -> Dump:
            first_lines = (
                self._read_text([min(part_sizes)]).coalesce(1).limit(LINES_BEFORE_DATA)
            )
            header = parse_header(
                first_lines.agg(
                    collect_header_lines(F.col("line_text")).alias("header_lines")
                )
            ).collect()[0]
            return (
                _validate_header(table, dump_date, header.columns)
                if header.columns
                else self._inspect(table, dump_date)
            )

        return _read_or_mark_corrupt(table, dump_date, read_header)

    def _store(self, transaction: Transaction, dump: Dump) -> Dump:
        validated_fields = extract_validated_fields(
            F.col("line_text"), len(dump.columns)
        )
        observation = Observation()
        metrics = (
            F.count("*").alias("n_lines"),
            F.count("fault").alias("n_bad"),
            F.collect_set("fault").alias("faults"),
        )
        lines = (
            self._data_lines(dump.table, dump.dump_date)
            .select(validated_fields)
            .observe(observation, *metrics)
        )

        def write() -> Dump:
            rows = to_typed_rows(lines.filter("fault IS NULL"), dump.columns)
            transaction.replace_if(
                dump.table, rows, lambda: not observation.get["n_bad"]
            )
            return (
                replace(dump, problem=_format_bad_lines_error(**observation.get))
                if observation.get["n_bad"]
                else dump
            )

        return _read_or_mark_corrupt(dump.table, dump.dump_date, write)

    def _parts(self, table: str, dump_date: date) -> dict[str, int]:
        path = self._paths(table).get(dump_date)
        return Folder(self.spark, path).file_sizes() if path else {}

    def _paths(self, table: str) -> dict[date, str]:
        file_name = dump_file_name(self.wiki, table)
        path_pattern = re.compile(
            rf"(?:dump_date=)?(\d{{4}}-\d\d-\d\d)/(?:file_name=)?{re.escape(file_name)}"
        )
        paths = {}
        for match in filter(
            None, map(path_pattern.fullmatch, self._folder.glob(f"*/*{file_name}"))
        ):
            with suppress(ValueError):
                paths[date.fromisoformat(match[1])] = f"{self._folder.path}/{match[0]}"
        return paths

    def _lines(self, part_sizes: dict[str, int]) -> DataFrame:
        small_parts = [
            path
            for path, n_bytes in part_sizes.items()
            if n_bytes <= MAX_GZIP_BYTES_PER_TASK
        ]
        large_parts = {
            path: n_bytes
            for path, n_bytes in part_sizes.items()
            if n_bytes > MAX_GZIP_BYTES_PER_TASK
        }
        dfs = [self._read_text(small_parts)] if small_parts else []
        if large_parts:
            n_partitions = math.ceil(
                2 * sum(large_parts.values()) / MAX_GZIP_BYTES_PER_TASK
            )
            dfs.append(
                self._read_text(list(large_parts)).repartition(n_partitions, "line_no")
            )
        return reduce(DataFrame.union, dfs)

    def _read_text(self, paths: list[str]) -> DataFrame:
        # A single task reads each gzipped part file sequentially, so IDs increase in line order within a file.
        sort_key = F.struct(
            F.col("_metadata.file_name"), F.monotonically_increasing_id().alias("id")
        )
        return (
            self.spark.read.text(paths, lineSep="\n")
            .select(sort_key, "value")
            .toDF("line_no", "line_text")
        )


def _find_latest_valid_dump(
    try_dump: Callable[[date], Dump], days: Iterable[date]
) -> tuple[Dump | None, list[Dump]]:
    """Try dumps from newest to oldest, stopping at the first valid one."""
    rejected = []
    for dump in map(try_dump, sorted(days, reverse=True)):
        if dump.is_sound:
            return dump, rejected
        rejected.append(dump)
    return None, rejected


def _log_dump(dump: Dump) -> Dump:
    if not dump.is_sound:
        log.warning(
            "Refusing the %s dump of %s: %s", dump.table, dump.dump_date, dump.problem
        )
    return dump


def _read_or_mark_corrupt(
    table: str, dump_date: date, read_fn: Callable[[], Dump]
) -> Dump:
    try:
        return read_fn()
    except Py4JJavaError as error:
        if match := _CORRUPT_GZIP.search(str(error)):
            return Dump(table, dump_date, f"unreadable: {match[1]}")
        raise


def _validate_dump(table: str, dump_date: date, line_profiles: DataFrame) -> Dump:
    result = next(iter(validate_dumps(line_profiles).collect()), None)
    if result is None:
        return Dump(table, dump_date, _ABSENT)
    dump = _validate_header(table, dump_date, result.columns)
    if dump.is_sound and result.n_bad_lines:
        return replace(
            dump,
            problem=_format_bad_lines_error(
                result.n_insert_lines, result.n_bad_lines, result.reasons
            ),
        )
    return dump


def _validate_header(table: str, dump_date: date, declared_columns: list[Row]) -> Dump:
    columns = resolve_dump_columns(table, declared_columns)
    missing = sorted(
        set(REQUIRED_COLUMNS.get(table, ())) - {column.name for column in columns}
    )
    if not columns:
        return Dump(table, dump_date, "no_header: it declares no columns")
    if missing:
        return Dump(table, dump_date, f"missing_column: it lacks {', '.join(missing)}")
    return Dump(table, dump_date, columns=columns)


def _format_bad_lines_error(n_lines: int, n_bad: int, faults: Iterable[str]) -> str:
    return f"bad_lines: {n_bad} of {n_lines} data lines are bad ({', '.join(sorted(faults))})"
