"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import os
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BLOB": "binary",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_duckdb(data_dir, sql):
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return its ``(name, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def fetch_duckdb_rows(data_dir, sql):
    return run_duckdb(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the DuckDB result in column names, order and types, and in rows, including duplicates."""
    expected_dtypes, expected_rows = run_duckdb(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(tuple(map(_to_comparable, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (unexpected[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(unexpected)} unexpected, {len(missing)} missing"


def collect_sorted_rows(df):
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plans([df])


def get_physical_plans(dfs):
    """Return the concatenated physical plans of the DataFrames without executing them."""
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)


def count_column_scans(column, plan):
    """Count the file scans in ``plan`` that read ``column``."""
    return len(re.findall(rf"FileScan \w+ \[[^\]]*\b{column}#", plan))


def get_largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def spy(monkeypatch, module, name, measure=lambda result: result):
    """Patch a module's function and return a list that records ``measure(result)`` for each subsequent call."""
    measurements, original = [], getattr(module, name)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        measurements.append(measure(result))
        return result

    monkeypatch.setattr(module, name, wrapper)
    return measurements


def bounded_edit_distance(a, b, limit):
    """Return the edit distance between two strings if it is at most ``limit``, otherwise some value above ``limit``."""
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and limit):
        return max(len(a), len(b))
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    return 1 + min(
        bounded_edit_distance(a[1:], b, limit - 1),
        bounded_edit_distance(a, b[1:], limit - 1),
        bounded_edit_distance(a[1:], b[1:], limit - 1),
    )


@contextmanager
def override_settings(spark, overrides):
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_job_test_id(value):
    """Return the pytest ID for a parameter of a ``(job, sql)`` test case."""
    return getattr(value, "__name__", "sql")


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, bytearray):
        return bytes(value)
    return tuple(value) if isinstance(value, list) else value
