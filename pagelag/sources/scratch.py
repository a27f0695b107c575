"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, survives executor loss, and gives Spark accurate size statistics,
so that later joins broadcast it only if it really is small.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelag.sources.files import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_scratch_roots: WeakKeyDictionary[SparkContext, dict[str, Folder]] = WeakKeyDictionary()
_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    with _lock:
        shared_dir = _get_shared_scratch_dir(spark)
        roots = _scratch_roots.setdefault(spark.sparkContext, {})
        if shared_dir not in roots:
            root = Folder(spark, shared_dir).new_subfolder("pagelag")
            root.remove_at_exit()
            roots[shared_dir] = Folder(spark, root.path)
        return roots[shared_dir].new_subfolder(prefix)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``target_session`` (default: the session of ``df``)."""
    spark = target_session or df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.parquet(folder.path)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[table] = folder
    _intermediates.get([]).append(table)
    return table


def materialize_with_metrics(
    df: DataFrame, *metric_only_columns: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute ``aggregates`` over all rows in the same pass.

    The ``metric_only_columns`` are available to the aggregates but are dropped before the write.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return (
        materialize(
            observed_df.drop(*metric_only_columns)
            if metric_only_columns
            else observed_df
        ),
        observation.get,
    )


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count all rows, or those matching ``condition``, in the same pass."""
    table, metrics = materialize_with_metrics(
        df, n=F.count("*") if condition is None else F.count_if(condition)
    )
    return table, metrics["n"]


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            folder.remove()


@contextmanager
def track_temporary_tables() -> Iterator[list[DataFrame]]:
    """Yield a list of the tables this thread materializes in the block, and release those still in it on exit."""
    tracked_tables = []
    token = _intermediates.set(tracked_tables)
    try:
        yield tracked_tables
    finally:
        _intermediates.reset(token)
        release(*tracked_tables)


def materialize_and_cleanup(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release all other tables it materialized in its thread."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        with track_temporary_tables() as tracked_tables:
            materialize(func(*args, **kwargs))
            result = tracked_tables.pop()
        _intermediates.get([]).append(result)
        return result

    return wrapper


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    """Return a temporary directory for local-mode sessions with no checkpoint directory configured."""
    temp_dir = tempfile.mkdtemp(prefix="pagelag-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
