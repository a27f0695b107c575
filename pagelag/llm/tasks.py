"""Helpers for running Python code on Arrow data inside Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# A chunk exceeds this size by at most one row. Peak memory usage is tens of times the chunk size.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_text_udf(
    func: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a list of UTF-8 texts and one list for each of ``extra_cols``."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(*(column[start:end].to_pylist() for column in columns)), arrow_type
            )
            for start, end in _chunk_bounds(pc.binary_length(columns[0]).to_numpy())
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, spark_type)(to_utf8_bytes(text), *extra_cols)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, streaming input and output so that neither has to fit in memory.

    A potentially large output column must come last in ``schema``.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    row_size = (
        (lambda row: 0)
        if pa.types.is_primitive(arrow_schema[-1].type)
        else (lambda row: len(row[-1]))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        input_rows = (
            row
            for part in slices
            for row in zip(*(column.to_pylist() for column in part.columns))
        )
        for chunk in chunked(func(input_rows), row_size):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def chunked(
    items: Iterable,
    size_fn: Callable[..., int],
    max_bytes: int = CHUNK_BYTES,
    max_items: float = CHUNK_ROWS,
) -> Iterator[list]:
    """Batch consecutive items into lists, yielding each list as soon as it reaches either limit."""
    chunk, n_bytes = [], 0
    for item in items:
        chunk.append(item)
        n_bytes += size_fn(item)
        if n_bytes >= max_bytes or len(chunk) >= max_items:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _chunk_bounds(row_sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    weights = row_sizes.astype(np.int64) + CHUNK_BYTES // CHUNK_ROWS
    chunk_ids = (np.cumsum(weights) - weights) // CHUNK_BYTES
    return pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(row_sizes)]
    )
