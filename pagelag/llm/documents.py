"""Helpers for building document keys and joining annotations back to documents.

Operators compute annotations on narrow tables without the text column, then attach them in a single join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_COLUMN = "doc"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_key(*columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with duplicate or null ids by their text hash."""
    content_hash = F.xxhash64("text").alias("content")
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash, *columns
    ).alias(DOC_KEY_COLUMN)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def add_columns(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any columns of the same name."""
    temp_name = _unique_column_name(df, "fields")
    # Wrapping the struct in a generator evaluates it once, however many downstream filters and columns use it.
    with_struct = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def enrich_documents(
    docs: DataFrame,
    annotations: DataFrame,
    derive: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``annotations`` and add the fields of the struct returned by ``derive`` to every row.

    ``annotations`` must be unique on ``doc``, which is joined to ``key`` (default: :func:`document_key`).
    ``derive`` receives the matching annotation as a struct, or null if there is no match.
    """
    key_name = _unique_column_name(docs, DOC_KEY_COLUMN)
    annotation_name = _unique_column_name(docs, "fact")
    lookup = annotations.select(
        F.col(DOC_KEY_COLUMN).alias(key_name),
        F.struct(*annotations.drop(DOC_KEY_COLUMN).columns).alias(annotation_name),
    )
    joined = docs.withColumn(key_name, document_key() if key is None else key).join(
        lookup, key_name, "left"
    )
    return add_columns(joined, derive(F.col(annotation_name))).drop(
        key_name, annotation_name
    )


def select_documents(
    docs: DataFrame, selection: DataFrame, key: Column | None = None
) -> DataFrame:
    """Deduplicate ``docs`` by key and inner-join ``selection`` on ``doc``, adding its other columns."""
    key_name = _unique_column_name(docs, DOC_KEY_COLUMN)
    # Cast up front: an implicit cast in the join, even just for nullability, would shuffle the text a second time.
    join_key = (document_key() if key is None else key).cast(
        selection.schema[DOC_KEY_COLUMN].dataType
    )
    deduplicated = docs.withColumn(key_name, join_key).dropDuplicates([key_name])
    return (
        deduplicated.drop(*selection.drop(DOC_KEY_COLUMN).columns)
        .join(selection.withColumnRenamed(DOC_KEY_COLUMN, key_name), key_name)
        .drop(key_name)
    )


def filter_by_annotation(
    docs: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Annotate rows, filter on ``condition`` and return only the original columns, even if names collide.

    ``annotate`` receives ``doc_id``, ``text`` and ``extra_cols``.
    """
    wrapped = docs.select(
        "doc_id", "text", *extra_cols, F.struct("*").alias("original")
    )
    return annotate(wrapped).filter(condition).select("original.*")


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
