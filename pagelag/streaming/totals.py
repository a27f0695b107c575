"""Incremental aggregates over streams with duplicate and arbitrarily late rows.

Streaming state is used to deduplicate rows. Each micro-batch's new rows are aggregated by regular batch
code, with adaptive query execution and its skew handling, and merged into the stored totals of the affected keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.plans.links import join_link_endpoints, rename_link_columns
from pagelag.plans.staleness import filter_newer_targets
from pagelag.serving.lookup import add_response_sizes, parse_requests
from pagelag.sources.scratch import materialize, release
from pagelag.sources.warehouse import Transaction, Warehouse
from pagelag.streaming.sink import run_available_now


@dataclass(frozen=True)
class AggregateTable:
    """A table with one aggregate row per ``key``, updated incrementally from rows with the same schema.

    Attributes:
        columns: Column names and types, key columns first.
        combine: SQL aggregate expressions that override the default sum per column. They must be associative.
    """

    table: str
    key: Sequence[str]
    columns: Mapping[str, str]
    combine: Mapping[str, str] | None = None

    def add(self, transaction: Transaction, increments: DataFrame) -> None:
        """Aggregate ``increments`` into the table, upserting only the affected keys."""
        batch_totals = self.reduce(increments)
        if self.table in transaction:
            batch_totals = materialize(batch_totals)
            existing_totals = transaction.read(self.table).join(
                batch_totals, list(self.key), "left_semi"
            )
            transaction.merge(
                self.table,
                self.reduce(existing_totals.unionByName(batch_totals)),
                self.key,
            )
            release(batch_totals)
        else:
            transaction.replace(self.table, batch_totals)

    def reduce(self, rows: DataFrame) -> DataFrame:
        value_columns = (name for name in self.columns if name not in self.key)
        return rows.groupBy(*self.key).agg(*map(self._aggregate, value_columns))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.snapshot().read_or_empty(self.table, self.columns)

    def _aggregate(self, name: str) -> Column:
        return F.expr((self.combine or {}).get(name, f"sum({name})")).alias(name)


CATEGORY_GROWTH = AggregateTable(
    "category_growth",
    key=["category_title", "month_start"],
    columns={
        "category_title": "string",
        "month_start": "date",
        "n_added": "bigint",
        "n_subcats": "bigint",
    },
)

LOOKUP_TRAFFIC = AggregateTable(
    "lookup_traffic",
    key=["request_day", "request_hour"],
    columns={"request_day": "date", "request_hour": "int"}
    | dict.fromkeys(
        ["n_requests", "n_unfiltered", "n_empty", "n_rows_served"], "bigint"
    ),
)

LIVE_STALENESS = AggregateTable(
    "live_staleness",
    key=["page_id"],
    columns=dict.fromkeys(
        ["page_id", "days_outdated", "newer_page_id", "n_outdated_links"], "bigint"
    ),
    combine={
        "days_outdated": "max(days_outdated)",
        "newer_page_id": "max_by(newer_page_id, (days_outdated, newer_page_id))",
    },
)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines them
    map-side. A row is new if its first and last batch are the same. Batches are identified by their
    timestamp, which Spark stores in the checkpoint and reuses on replay.
    """
    timestamped_df = stream.withColumn("_batch", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def track_category_growth(categorylinks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count new members and subcategories per category and month from a stream of memberships."""
    memberships = categorylinks.select(
        "cl_from",
        F.col("cl_to").alias("category_title"),
        F.trunc(F.col("cl_timestamp").cast("date"), "month").alias("month_start"),
        (F.col("cl_type") == "subcat").cast("int").alias("n_subcats"),
    )
    return _run_incremental_aggregation(
        CATEGORY_GROWTH,
        memberships,
        warehouse,
        lambda rows: rows.withColumn("n_added", F.lit(1)),
    )


def track_lookup_traffic(
    requests: DataFrame, report: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Evaluate a stream of lookups against ``report`` and count requests and response rows per hour."""

    def compute_increments(parsed_requests: DataFrame) -> DataFrame:
        return add_response_sizes(parsed_requests, report).select(
            F.col("requested_at").cast("date").alias("request_day"),
            F.hour("requested_at").alias("request_hour"),
            F.lit(1).alias("n_requests"),
            F.col("is_unfiltered").cast("int").alias("n_unfiltered"),
            (F.col("n_rows") == 0).cast("int").alias("n_empty"),
            F.col("n_rows").alias("n_rows_served"),
        )

    return _run_incremental_aggregation(
        LOOKUP_TRAFFIC, parse_requests(requests), warehouse, compute_increments
    )


def track_staleness(
    pagelinks: DataFrame, pages: DataFrame, warehouse: Warehouse, like: DataFrame
) -> DataFrame:
    """Track each page's maximum staleness, the target causing it and its outdated link count from a link stream.

    Links are joined to pages before deduplication, so state holds only outdated links, as IDs. Streams cannot be
    sampled, so hot keys are detected in ``like``, a static table of the same or similar links.
    """
    outdated_links = filter_newer_targets(
        join_link_endpoints(
            rename_link_columns(pagelinks), pages, like=rename_link_columns(like)
        )
    )
    page_pairs = outdated_links.selectExpr(
        "source_page_id AS page_id", "target_page_id AS newer_page_id", "days_outdated"
    )
    return _run_incremental_aggregation(
        LIVE_STALENESS,
        page_pairs,
        warehouse,
        lambda rows: rows.withColumn("n_outdated_links", F.lit(1)),
    )


def _run_incremental_aggregation(
    aggregate_table: AggregateTable,
    stream: DataFrame,
    warehouse: Warehouse,
    compute_increments: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Materialize because a stateful batch must be evaluated exactly once, and its own session has AQE disabled.
        new_rows = materialize(batch_df, warehouse.spark)
        aggregate_table.add(transaction, compute_increments(new_rows))
        release(new_rows)

    run_available_now(
        first_arrivals(stream), warehouse, aggregate_table.table, merge_batch
    )
    return aggregate_table.read(warehouse)
