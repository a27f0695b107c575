"""Read-only execution of user-submitted Spark SQL."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.schemas import BASE_TABLES, DERIVED_TABLES, LEDGER_TABLE, public_table_name
from pagelag.serving.responses import (
    MAX_RESPONSE_ROWS,
    limit_result,
    build_json_response,
)
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize
from pagelag.sources.tables import read_table, create_small_dataframe
from pagelag.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUESTS_PER_PAGE = 1000

SERVED_TABLES = (*BASE_TABLES, LEDGER_TABLE, *DERIVED_TABLES)

ANSWER_COLUMNS = {
    "request_id": "bigint",
    "status": "string",
    "n_rows": "bigint",
    "n_columns": "int",
    "response": "string",
}

CATALOG_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "position": "int",
    "data_type": "string",
}

# Plan leaf nodes that read no stored table: literals, range() and references to the query's own CTEs.
_SELF_CONTAINED = {
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# A query can still have side effects through TRANSFORM ... USING, or reflect() and its aliases.
_RUNS_CODE = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)

_COMPARES_SETS = re.compile(r'"class":"[\w.]+\.(Except|Intersect)"')


class QueryError(Exception):
    """Raised when a query is rejected or fails. The message includes the SQL text."""

    def __init__(self, text: str | None, reason: object):
        # Strip Spark's suggestions, which could leak the column names of a table that is not served.
        summary = re.split(
            r"\n| Did you mean", str(getattr(reason, "java_exception", reason)).strip()
        )[0]
        super().__init__(f"Cannot answer \"{text or ''}\": {summary}")


class QueryResponse(NamedTuple):
    """A query result: status ``ok`` with a JSON array of rows, or ``error`` with a message."""

    status: str
    n_rows: int | None
    n_columns: int | None
    response: str


class ReadOnlySql:
    """Runs queries against the served tables only, with no access to other session or catalog tables and views."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._session = spark.newSession()
        self._served: dict[str, DataFrame] = {}
        for key, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        # Prevent queries from reading arbitrary files by path, or environment variables through ${env:NAME}.
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        self._session.conf.set("spark.sql.variable.substitute", "false")

    @classmethod
    def over_warehouse(
        cls, warehouse: Warehouse, aliases: Mapping[str, str] | None = None
    ) -> "ReadOnlySql":
        """Serve the base tables (prefixed with ``wiki_``), the ledger and the derived tables of the latest commit.

        ``aliases`` maps alternative names to served tables, so that queries using those names keep working.
        """
        reader = cls(warehouse.spark)
        snapshot = Warehouse(reader._session, warehouse.root).snapshot()
        for table in SERVED_TABLES:
            if table in snapshot:
                reader._serve(table, snapshot.read(table))
        for alias, name in (aliases or {}).items():
            reader._session.table(name).createTempView(alias)
        return reader

    @classmethod
    def over_folder(
        cls, spark: SparkSession, data_dir: str, *tables: str
    ) -> "ReadOnlySql":
        """Serve ``tables`` directly from a data folder, defaulting to the base tables and the ledger."""
        reader = cls(spark)
        for table in tables or (*BASE_TABLES, LEDGER_TABLE):
            reader._serve(table, read_table(reader._session, data_dir, table))
        return reader

    def tables(self) -> list[str]:
        """Return the names of the served tables, excluding aliases."""
        return list(self._served)

    def columns(self, table: str | None = None) -> DataFrame:
        """Return each column's ``position`` and ``data_type`` for one served table, or for all. No data is read."""
        if table is not None and table not in self._served:
            raise QueryError(table, "no such table is served")
        rows = [
            (name, column, position, data_type)
            for name in (self._served if table is None else [table])
            for position, (column, data_type) in enumerate(self._served[name].dtypes, 1)
        ]
        return create_small_dataframe(self._spark, rows, CATALOG_COLUMNS)

    def profile(self) -> DataFrame:
        """Return :meth:`columns` with exact ``n_rows``, ``n_nulls`` and ``n_distinct``, scanning each table once."""

        def compute_column_stats(table: str) -> DataFrame:
            positions = range(1, len(self._served[table].columns) + 1)
            df = self.query(f"TABLE {table}", max_rows=None).toDF(
                *(f"_{i}" for i in positions)
            )
            stat_exprs = (
                F.expr(
                    f"({i} AS position, count(*) - count(_{i}) AS n_nulls, count(DISTINCT _{i}) AS n_distinct)"
                )
                for i in positions
            )
            stats_df = df.agg(
                F.count("*").alias("n_rows"), F.array(*stat_exprs).alias("columns")
            )
            return stats_df.select(
                F.lit(table).alias("table_name"), "n_rows", F.inline("columns")
            )

        profile_df = self.columns().join(
            reduce(DataFrame.union, map(compute_column_stats, self._served)),
            ["table_name", "position"],
        )
        return profile_df.select(*CATALOG_COLUMNS, "n_rows", "n_nulls", "n_distinct")

    def query(
        self, text: str | None, max_rows: int | None = MAX_RESPONSE_ROWS
    ) -> DataFrame:
        """Return the lazy result of one query, limited to ``max_rows`` unless that is ``None``.

        Raises :class:`QueryError`, before executing anything, if ``text`` is not exactly one valid query.
        """
        view_name = f"result_{uuid.uuid4().hex}"
        limit_result(self._plan(text), max_rows).createGlobalTempView(view_name)
        try:
            # The global temp view transfers the plan from the isolated session to the caller's session.
            return self._spark.table(
                f"{self._spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self._spark.catalog.dropGlobalTempView(view_name)

    def answer(self, text: str | None) -> QueryResponse:
        """Execute one query. A rejected or failed query returns an error response instead of raising."""
        try:
            result_df = self._plan(text)
            n_rows, response = build_json_response(result_df)
            return QueryResponse("ok", n_rows, len(result_df.columns), response)
        except (QueryError, PySparkException, Py4JJavaError) as error:
            message = str(
                error if isinstance(error, QueryError) else QueryError(text, error)
            )
            log.info("%s", message)
            return QueryResponse("error", None, None, message)

    def answer_all(self, requests: DataFrame) -> DataFrame:
        """Execute a request log of ``request_id`` and ``sql_text``, each as a separate distributed query.

        Requests are processed in batches. Within a batch, queries are deduplicated and run concurrently.
        """
        responses_df = create_small_dataframe(self._spark, [], ANSWER_COLUMNS)
        pending_requests = requests.select("request_id", "sql_text").toLocalIterator()
        while batch := list(islice(pending_requests, REQUESTS_PER_PAGE)):
            distinct_queries = list(dict.fromkeys(text for _, text in batch))
            responses = run_in_parallel(
                self._spark, [partial(self.answer, text) for text in distinct_queries]
            )
            response_by_query = dict(zip(distinct_queries, responses, strict=True))
            rows = [
                (request_id, *response_by_query[text]) for request_id, text in batch
            ]
            responses_df = responses_df.union(
                materialize(create_small_dataframe(self._spark, rows, ANSWER_COLUMNS))
            )
        return responses_df

    def _serve(self, table: str, rows: DataFrame) -> None:
        rows.createTempView(public_table_name(table))
        self._served[public_table_name(table)] = rows

    def _plan(self, text: str | None) -> DataFrame:
        if not text or text.isspace():
            raise QueryError(text, "the text is empty")
        try:
            # Spark executes commands eagerly. Its grammar allows only a single query after
            # DESCRIBE QUERY, so DML, DDL and stacked statements fail here without being executed.
            self._session.sql(f"DESCRIBE QUERY\n{text}")
            result_df = self._session.sql(text)
        except (PySparkException, Py4JJavaError) as error:
            raise QueryError(text, error) from error
        if text.count(";") > 1 and list(islice(self._tokens_from_the_end(text), 2)) == [
            ";",
            ";",
        ]:
            raise QueryError(text, "only one statement is allowed")
        plan = result_df._jdf.queryExecution().analyzed()
        if _reads_external_tables(plan):
            raise QueryError(text, "it reads a table that is not served")
        plan_json = plan.toJSON()
        if _RUNS_CODE.search(plan_json):
            raise QueryError(text, "scripts and Java calls are not allowed")
        if not _COMPARES_SETS.search(plan_json):
            return result_df
        jvm = self._spark._jvm
        of_rows = jvm.org.apache.spark.sql.classic.Dataset.ofRows
        return DataFrame(
            of_rows(self._session._jsparkSession, _deduplicate_set_operands(plan, jvm)),
            self._session,
        )

    def _tokens_from_the_end(self, text: str) -> Iterator[str]:
        """Return tokens in reverse order. Spark's lexer handles all literals and comments, but expects upper case."""
        apache = self._spark._jvm.org.apache
        antlr = self._spark._jvm.org.antlr
        lexer = apache.spark.sql.catalyst.parser.SqlBaseLexer(
            antlr.v4.runtime.CharStreams.fromString(text.upper())
        )
        return (
            token.getText()
            for token in reversed(lexer.getAllTokens())
            if token.getChannel() == 0
        )


def _deduplicate_set_operands(plan: JavaObject, jvm: JVMView) -> JavaObject:
    """Rewrite the plan with ``DISTINCT`` on both sides of each ``EXCEPT`` and ``INTERSECT`` that is not ``ALL``.

    Spark joins the two sides before deduplicating, so a single task would sort every row of a hot key.
    Subqueries inside expressions are not rewritten.
    """
    children = [
        _deduplicate_set_operands(plan.children().apply(i), jvm)
        for i in range(plan.children().size())
    ]
    if plan.nodeName() in ("Except", "Intersect") and not plan.isAll():
        children = [
            jvm.org.apache.spark.sql.catalyst.plans.logical.Distinct(child)
            for child in children
        ]
    return plan.withNewChildren(jvm.PythonUtils.toSeq(children))


def _reads_external_tables(plan: JavaObject) -> bool:
    """Return whether a resolved plan or its subqueries read anything but the session's own temporary views."""
    if plan.nodeName() == "View":
        return not plan.isTempView() or plan.desc().identifier().database().isDefined()
    if plan.children().isEmpty() and plan.nodeName() not in _SELF_CONTAINED:
        return True
    subplans = (
        plans.apply(i)
        for plans in (plan.children(), plan.subqueries())
        for i in range(plans.size())
    )
    return any(map(_reads_external_tables, subplans))
