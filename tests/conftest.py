"""Shared test fixtures: the Spark session and test data directories."""

import os
import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pagelag.graph.edges import Graph
from pagelag.operators import joins, numbering
from pagelag.plans import pages
from pagelag.session import build_session
from pagelag.sources.scratch import materialize
from tests import support, wikis


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # In local mode (a single JVM), this lets the planner and tasks share generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower library and Spark size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SALT", 0)
    monkeypatch.setattr(numbering, "MIN_ROWS_TO_CUT", 0)
    monkeypatch.setattr(pages, "MAX_BROADCAST_CATEGORIES", 10)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with support.override_settings(spark, overrides):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet so tests can inspect the plans of stored and scratch tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture
def shuffle_bytes(spark, monkeypatch):
    """Disable auto-broadcast joins and yield a function returning the size of shuffle files left by the test's writes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes = {}
    original_parquet = DataFrameWriter.parquet

    def measure_shuffle_bytes():
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(list(file_sizes.values()))

    def write_and_measure(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        if (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        ):
            # Spark deletes a finished query's shuffle files asynchronously.
            time.sleep(1)
        measure_shuffle_bytes()

    baseline_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    with support.override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield lambda: measure_shuffle_bytes() - baseline_bytes


@pytest.fixture(scope="session")
def dense_graph(spark):
    """A graph of 1,000 nodes in two communities, with about 100 intra-community edges per node."""
    endpoint_exprs = (
        "id % 1000 AS source",
        "pmod(xxhash64(id), 500) * 2 + id % 2 AS target",
    )
    edges = (
        spark.range(110_000)
        .selectExpr(*endpoint_exprs)
        .filter("source <> target")
        .distinct()
    )
    return Graph(spark.range(1000).toDF("node"), materialize(edges))


@pytest.fixture(scope="session")
def sample_dir():
    """The shared sample wiki of about 2,800 pages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    """A 14-page wiki with hand-computed expected results."""
    return wikis.write_data_dir(
        tmp_path_factory.mktemp("golden"), **wikis.make_golden_wiki()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small generated wiki of edge cases: ties, duplicates, hot keys, invalid dates and corrupt dumps."""
    return wikis.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **wikis.make_edge_case_wiki(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table is empty."""
    return wikis.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
