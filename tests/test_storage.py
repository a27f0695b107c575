"""Tests for the warehouse and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from pagelag.sources import scratch
from pagelag.sources import warehouse as storage
from pagelag.sources.tables import (
    create_small_dataframe,
    get_table_path,
    get_table_schema,
)
from pagelag.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


def test_commits_are_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    original_df = warehouse.store("a", spark.range(1))
    with warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(2))
        transaction.append("b", transaction.read("a"))
        transaction.append("b", spark.range(5, 6))
        assert warehouse.read("a").count() == 1 and "b" not in warehouse.snapshot()
    assert (original_df.count(), warehouse.read("a").count()) == (1, 2)
    assert collect_sorted_rows(warehouse.read("b")) == [(0,), (1,), (5,)]
    with pytest.raises(LookupError, match="no table c"):
        warehouse.read("c")


def test_failed_transaction_rolls_back_only_its_own_writes(spark, tmp_path, golden_dir):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.attach(
            "page", get_table_path(golden_dir, "page"), get_table_schema("page")
        )
        transaction.replace("a", transaction.read("page"))
        raise ZeroDivisionError
    assert warehouse.superseded_folders() == []
    assert (
        collect_sorted_rows(warehouse.read("a")) == [(0,)]
        and Path(get_table_path(golden_dir, "page")).exists()
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_transaction:
        slow_transaction.marks["writer"] = "slow"
        with warehouse.transaction() as fast_transaction:
            fast_transaction.marks["writer"] = "fast"
    assert warehouse.snapshot().marks == {"writer": "fast"}


def test_snapshot_returns_latest_version(spark):
    warehouse = Warehouse(spark)
    for version in range(1, 40):
        with warehouse.transaction() as transaction:
            transaction.marks["n"] = version
        assert warehouse.snapshot().version == version


def test_appends_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_ROW_FOLDERS", 2)
    with Warehouse(spark).transaction() as transaction:
        for i in range(3):
            assert collect_sorted_rows(
                transaction.append("t", spark.range(i, i + 1))
            ) == [(i,)]
    assert (
        collect_sorted_rows(transaction.read("t")) == [(0,), (1,), (2,)]
        and len(transaction.tables["t"].rows) == 1
    )


def test_merges_apply_in_order_and_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGE_FOLDERS", 3)
    warehouse, expected = Warehouse(spark), {}
    for step in range(6):
        changes = [
            (None, step, False),
            (step, step, False),
            (step - 2, None, True),
            (99, step, step % 2 == 1),
        ]
        with warehouse.transaction() as transaction:
            changes_df = create_small_dataframe(
                spark, changes, {"id": "int", "step": "int", "_deleted": "boolean"}
            )
            transaction.merge("t", changes_df, ["id"])
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert dict(warehouse.read("t").collect()) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert len(warehouse.snapshot().tables["t"].changes) == step % 4


def test_materialized_tables_stay_in_checkpoint_dir_until_released(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    materialized_df, n_rows = scratch.materialize_with_count(spark.range(7))
    files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    assert n_rows == 7 and all(path.is_relative_to(checkpoint_dir) for path in files)
    scratch.release(
        materialized_df.select("id"), spark.read.parquet(str(files[0].parent))
    )
    assert all(path.exists() for path in files)
    scratch.release(materialized_df)
    assert not any(path.exists() for path in files)


def test_cluster_never_falls_back_to_local_scratch_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
