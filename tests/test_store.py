"""Tests for atomic table store commits and for scratch space in the configured checkpoint folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from quaymark.model.tables import CALLS, PORTS
from quaymark.operators.frames import create_literal_df
from quaymark.sources.scratch import CHECKPOINT_SETTING, Scratch, get_checkpoint_folder
from quaymark.sources.store import MAX_UPSERT_PARTS, ConcurrentWriteError, TableStore
from quaymark.sources.warehouse import Warehouse
from tests.building import call
from tests.comparing import collect_as_dict, collect_sorted_tuples


def publish(store: TableStore, **row_counts: int) -> None:
    with store.transaction() as txn:
        txn.replace_all(
            {
                name: store.spark.range(row_count)
                for name, row_count in row_counts.items()
            }
        )


def test_transaction_is_atomic_for_readers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a folder with spaces"))
    publish(store, first=1, second=1)
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace("first", txn.write(spark.range(2)))
        assert store.read("first").count() == 1
        txn.replace("second", txn.write(spark.range(2)))
    assert [store.read(name).count() for name in ("first", "second")] == [2, 2]
    assert old_snapshot.read("first").count() == 1


def test_failed_transaction_rolls_back_written_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    publish(store, numbers=1)
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(OSError, match="stopped"), store.transaction() as txn:
        txn.replace("numbers", txn.write(spark.range(2)))
        raise OSError("stopped")
    assert sorted(tmp_path.rglob("*")) == files_before


def test_concurrent_write_rejects_later_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.replace("numbers", txn.write(spark.range(2)))
        publish(store, numbers=5)
    assert store.read("numbers").count() == 5


def test_upserts_replace_by_key_and_limit_part_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for step in range(1, MAX_UPSERT_PARTS + 4):
        rows = {0: step, step: None, step + 1: step}
        expected.update(rows)
        with store.transaction() as txn:
            txn.upsert(
                "latest",
                txn.write(create_literal_df(spark, ["key", "value"], rows.items())),
                ["key"],
            )
        assert store.snapshot().version == step
        assert len(store.snapshot().tables["latest"].paths) <= MAX_UPSERT_PARTS
    assert collect_as_dict(store.read("latest"), "key", "value") == expected


def test_small_upserts_do_not_rewrite_large_base_part(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    update_count = MAX_UPSERT_PARTS + 1
    with store.transaction() as txn:
        base_part = txn.write(
            spark.range(100_000).selectExpr("id AS key", "-1 AS value")
        )
        txn.upsert("latest", base_part, ["key"])
        for step in range(update_count):
            updates = spark.range(step, update_count, numPartitions=1).selectExpr(
                "id AS key", f"{step} AS value"
            )
            txn.upsert("latest", txn.write(updates), ["key"])
    base_path, *delta_paths = store.snapshot().tables["latest"].paths
    assert ([base_path], len(delta_paths), store.read("latest").count()) == (
        base_part.paths,
        2,
        100_000,
    )
    assert collect_sorted_tuples(store.read("latest").filter("value >= 0")) == [
        (step, step) for step in range(update_count)
    ]


def test_append_split_treats_null_as_false_and_allows_empty_output(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append_split(
            create_literal_df(spark, ["value"], [[1], [None]]),
            "value > 5",
            "passed",
            "rest",
        )
    assert (
        collect_sorted_tuples(store.read("passed")),
        collect_sorted_tuples(store.read("rest")),
    ) == ([], [(1,), (None,)])


def test_append_extends_origin_table_without_modifying_its_files(
    spark, folder_of, tmp_path
):
    origin = folder_of({CALLS: [call(1)]})
    files_before = sorted(Path(origin).rglob("*"))
    store = TableStore(spark, str(tmp_path), origin)
    with store.transaction() as txn:
        txn.append(
            CALLS.name,
            txn.write(
                TableStore(spark, folder_of({CALLS: [call(2)]})).read(CALLS.name)
            ),
        )
    assert collect_sorted_tuples(
        Warehouse.open(spark, str(tmp_path)).table(CALLS), "port_call_id"
    ) == [(1,), (2,)]
    assert sorted(Path(origin).rglob("*")) == files_before


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match=PORTS.name):
        Warehouse.open(spark, str(tmp_path)).table(PORTS)


def test_deduplicates_early_only_when_duplicates_cause_skew(spark_at_scale, folder_of):
    calls = [call(i) for i in range(200)]
    balanced = Warehouse.open(spark_at_scale, folder_of({CALLS: calls + [call(0)]}))
    skewed = Warehouse.open(spark_at_scale, folder_of({CALLS: calls + [call(0)] * 100}))
    assert (
        balanced.with_few_copies(CALLS).count(),
        skewed.with_few_copies(CALLS).count(),
    ) == (201, 200)


def test_scratch_uses_checkpoint_folder_and_deletes_only_its_own_files(spark):
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    with Scratch(spark) as scratch:
        (file,) = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.is_relative_to(checkpoint_folder) and path.exists()
    assert checkpoint_folder.exists() and not path.exists()


def test_cluster_requires_configured_checkpoint_folder():
    def make_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_folder(
            make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_cluster_session({}))
