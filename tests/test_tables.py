"""Tests for incrementally written tables and the workspace that stores intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from bylines.sources.tables import BatchTable, KeyedTable
from bylines.workspace import Workspace, cleaning_up, get_checkpoint_dir
from tests.support import make_df, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, stopped_at_write):
    def open_table() -> BatchTable:
        return BatchTable(spark, str(tmp_path))

    open_table().append(1, make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    open_table().append(1, make_df(spark, [("again", 1)], KEY_VALUE_SCHEMA))
    with stopped_at_write(1):
        open_table().append(2, make_df(spark, [("half", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_tuples(open_table().read()) == [("a", 1)]
    open_table().append(2, make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_tuples(open_table().read()) == [("a", 1), ("b", 2)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    # A value of 0 deletes the key.
    batches = [
        {"a": 1, None: 1, "x": 0},
        {"a": 2, "b": 2},
        {None: 0, "a": 3},
        {"b": 0},
        {None: 5, "a": 0},
        {},
    ]
    expected, lookup_keys_df = {}, make_df(
        spark, [("a",), ("a",), (None,), ("x",)], "key string"
    )
    for batch_id, updates in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
        table.upsert(
            batch_id,
            make_df(spark, list(updates.items()), KEY_VALUE_SCHEMA),
            remove="value = 0",
        )
        expected = {key: value for key, value in (expected | updates).items() if value}
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert collect_sorted_tuples(table.look_up(lookup_keys_df)) == [
            (key, expected[key]) for key in (None, "a") if key in expected
        ]
    assert sorted(
        snapshot_dir.name for snapshot_dir in (tmp_path / "snapshots").iterdir()
    ) == ["batch=0", "batch=3"]


def test_indexed_table_reads_and_rewrites_only_affected_files(
    spark, tmp_path, setting, monkeypatch, stopped_at_write
):
    monkeypatch.setattr("bylines.sources.tables.INDEX_ABOVE_BYTES", 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 8)

    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=1, indexed=True)

    def upsert(batch_id: int, updates: dict) -> None:
        expected.update(updates)
        open_table().upsert(
            batch_id,
            make_df(spark, list(updates.items()), KEY_VALUE_SCHEMA),
            remove="value = 0",
        )

    expected = {}
    upsert(0, {f"k{i:03}": 1 for i in range(400)})
    initial_files = set(open_table().read().inputFiles())
    matched_df = open_table().look_up(
        make_df(spark, [("k210",), ("k211",)], "key string")
    )
    assert (
        len(initial_files) == 8
        and len(matched_df.inputFiles()) == 1
        and collect_sorted_tuples(matched_df) == [("k210", 1), ("k211", 1)]
    )

    upsert(1, {None: 2, "k000": 0, "k399": 2, "z": 2})
    assert len(initial_files & set(open_table().read().inputFiles())) == 6
    with stopped_at_write(3):
        upsert(2, {f"k{i:03}": 0 for i in range(90, 210)})
    setting("spark.sql.shuffle.partitions", 1)
    upsert(3, {"a": 3, "k150": 3, "k390": 3})
    expected_rows = sorted(
        ((key, value) for key, value in expected.items() if value),
        key=lambda row: row[0] or "",
    )
    assert collect_sorted_tuples(open_table().read()) == expected_rows
    for keys in ([None, "k100", "k150"], ["k275"], ["k390", "z"]):
        lookup_keys_df = make_df(spark, [(key,) for key in keys], "key string")
        assert collect_sorted_tuples(open_table().look_up(lookup_keys_df)) == [
            row for row in expected_rows if row[0] in keys
        ]


def test_cleanup_deletes_only_workspaces_created_in_its_context(spark):
    existing_df = Workspace(spark, "earlier").keep(spark.range(3))
    with cleaning_up():
        (file_uri,) = Workspace(spark, "own").keep(spark.range(0, 1, 1, 1)).inputFiles()
    assert (
        not Path(file_uri.removeprefix("file://")).parent.parent.exists()
        and existing_df.count() == 3
    )


def test_workspace_deletes_only_its_own_tables(spark):
    other_df = Workspace(spark, "other").keep(spark.range(3))
    with Workspace(spark, "own") as workspace:
        workspace_dir = Path(workspace.path("").removeprefix("file:"))
        workspace.discard(workspace.keep(spark.range(2)), other_df, None)
        assert not list(workspace_dir.iterdir())
    assert not workspace_dir.exists()
    assert other_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf: dict):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
