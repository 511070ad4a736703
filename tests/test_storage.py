"""Tests for published tables and scratch storage."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest

from tests.stops import Stopped, stop_before_publishing
from walletgrade.session import create_local_dataframe, run_concurrently
from walletgrade.storage import files, tables
from walletgrade.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    scratch_scope,
    get_shared_root,
    stage,
)
from walletgrade.storage.tables import KeyedTable, Table


def test_readers_see_previous_version_until_commit(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()
    snapshot_df = Table(spark, path).publish(spark.range(3))
    with stop_before_publishing("numbers"), pytest.raises(Stopped):
        Table(spark, path).replace(spark.range(5))
    assert Table(spark, path).read().count() == 3

    assert Table(spark, path).publish(spark.range(7)).count() == 7
    assert snapshot_df.count() == 3


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in (0, 0, 1, 0):
        Table(spark, str(tmp_path)).append(spark.range(2), batch_id)
    assert Table(spark, str(tmp_path)).read().count() == 4


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_small_appends_are_compacted_without_rewriting_large_append(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    Table(spark, str(tmp_path)).append(spark.range(100), 0)
    (large_dir,) = Table(spark, str(tmp_path)).folders
    for i in range(100, 112):
        Table(spark, str(tmp_path)).append(spark.range(i, i + 1), i)
    table = Table(spark, str(tmp_path))
    assert sorted(row.id for row in table.read().collect()) == list(range(112))
    assert table.last_written().collect() == [(111,)]
    assert table.folders[0] == large_dir and len(table.folders) <= 4


@pytest.mark.parametrize("initial_keys", [0, 200])
def test_keyed_table_matches_reference_dict_after_each_merge(
    spark, tmp_path, monkeypatch, initial_keys
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    rng, expected = random.Random(5), {}
    for batch_id in range(10):
        affected_keys = (
            rng.sample(range(8), rng.randrange(6)) if batch_id else range(initial_keys)
        )
        upserts = {
            key: rng.randrange(100) for key in affected_keys if rng.random() < 0.7
        }
        expected = {
            key: value for key, value in expected.items() if key not in affected_keys
        } | upserts

        table = KeyedTable(spark, str(tmp_path), ["key"])
        upserts_df = create_local_dataframe(
            spark, upserts.items(), "key long, value long"
        )
        table.merge(
            table.compare(
                upserts_df,
                create_local_dataframe(spark, zip(affected_keys), "key long"),
            ),
            batch_id,
        )

        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(table.folders) <= 3


def test_scratch_scope_deletes_only_its_own_staged_data(spark):
    unscoped = stage(spark.range(4), "outside", {"highest": "max(id)"})
    with scratch_scope(spark):
        scoped = run_concurrently(spark, lambda: stage(spark.range(2), "inside"))[0]
        assert files.list_names(spark, scoped.folder.path)
    assert not files.list_names(spark, scoped.folder.path)
    assert (unscoped.rows, unscoped.measures["highest"], unscoped.frame.count()) == (
        4,
        3,
        4,
    )
    assert unscoped.folder.path.startswith(get_shared_root(spark))


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_root(mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(mock_cluster_session({}))
