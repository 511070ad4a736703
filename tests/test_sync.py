"""Tests for syncing an on-disk directory as its files change. All records are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.reads import get_rows_shuffled
from tests.stops import Stopped, stop_before_publishing
from walletgrade.plans import sync
from walletgrade.plans.incremental import transaction_table
from walletgrade.session import MAX_GROUP_ROWS_KEY


def make_export_json(**timestamps):
    defaults = {"wallet": "0xa", "asset": "A", "amountUSD": 1}
    return json.dumps(
        {
            "deposits": [
                defaults | {"hash": h, "timestamp": t} for h, t in timestamps.items()
            ]
        }
    )


@pytest.mark.parametrize("table", ["file_candidates", "current_transactions"])
def test_sync_applies_file_changes_after_failed_run(spark, tmp_path, table):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "going.json").write_text(make_export_json(shared=1, gone=1))
    (input_dir / "staying.json").write_text(make_export_json(shared=2, kept=1))
    (input_dir / "rewritten.json").write_text(make_export_json(corrected=1, dropped=1))
    (input_dir / "filled.json").touch()
    (input_dir / "bad.json").write_text("{")
    assert sync.run_folder_sync(spark, str(input_dir), output_dir).count() == 5

    (input_dir / "going.json").unlink()
    (input_dir / "rewritten.json").write_text(make_export_json(corrected=9))
    (input_dir / "filled.json").write_text(make_export_json(late=1))
    (input_dir / ".new.json").write_text(make_export_json(hidden=1, kept=5))
    (input_dir / "notes.txt").write_text(make_export_json(unread=1))
    with stop_before_publishing(table), pytest.raises(Stopped):
        sync.run_folder_sync(spark, str(input_dir), output_dir)
    sync.run_folder_sync(spark, str(input_dir), output_dir)

    changes_df = sync.change_log(spark, output_dir).read().filter("run_no > 1")
    assert sorted(
        changes_df.select("tx_hash", "change_type", "file_name", "run_no").collect()
    ) == [
        ("corrected", "update", "rewritten.json", 2),
        ("dropped", "delete", "rewritten.json", 2),
        ("gone", "delete", "going.json", 2),
        ("hidden", "insert", ".new.json", 2),
        ("late", "insert", "filled.json", 2),
        ("shared", "update", "staying.json", 2),
    ]
    actual = (
        transaction_table(spark, output_dir)
        .read()
        .selectExpr("tx_hash", "unix_seconds(ts)")
    )
    assert dict(actual.collect()) == dict(
        corrected=9, hidden=1, kept=1, late=1, shared=2
    )
    report_df = (
        sync.file_report(spark, output_dir, 2).read().select("file_name", "status")
    )
    assert dict(report_df.collect()) == {
        **dict.fromkeys([".new.json", "filled.json", "rewritten.json"], "loaded"),
        "staying.json": "unchanged",
        "going.json": "removed",
        "notes.txt": "ignored",
        "bad.json": "rejected",
    }


def test_large_sync_has_bounded_shuffle_volume(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set(MAX_GROUP_ROWS_KEY, "500")
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()

    def write_export(name, tx_ids, timestamp):
        (input_dir / name).write_text(
            make_export_json(**{f"h{tx_id}": timestamp for tx_id in tx_ids})
        )

    def run_sync():
        baseline = get_rows_shuffled(spark)
        changes_df = sync.run_folder_sync(session, str(input_dir), output_dir)
        return get_rows_shuffled(spark) - baseline, dict(
            changes_df.groupBy("change_type").count().collect()
        )

    write_export("going.json", range(10_000), 2)
    write_export("staying.json", range(9_900, 20_000), 3)
    rows_shuffled, change_counts = run_sync()
    assert change_counts == {"insert": 20_000}
    assert rows_shuffled < 90_000

    (input_dir / "going.json").unlink()
    write_export("earlier.json", range(19_950, 30_000), 1)
    write_export("later.json", range(15_000, 15_100), 4)
    rows_shuffled, change_counts = run_sync()
    assert change_counts == {"insert": 10_000, "update": 150, "delete": 9_900}
    assert rows_shuffled < 170_000

    assert run_sync()[1] == {}
    actual = transaction_table(session, output_dir).read().groupBy("file_name").count()
    assert dict(actual.collect()) == {"staying.json": 10_050, "earlier.json": 10_050}
