"""Tests for idempotency and failure recovery of the incremental jobs."""

from __future__ import annotations

import json
import os

import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import entry, create_ledger_df
from tests.reads import get_rows_read
from tests.stops import Stopped, stop_before_publishing
from walletgrade import Table
from walletgrade.operators.cleaning import TRANSACTION_COLUMNS
from walletgrade.plans import incremental
from walletgrade.queries import loading_sql
from walletgrade.session import create_local_dataframe

FIRST_BATCH = [
    entry(1, "0xa", "2024-01-02"),
    entry(2, "0xb", "2024-01-02"),
    entry(3, "0xc"),
]
SECOND_BATCH = [
    entry(4, "0xd", "2024-01-01", tx_hash="0xh1", amount_usd=7.0),
    entry(5, "0xb", "2024-01-03", tx_hash="0xh2"),
    entry(6, "0xc", "2024-01-05"),
    entry(7, None),
]


@pytest.mark.parametrize("table", ["current_transactions", "processed_files"])
def test_file_ingest_recovers_from_failure_with_new_files(
    spark, awkward_dir, tmp_path, table
):
    files = made_up.generate_edge_case_files()
    output_dir = str(tmp_path / "out")
    input_dir = made_up.write_exports(tmp_path / "in", files[6:])
    incremental.run_file_ingest(spark, input_dir, output_dir)
    made_up.write_exports(tmp_path / "in", files[3:6])
    with stop_before_publishing(table), pytest.raises(Stopped):
        incremental.run_file_ingest(spark, input_dir, output_dir)
    made_up.write_exports(tmp_path / "in", files[:3])
    # A late-arriving file can have an old modification time.
    os.utime(tmp_path / "in" / files[1]["file_name"], (1e9, 1e9))

    stored_df = incremental.run_file_ingest(spark, input_dir, output_dir)

    expected = run_sql(loading_sql.CLEAN_TRANSACTIONS, awkward_dir)
    assert_same_rows(stored_df.select(*TRANSACTION_COLUMNS), expected)
    file_names = [
        row.file_name
        for row in Table(spark, f"{output_dir}/processed_files").read().collect()
    ]
    assert len(file_names) == len(set(file_names))


def test_file_ingest_skips_already_processed_files(spark, tmp_path):
    first_file, second_file = made_up.generate_edge_case_files()[:2]
    input_dir = made_up.write_exports(tmp_path / "in", [first_file])
    output_dir = str(tmp_path / "out")
    expected = incremental.run_file_ingest(spark, input_dir, output_dir).toArrow()
    made_up.write_exports(tmp_path / "in", [first_file | {"body": second_file["body"]}])
    assert_same_rows(
        incremental.run_file_ingest(spark, input_dir, output_dir), expected
    )


def test_late_arriving_file_does_not_trigger_reprocessing(spark, tmp_path):
    def write_export(name, tx_hash):
        deposit = {
            "hash": tx_hash,
            "timestamp": 1,
            "wallet": "0xa",
            "asset": "A",
            "amountUSD": 1,
        }
        (tmp_path / "in" / name).write_text(json.dumps({"deposits": [deposit]}))

    (tmp_path / "in").mkdir()
    write_export("old.json", "0x1")
    incremental.run_file_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_export("new.json", "0x2")
    for name, mtime in (("old.json", 2e9), ("new.json", 1e9)):
        os.utime(tmp_path / "in" / name, (0, mtime))

    assert (
        incremental.run_file_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
        == 2
    )
    if not (tmp_path / "in" / "new.json").stat().st_atime:
        pytest.skip("this file system does not record reads")
    assert not (tmp_path / "in" / "old.json").stat().st_atime


@pytest.mark.parametrize("job", ["refresh", "upsert"])
def test_small_batch_avoids_full_table_scan(spark, tmp_path, job):
    def apply_batch(batch_id, batch_df):
        if job == "refresh":
            return incremental.run_feature_refresh(batch_df, batch_id, str(tmp_path))
        return incremental.run_ledger_upsert(
            spark, [(batch_id, batch_df)], str(tmp_path)
        )

    row_count = 150_000
    template_df = create_ledger_df(spark, [entry(0, "", "2024-02-01")]).drop(
        "entry_id", "wallet", "tx_hash"
    )
    entries_df = template_df.selectExpr(
        "*", f"explode(sequence(1L, {row_count})) AS entry_id"
    )
    key_exprs = "string(entry_id % 30000) AS wallet", "string(entry_id) AS tx_hash"
    apply_batch(1, entries_df.selectExpr("*", *key_exprs))
    rows_read_before = get_rows_read(spark)
    apply_batch(2, create_ledger_df(spark, [entry(0, "5555", tx_hash="77777")]))
    assert get_rows_read(spark) - rows_read_before < 0.06 * row_count
    stored_df = incremental.transaction_table(spark, str(tmp_path)).read()
    assert stored_df.filter("tx_hash = '77777'").select("wallet").collect() == [
        ("5555",)
    ]


@pytest.mark.parametrize("table", ["current_transactions", "upsert_log"])
def test_upsert_resumes_from_first_incomplete_batch(spark, tmp_path, table):
    batches = [
        (1, create_ledger_df(spark, FIRST_BATCH)),
        (2, create_ledger_df(spark, SECOND_BATCH)),
    ]
    incremental.run_ledger_upsert(spark, batches[:1], str(tmp_path))
    with stop_before_publishing(table), pytest.raises(Stopped):
        incremental.run_ledger_upsert(spark, batches, str(tmp_path))

    upsert_log_df = incremental.run_ledger_upsert(
        spark, [*batches, (3, batches[1][1])], str(tmp_path)
    )

    assert sorted(upsert_log_df.collect()) == [
        (1, 3, 3, 0, 0, 3, 300.0),
        (2, 4, 1, 1, 2, 4, 307.0),
        (3, 4, 0, 0, 4, 4, 307.0),
    ]


@pytest.mark.parametrize(
    ("table", "repeated"),
    [
        ("current_features", True),
        ("current_features", False),
        ("wallet_histories", False),
    ],
)
def test_refresh_recomputes_only_affected_wallets_after_failure(
    spark, tmp_path, table, repeated
):
    incremental.run_feature_refresh(
        create_ledger_df(spark, FIRST_BATCH), 1, str(tmp_path)
    )
    updates_df = create_ledger_df(spark, SECOND_BATCH)
    with stop_before_publishing(table), pytest.raises(Stopped):
        incremental.run_feature_refresh(updates_df, 2, str(tmp_path))

    batch_df, batch_id = (
        (updates_df, 2) if repeated else (create_ledger_df(spark, []), 3)
    )
    features_df = incremental.run_feature_refresh(batch_df, batch_id, str(tmp_path))

    assert sorted(
        features_df.select("wallet", "tx_count", "refreshed_in").collect()
    ) == [
        ("0xb", 1, 1),
        ("0xc", 2, 2),
        ("0xd", 1, 2),
    ]


def test_refresh_catches_up_on_missed_batches(spark, tmp_path):
    incremental.run_feature_refresh(
        create_ledger_df(spark, FIRST_BATCH), 1, str(tmp_path)
    )
    empty_df = create_ledger_df(spark, [])
    missed_batches = [(2, create_ledger_df(spark, SECOND_BATCH)), (3, empty_df)]
    incremental.run_ledger_upsert(spark, missed_batches, str(tmp_path))
    features_df = incremental.run_feature_refresh(empty_df, 4, str(tmp_path))
    assert dict(features_df.select("wallet", "tx_count").collect()) == {
        "0xb": 1,
        "0xc": 2,
        "0xd": 1,
    }


def test_score_merge_logs_each_change_once(spark, tmp_path):
    def merge_scores(**scores):
        scores_df = create_local_dataframe(
            spark, scores.items(), "wallet string, score long"
        )
        return sorted(incremental.run_score_merge(scores_df, str(tmp_path)).collect())

    assert merge_scores(a=10, b=20) == [
        ("a", "insert", None, 10),
        ("b", "insert", None, 20),
    ]
    with stop_before_publishing("score_changes"), pytest.raises(Stopped):
        merge_scores(b=25, c=30)
    assert merge_scores(b=25, c=30) == []

    published_df = incremental.score_table(spark, str(tmp_path)).read()
    assert dict(published_df.collect()) == {"b": 25, "c": 30}
    change_log_df = (
        Table(spark, f"{tmp_path}/score_changes").read().filter("merge_no > 1")
    )
    assert sorted(change_log_df.collect()) == [
        (2, "a", "delete", 10, None),
        (2, "b", "update", 20, 25),
        (2, "c", "insert", None, 30),
    ]
