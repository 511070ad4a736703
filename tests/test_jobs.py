"""End-to-end tests for the jobs and the CLI, using synthetic export files on disk."""

from __future__ import annotations

import csv
import json
import logging
from datetime import date

import pytest

from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.stops import Stopped, stop_before_publishing
from walletgrade import Table, cli, run_scoring, run_sensitivity, run_validation
from walletgrade.plans.backfill import run_backfill, snapshot_table
from walletgrade.queries import leaderboards_sql
from walletgrade.queries.common import transactions


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return made_up.write_exports(
        tmp_path_factory.mktemp("drop"), made_up.generate_edge_case_files()
    )


@pytest.fixture(scope="module")
def smaller_folder(tmp_path_factory):
    return made_up.write_exports(
        tmp_path_factory.mktemp("drop"), made_up.generate_edge_case_files()[:2]
    )


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_scoring_writes_csv_sorted_by_score_descending(
    spark, folder, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "walletgrade"):
        leaderboard_df = run_scoring(spark, folder, str(tmp_path))

    expected = run_sql(leaderboards_sql.CREDIT_LEADERBOARD, awkward_dir)
    assert_same_rows(leaderboard_df, expected)
    ranked_rows = expected.sort_by(
        [("score", "descending"), ("wallet", "ascending")]
    ).to_pylist()
    assert read_csv(tmp_path / "top_1000_wallets.csv") == [
        ["wallet", "score"],
        *([row["wallet"], str(row["score"])] for row in ranked_rows),
    ]
    assert "duplicates" in caplog.text and "liquidation penalty hits" in caplog.text


def test_rerun_reuses_scaler_and_overwrites_csv(
    spark, folder, smaller_folder, tmp_path
):
    with stop_before_publishing("scaler"), pytest.raises(Stopped):
        run_scoring(spark, folder, str(tmp_path), top_k=5)
    assert not Table(spark, f"{tmp_path}/scaler").exists()

    first_run = run_scoring(spark, smaller_folder, str(tmp_path), top_k=5).collect()
    scaler_dirs = Table(spark, f"{tmp_path}/scaler").folders
    second_run = run_scoring(spark, folder, str(tmp_path), top_k=5).collect()

    assert Table(spark, f"{tmp_path}/scaler").folders == scaler_dirs
    assert second_run != first_run
    assert read_csv(tmp_path / "top_5_wallets.csv")[1:] == [
        [w, str(score)] for w, score in second_run
    ]
    assert not list(tmp_path.glob("_draft*"))


def test_scoring_writes_no_results_without_complete_transactions(spark, tmp_path):
    files = [
        {"file_name": "a.json", "body": json.dumps({"deposits": [{"asset": "AAA"}]})}
    ]
    input_dir = made_up.write_exports(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    assert run_scoring(spark, input_dir, str(output_dir)).isEmpty()
    assert [path.name for path in output_dir.iterdir()] == ["skipped_inputs"]


def test_sensitivity_saves_and_reuses_separate_scaler(
    spark, folder, smaller_folder, tmp_path
):
    run_sensitivity(spark, smaller_folder, str(tmp_path), top_k=10)
    scaler_dirs = Table(spark, f"{tmp_path}/sensitivity_scaler").folders
    results = run_sensitivity(spark, folder, str(tmp_path), top_k=10).collect()

    assert Table(spark, f"{tmp_path}/sensitivity_scaler").folders == scaler_dirs
    assert not Table(spark, f"{tmp_path}/scaler").exists()
    assert [row.shared_wallets + row.union_wallets for row in results] == [20, 20]
    assert {row.stable for row in results} == {
        all(row.jaccard > 0.8 for row in results)
    }


def test_validation_publishes_report_tables_but_no_scaler(spark, folder, tmp_path):
    report = run_validation(spark, folder, str(tmp_path))
    row_counts = {
        name: Table(spark, f"{tmp_path}/{name}").read().count() for name in vars(report)
    }
    assert row_counts == {
        "checks": 5,
        "summary": 1,
        "histogram": 50,
        "density": 200,
        "top_cohort": 20,
        "bottom_cohort": 20,
    }
    assert (
        sum(row.wallets for row in report.histogram.collect())
        == report.summary.first().wallets
    )
    assert not list(tmp_path.glob("*scaler"))


def test_backfill_resumes_and_recomputes_selected_dates(spark, awkward_dir, tmp_path):
    transactions_df = transactions(spark, awkward_dir)
    output_dir = str(tmp_path)
    dates = [date(1960, 1, 1), date(2023, 7, 1), date(2024, 7, 1)]

    def get_snapshot_dirs():
        tables = [snapshot_table(spark, output_dir, day) for day in dates]
        return [table.folders if table.exists() else None for table in tables]

    with stop_before_publishing("2024-07-01"), pytest.raises(Stopped):
        run_backfill(transactions_df, dates, output_dir)
    dirs_after_failure = get_snapshot_dirs()
    history = run_backfill(transactions_df, dates, output_dir).toArrow()
    dirs_after_resume = get_snapshot_dirs()
    assert dirs_after_failure == [*dirs_after_resume[:2], None]

    assert_same_rows(
        run_backfill(transactions_df, dates, output_dir, redo=[dates[1]]), history
    )
    assert [
        after == before for after, before in zip(get_snapshot_dirs(), dirs_after_resume)
    ] == [True, False, True]


def test_cli_profile_writes_no_scaler_or_leaderboard(spark, folder, tmp_path, capsys):
    assert (
        cli.main(["score", folder, str(tmp_path), "--profile", "--epoch-unit", "s"])
        == 0
    )
    assert "log_tx_freq_per_day" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == ["skipped_inputs"]


def test_cli_passes_weights_and_top_k(spark, folder, tmp_path):
    options = ["--weights", "health=0, trust=0, risk=1", "--top-k", "3"]
    assert cli.main(["score", folder, str(tmp_path), *options]) == 0
    assert len(read_csv(tmp_path / "top_3_wallets.csv")) == 4


def test_cli_publishes_builtin_query(spark, awkward_dir, tmp_path):
    assert cli.main(["query", "penalty_audit", awkward_dir, str(tmp_path)]) == 0
    assert Table(spark, f"{tmp_path}/penalty_audit").read().count() == 1


def test_cli_rejects_invalid_weights_and_unusable_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "score",
                str(tmp_path),
                str(tmp_path),
                "--weights",
                "health=1,trust=1,risk=1",
            ]
        )
    assert "add up to 3" in capsys.readouterr().err
    assert cli.main(["load", str(tmp_path), str(tmp_path / "out")]) == 1
