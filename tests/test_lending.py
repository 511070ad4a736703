"""Tests for loans, fleets and peers against a FIFO queue, hand-computed cases and brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.made_up import BOT, at, campaign_ledger, entry, create_ledger_df
from tests.reads import get_rows_shuffled
from walletgrade import clean_ledger
from walletgrade.operators.fleets import find_fleets
from walletgrade.operators.loans import loan_book
from walletgrade.operators.neighbours import nearest_targets
from walletgrade.operators.peers import BEHAVIOUR_FEATURES
from walletgrade.operators.scoring import add_scores
from walletgrade.queries.common import population
from walletgrade.queries.lending import comparable_borrowers
from walletgrade.session import create_local_dataframe


def test_repayments_are_allocated_to_loans_in_fifo_order(splitting_spark):
    rng, rows = random.Random(4), []
    for entry_id in range(500):
        fields = {
            "ts": at("2024-01-01") + timedelta(days=rng.randrange(60)),
            "action_type": rng.choice(["borrow", "repay"]),
            "amount_usd": rng.choice([0.1, 0.2, 0.3, 0.7, 0.0, -1.0, 4e-7]),
            "asset": rng.choice("AB"),
        }
        rows.append(entry(entry_id, rng.choice(["bot", f"w{entry_id % 40}"]), **fields))
    queues, expected = defaultdict(list), {}
    for row in sorted(
        rows, key=lambda row: (row["ts"], row["action_type"], row["tx_hash"])
    ):
        queue, amount_dimes = queues[row["wallet"], row["asset"]], round(
            10 * row["amount_usd"]
        )
        if amount_dimes > 0 and row["action_type"] == "borrow":
            queue.append(row["tx_hash"])
            expected[row["tx_hash"]] = (amount_dimes, None)
        while amount_dimes > 0 and row["action_type"] == "repay" and queue:
            amount_dimes -= expected[queue[0]][0]
            loan_id = queue.pop(0) if amount_dimes >= 0 else queue[0]
            expected[loan_id] = (
                (0, row["ts"]) if amount_dimes >= 0 else (-amount_dimes, None)
            )

    loans = (
        loan_book(clean_ledger(create_ledger_df(splitting_spark, rows)))
        .toArrow()
        .to_pylist()
    )

    assert {
        row["tx_hash"]: (row["outstanding_usd"], row["closed_at"]) for row in loans
    } == {
        loan_id: (amount_dimes / 10, closed_at)
        for loan_id, (amount_dimes, closed_at) in expected.items()
    }


@pytest.mark.parametrize("max_crowd", [1, 256])
def test_fleet_membership_respects_time_day_and_overlap_thresholds(spark, max_crowd):
    transactions_df = clean_ledger(create_ledger_df(spark, campaign_ledger()))
    fleet = find_fleets(transactions_df, max_crowd=max_crowd).collect()
    partner_counts = {
        BOT: 5,
        "0xburst": 5,
        "0xf0": 5,
        "0xf1": 6,
        "0xf2": 1,
        "0xfive": 4,
        "0xhalf": 4,
    }
    assert sorted(fleet) == [
        (*member, BOT, 7, 25_300.0) for member in partner_counts.items()
    ]


def create_deposits_df(event_times_df):
    return event_times_df.selectExpr(
        "string(wallet) AS wallet",
        "timestamp_seconds(second) AS ts",
        "'deposit' AS action_type",
        "'AAA' AS asset",
        "1D AS amount_usd",
    )


def test_partners_match_brute_force_when_hot_buckets_are_skipped(splitting_spark):
    rng, seconds_per_day = random.Random(2), 86_400
    burst_times = [i * seconds_per_day for i in range(6)]
    schedules = [
        [rng.randrange(9 * seconds_per_day) for _ in range(5)] for _ in range(8)
    ]
    event_times = {}
    for wallet in range(60):
        base_times = rng.choices(burst_times, k=rng.randrange(12))
        base_times += rng.sample(schedules[wallet % 8], rng.randrange(6))
        event_times[str(wallet)] = [ts + rng.randrange(75) for ts in base_times]

    def co_occurs(other, wallet):
        matched = [
            ts
            for ts in event_times[wallet]
            if any(abs(ts - other_ts) <= 60 for other_ts in event_times[other])
        ]
        return (
            2 * len(matched) >= len(event_times[wallet])
            and len({ts // seconds_per_day for ts in matched}) >= 5
        )

    partner_counts = {
        a: sum(a != b and co_occurs(a, b) and co_occurs(b, a) for b in event_times)
        for a in event_times
    }
    rows = [(wallet, ts) for wallet in event_times for ts in event_times[wallet]]
    transactions_df = create_deposits_df(
        create_local_dataframe(splitting_spark, rows, "wallet string, second long")
    )

    actual = dict(
        find_fleets(transactions_df, max_crowd=8).select("wallet", "partners").collect()
    )

    assert len(actual) > 10 and actual == {
        wallet: n for wallet, n in partner_counts.items() if n
    }


def test_unrelated_wallets_in_hot_bucket_are_not_paired(spark):
    # All 4,000 wallets transact at second 0, then in pairs on four more days.
    event_time_expr = "if(day = 0, 0, (day * 10 * 86400) + id DIV 2 * 300) AS second"
    wallet_days_df = spark.range(4000).selectExpr(
        "id", "explode(sequence(0, 4)) AS day"
    )
    rows_shuffled_before = get_rows_shuffled(spark)
    fleets_df = find_fleets(
        create_deposits_df(wallet_days_df.selectExpr("id AS wallet", event_time_expr))
    )
    assert fleets_df.groupBy("partners", "fleet_size").count().collect() == [
        (1, 2, 4000)
    ]
    assert get_rows_shuffled(spark) - rows_shuffled_before < 500_000


@pytest.mark.parametrize("targets", [3, 600])
def test_knn_is_exact_across_many_cells(splitting_spark, targets):
    points = np.random.default_rng(0).random((targets + 150, 4)).round(1)
    points[::3] = 0.5
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    points_df = create_local_dataframe(
        splitting_spark, rows, "target string, point array<double>"
    )
    queries_df = points_df.where(f"target >= {targets}")
    targets_df = points_df.where(f"target < {targets}")

    distances_by_point = defaultdict(list)
    for row in (
        nearest_targets(queries_df, targets_df, 5, cell_rows=20)
        .orderBy("place")
        .collect()
    ):
        assert row.distance == pytest.approx(
            np.linalg.norm(points[int(row.target)] - row.point)
        )
        distances_by_point[tuple(row.point)].append(row.distance)

    for point in points[targets:]:
        expected = sorted(np.linalg.norm(points[:targets] - point, axis=1))[:5]
        assert distances_by_point[tuple(point)] == pytest.approx(expected)


def create_points_df(spark, points, id_column):
    rows = [(f"{i:05d}", i, point.tolist()) for i, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, f"{id_column} string, {id_column}_no long, point array<double>"
    )


def test_knn_prunes_cells_for_points_far_from_all_targets(spark):
    rng = np.random.default_rng(1)
    targets = rng.random((4000, 4)) * [1, 1, 1, 0]
    points = rng.random((1000, 4))
    points[:, 3] += 2
    input_dfs = create_points_df(spark, points, "query"), create_points_df(
        spark, targets, "target"
    )
    rows_shuffled_before = get_rows_shuffled(spark)
    distances_by_point = defaultdict(list)

    for row in nearest_targets(*input_dfs, 5, cell_rows=50).collect():
        distances_by_point[tuple(row.point)].append(row.distance)

    assert get_rows_shuffled(spark) - rows_shuffled_before < 40_000
    for point in points:
        expected = np.sort(np.linalg.norm(targets - point, axis=1))[:5]
        assert sorted(distances_by_point[tuple(point)]) == pytest.approx(
            expected, abs=1e-12
        )


@pytest.mark.parametrize("cell_rows", [100, 10_000])
def test_knn_covers_every_row_and_breaks_ties_by_name(splitting_spark, cell_rows):
    targets, points = np.split(
        np.random.default_rng(2).integers(0, 8, (3600, 4)) / 8, [3000]
    )
    points[::10] = targets[::100] = 0.5
    queries_df = create_points_df(splitting_spark, points, "query")
    targets_df = create_points_df(splitting_spark, targets, "target")

    neighbours_pdf = nearest_targets(
        queries_df, targets_df, 5, cell_rows, ["query_no"], ["target_no"]
    ).toPandas()

    neighbours_pdf = neighbours_pdf.sort_values(["query_no", "place"])
    distances = np.linalg.norm(points[:, None] - targets, axis=2)
    assert list(neighbours_pdf.target_no) == list(
        distances.argsort(kind="stable")[:, :5].ravel()
    )
    assert list(neighbours_pdf.distance) == list(np.sort(distances)[:, :5].ravel())


def test_every_non_borrower_gets_ten_nearest_borrowers(spark, sample_dir):
    wallets_pdf = (
        add_scores(population(spark, sample_dir).scaled())
        .toPandas()
        .set_index("wallet")
    )
    is_borrower = wallets_pdf.raw_borrows_usd >= 1e-9
    non_borrowers, borrowers = (
        wallets_pdf[mask].sort_index()[[*BEHAVIOUR_FEATURES]]
        for mask in (~is_borrower, is_borrower)
    )
    distances = np.linalg.norm(
        non_borrowers.to_numpy()[:, None] - borrowers.to_numpy(), axis=2
    )

    peers_pdf = (
        comparable_borrowers(spark, sample_dir)
        .toPandas()
        .sort_values(["wallet", "place"])
    )

    np.testing.assert_allclose(
        peers_pdf.distance, np.sort(distances)[:, :10].ravel(), atol=1e-7
    )
    assert not peers_pdf.duplicated(["wallet", "peer"]).any()
    assert list(peers_pdf.peer_score) == list(wallets_pdf.score[peers_pdf.peer])


def test_empty_input_returns_no_peers(spark, empty_dir):
    assert comparable_borrowers(spark, empty_dir).isEmpty()
