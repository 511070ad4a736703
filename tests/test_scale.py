"""Tests for large-data and skew handling, and for the physical plans of critical queries."""

from __future__ import annotations

import re
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import at
from walletgrade.functions.times import MICROS_PER_HOUR
from walletgrade.operators import documents, features, sensitivity, skew, summaries
from walletgrade.operators.loan_matching import match_loans
from walletgrade.operators.quantiles import quantiles
from walletgrade.operators.ranking import top_cohort
from walletgrade.operators.timelines import Timelines
from walletgrade.plans.scoring import run_ranking
from walletgrade.queries.common import export_source, population, transactions
from walletgrade.session import create_local_dataframe
from walletgrade.sources.exports import read_exports
from walletgrade.sources.feeds import read_feed
from walletgrade.storage.tables import KeyedTable, Table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def wallets(spark, sample_dir):
    return population(spark, sample_dir)


def test_quantiles_are_exact_after_multiple_refinement_passes(splitting_spark):
    rng = np.random.default_rng(3)
    series = [
        rng.standard_cauchy(200_000) * 1e9,
        np.where(rng.random(30_000) < 0.6, 1.0, rng.random(30_000)),
        rng.choice([-0.0, 0.0, 1.0, 5e-324], 500),
        np.array([4.0]),
        np.array([]),
    ]
    rows = [
        (index, value)
        for index, values in enumerate(series)
        for value in values.tolist()
    ]
    df = create_local_dataframe(splitting_spark, rows, "series int, value double")
    levels = [Fraction(step, 99) for step in range(100)]

    actual = quantiles(
        df, dict(enumerate(map(len, series))), dict.fromkeys(range(5), levels)
    )

    assert actual[4] == {}
    for index, values in enumerate(map(np.sort, series[:4])):
        expected_lower = [values[int(level * (len(values) - 1))] for level in levels]
        assert [actual[index][level].lower for level in levels] == expected_lower
        expected = np.quantile(values, [float(level) for level in levels])
        assert [actual[index][level].value for level in levels] == pytest.approx(
            expected
        )


def test_hot_wallet_is_isolated_and_split_into_small_partitions(
    splitting_spark, awkward_dir
):
    history = features.stage_history(transactions(splitting_spark, awkward_dir))
    timelines = Timelines.of(history)
    partitioned_df = timelines.with_previous("tie").hot.withColumn(
        "task", F.spark_partition_id()
    )

    def max_group_size(df, key):
        return df.groupBy(key).count().agg(F.max("count")).first()[0]

    assert max_group_size(timelines.hot, "ts") > 60
    assert max_group_size(timelines.ordinary, "wallet") <= 20
    assert max_group_size(partitioned_df, "task") <= 20


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(splitting_spark, how):
    key_expr = "nullif(if(id % 3 = 0, 0, id % 50), 1) AS key"
    left = splitting_spark.range(300).selectExpr("id", key_expr)
    right = splitting_spark.range(60).selectExpr("id % 30 AS key", "id AS other")
    hot_keys = skew.find_hot_keys(left, ["key"], 300)
    assert hot_keys.frame.select("key", "pieces").collect() == [(0, 6)]
    salted_df = skew.skew_join(left, right, ["key"], how, 300)
    assert_same_rows(salted_df, left.join(right, "key", how))


def test_loan_matching_has_no_duplicates_when_both_sides_are_skewed(splitting_spark):
    def create_records_df(hours):
        rows = [
            (n, "0xbot", at("1970-01-01") + timedelta(hours=h))
            for n, h in enumerate(hours)
        ]
        return create_local_dataframe(
            splitting_spark, rows, "record_id long, wallet string, ts timestamp"
        )

    loan_hours = range(-800, 800, 16)
    liquidation_hours = range(-800, 1600, 20)
    matches_df = match_loans(
        create_records_df(loan_hours),
        create_records_df(liquidation_hours),
        720 * MICROS_PER_HOUR,
    )
    assert sorted(matches_df.collect()) == [
        (loan_id, liquidation_id, "0xbot", liquidation_hour - loan_hour)
        for loan_id, loan_hour in enumerate(loan_hours)
        for liquidation_id, liquidation_hour in enumerate(liquidation_hours)
        if 0 <= liquidation_hour - loan_hour <= 720
    ]


def test_ranking_is_written_in_rank_order_across_files(splitting_spark, tmp_path):
    scores = splitting_spark.range(500).selectExpr(
        "string(id) AS wallet", "id % 3 AS score"
    )
    run_ranking(scores, str(tmp_path))
    (data_dir,) = Table(splitting_spark, f"{tmp_path}/ranking").folders
    assert len(pq.ParquetDataset(data_dir).files) > 20
    assert pq.read_table(data_dir)["place"].to_pylist() == list(range(1, 501))


def test_action_matrix_handles_high_cardinality(
    splitting_spark, awkward_dir, monkeypatch
):
    clean_df = transactions(splitting_spark, awkward_dir)
    expected = summaries.action_totals(clean_df)
    monkeypatch.setattr(summaries, "FEW_ACTIONS", 2)
    assert_same_rows(summaries.action_totals(clean_df), expected)


def test_multi_pass_scenarios_match_single_pass(
    spark, wallets, sample_dir, monkeypatch
):
    components = sensitivity.stage_components(wallets.scores())
    weight_sets = read_feed(spark, sample_dir, "weight_sets")
    expected = sensitivity.scenario_leaderboards(components, weight_sets, 50)
    monkeypatch.setattr(sensitivity, "SCENARIOS_PER_PASS", 5)
    assert_same_rows(
        sensitivity.scenario_leaderboards(components, weight_sets, 50), expected
    )


def test_cleaning_uses_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(transactions(spark, sample_dir), "formatted")
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min_by" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(tx_hash\)", plan)
    assert "ingested_at" not in plan


def test_gaps_and_aggregates_share_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        features.base_features(features.stage_history(transactions(spark, sample_dir)))
    )
    assert plan.count("Exchange") == 1


def test_read_after_small_merge_does_not_shuffle(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = KeyedTable(session, str(tmp_path), ["id"])
    for df in (session.range(100_000), session.range(3)):
        table.merge(table.compare(df, matching=df))
    assert "hashpartitioning" not in plan_of(table.read())


def test_scoring_has_no_shuffle_join_or_python_udf(wallets, plan_of):
    plan = plan_of(wallets.scores())
    assert not re.search("Exchange|Join|Python", plan)


def test_score_filter_does_not_duplicate_binary_searches(wallets, plan_of):
    assert plan_of(wallets.scores().filter("score > 50")).count("aggregate(") == 10


def test_top_cohort_avoids_global_sort(wallets, plan_of):
    plan = plan_of(top_cohort(wallets.scores()))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        documents.scan_exports,
        documents.action_records,
        documents.bucket_report,
        documents.field_census,
    ],
)
def test_each_file_is_parsed_once(spark, sample_dir, plan_of, operator):
    plan = plan_of(operator(read_exports(spark, export_source(sample_dir))))
    assert plan.count("parseJson") == 1
