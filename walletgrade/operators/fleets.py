"""Detect fleets: groups of wallets that repeatedly perform the same action at the same time.

A wallet *matches* another's transaction if it has one with the same action and asset within a
minute of it; the ``shadow`` column holds the matching wallet. Two wallets are partners if each
matches at least half of the other's transactions, on enough distinct days. A fleet is a connected
component of the partner graph.

Wallets are joined only on the time buckets (``cell``) in which both are active. A spike, such as an
airdrop, puts thousands of unrelated wallets into one hot cell, so such cells are skipped during
candidate generation and only used for verification. This causes no false negatives: a wallet's
skipped events are never enough on their own to qualify a partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletgrade.functions.times import utc_date
from walletgrade.operators.components import find_connected_components
from walletgrade.operators.skew import skew_join, lookup_join
from walletgrade.storage.scratch import StagedTable, stage

_CELL_KEY = ["action_type", "asset", "cell"]
# Well below 50%, so a candidate must match 10% of a bot's transactions rather than just one.
_MAX_SKIPPED_SHARE = 0.4


def _build_time_coverage(events: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return the times each wallet matches per cell: up to ``until``, and from ``since`` onwards.

    The cell width equals the tolerance, so an event covers its own cell and part of each adjacent
    cell. Any number of a wallet's events in one cell therefore reduces to three rows.
    """
    coverage_expr = f"""inline(array(
        (cell AS cell, micros + {tolerance_micros} AS until, bigint(NULL) AS since),
        (cell + 1 AS cell, micros + {tolerance_micros} AS until, bigint(NULL) AS since),
        (cell - 1 AS cell, bigint(NULL) AS until, micros - {tolerance_micros} AS since)))"""
    return (
        events.selectExpr("wallet AS shadow", "action_type", "asset", coverage_expr)
        .groupBy("shadow", *_CELL_KEY)
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )


def _join_cooccurring_wallets(
    events: StagedTable, coverage: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return one row for each event and each other wallet that matches it."""
    joined = skew_join(events.frame, coverage, join_keys, "inner", events.rows)
    return joined.filter("shadow != wallet AND (micros <= until OR micros >= since)")


def _find_mutual_pairs(directed_pairs: DataFrame) -> DataFrame:
    """Return the (``wallet``, ``shadow``) pairs found in both directions as (``high``, ``low``)."""
    pairs = directed_pairs.selectExpr(
        "greatest(wallet, shadow) AS high", "least(wallet, shadow) AS low"
    )
    return pairs.groupBy("high", "low").count().filter("count = 2").drop("count")


def _drop_hot_cell_events(
    events: StagedTable, hot_cells: StagedTable, min_days: int
) -> StagedTable:
    """Drop each wallet's events in its hottest cells and record their count in ``skipped``.

    The dropped events are too few, or span too few days, to qualify a partner, so any partner
    must also match a remaining event.
    """
    with_density = lookup_join(events.frame, hot_cells, _CELL_KEY, "left")
    density_window = Window.partitionBy("wallet").orderBy(F.desc("crowding"))
    thresholds = (
        with_density.filter("crowding IS NOT NULL")
        .groupBy("wallet", "transactions", "crowding")
        .agg(F.count("*").alias("skipped"), F.count_distinct("day").alias("days"))
        .withColumns(
            {name: F.sum(name).over(density_window) for name in ("skipped", "days")}
        )
        .filter(f"skipped <= {_MAX_SKIPPED_SHARE} * transactions OR days < {min_days}")
        .groupBy("wallet")
        .agg(F.min("crowding").alias("cut"), F.max("skipped").alias("skipped"))
    )
    with_threshold = lookup_join(
        with_density, stage(thresholds, "cuts"), ["wallet"], "left"
    ).fillna(0, "skipped")
    return stage(
        with_threshold.filter("(crowding >= cut) IS NOT TRUE").drop("crowding", "cut"),
        "quiet",
    )


def _find_candidate_pairs(
    filtered_events: StagedTable, coverage: DataFrame
) -> StagedTable:
    """Return the (``wallet``, ``shadow``) pairs that could qualify if skipped events match too."""
    matches = _join_cooccurring_wallets(filtered_events, coverage, _CELL_KEY).groupBy(
        "wallet", "shadow", "transactions", "skipped"
    )
    pairs = _find_mutual_pairs(
        matches.count().filter("2 * (count + skipped) >= transactions")
    )
    return stage(
        pairs.selectExpr("stack(2, high, low, low, high) AS (wallet, shadow)"), "pairs"
    )


def _find_partner_pairs(
    events: StagedTable, tolerance_micros: int, min_days: int, max_crowd: int
) -> StagedTable:
    """Return one row per unordered pair of partner wallets."""
    coverage = stage(
        _build_time_coverage(events.frame, tolerance_micros), "presence"
    ).frame
    join_keys = _CELL_KEY
    hot_cells = coverage.groupBy(*_CELL_KEY).count().filter(F.col("count") > max_crowd)
    hot_cells = stage(
        hot_cells.select(*_CELL_KEY, F.ceil(F.log2("count")).alias("crowding")),
        "crowds",
    )
    if hot_cells.rows:
        candidates = _find_candidate_pairs(
            _drop_hot_cell_events(events, hot_cells, min_days), coverage
        )
        events = stage(
            lookup_join(events.frame, candidates, ["wallet"], "inner"), "to-verify"
        )
        join_keys = ["shadow", *_CELL_KEY]
    directed_pairs = (
        _join_cooccurring_wallets(events, coverage, join_keys)
        .groupBy("wallet", "shadow", "transactions")
        .agg(F.count("*").alias("shadowed"), F.count_distinct("day").alias("days"))
        .filter(f"2 * shadowed >= transactions AND days >= {min_days}")
    )
    return stage(_find_mutual_pairs(directed_pairs), "partners")


def find_fleets(
    transactions: DataFrame,
    tolerance_seconds: int = 60,
    min_days: int = 5,
    max_crowd: int = 256,
) -> DataFrame:
    """Return each wallet that has a partner, with its fleet's ID, size and total borrowing.

    The fleet ID is the smallest address in the fleet. A cell with more than ``max_crowd`` wallets
    is treated as hot, which affects performance but not the result.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    ts_micros = "unix_micros(ts)"
    bucketed = transactions.filter("wallet != ''").select(
        "wallet",
        "action_type",
        "asset",
        F.expr(f"{ts_micros} AS micros"),
        F.expr(
            f"({ts_micros} - pmod({ts_micros}, {tolerance_micros})) DIV {tolerance_micros} AS cell"
        ),
        utc_date("ts").alias("day"),
        F.expr("if(action_type = 'borrow', amount_usd, 0D) AS borrowed"),
    )
    bucketed = stage(bucketed, "timed").frame
    totals = bucketed.groupBy("wallet").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("day").alias("days"),
        F.sum("borrowed").alias("borrowed"),
    )
    eligible_wallets = stage(
        totals.filter(F.col("days") >= min_days).drop("days"), "regulars"
    )
    events = lookup_join(
        bucketed.drop("borrowed"), eligible_wallets, ["wallet"], "inner"
    ).drop("borrowed")
    edges = _find_partner_pairs(
        stage(events, "events"), tolerance_micros, min_days, max_crowd
    )

    components = find_connected_components(edges).frame.selectExpr(
        "high AS wallet", "low AS fleet_id"
    )
    members = (
        edges.frame.selectExpr("explode(array(high, low)) AS wallet")
        .groupBy("wallet")
        .agg(F.count("*").alias("partners"))
        .join(components, "wallet", "left")
        .join(eligible_wallets.frame, "wallet")
        .selectExpr(
            "wallet", "partners", "coalesce(fleet_id, wallet) AS fleet_id", "borrowed"
        )
    )
    members = stage(members, "members")
    fleets = members.frame.groupBy("fleet_id").agg(
        F.count("*").alias("fleet_size"), F.sum("borrowed").alias("fleet_borrowed_usd")
    )
    enriched = skew_join(members.frame, fleets, ["fleet_id"], "inner", members.rows)
    return enriched.select(
        "wallet", "partners", "fleet_id", "fleet_size", "fleet_borrowed_usd"
    )
