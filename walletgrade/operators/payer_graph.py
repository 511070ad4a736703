"""Operations on the graph of addresses that repay each other's loans.

Shortest paths are computed with iterative joins. Each iteration is staged to truncate the lineage,
and its convergence metrics are collected during the write. Adjacency lists are never collected,
and the edges of high-degree vertices are salted to avoid skew.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.operators.cleaning import filter_complete_rows
from walletgrade.operators.skew import skew_join, find_hot_keys, salt_hot_keys
from walletgrade.storage.scratch import StagedTable, stage

# Prune leaves only while they exceed this fraction of the edges, which limits the iterations.
_PEELED_SHARE = 0.1
# Number of iterations between compactions of the accumulated distances into one table.
_PASSES_PER_MERGE = 8


def payer_links(ledger: DataFrame) -> StagedTable:
    """Stage the distinct undirected payer-wallet repayment edges as ``high`` and ``low``."""
    edges = (
        filter_complete_rows(ledger.filter("action_type = 'repay'"))
        .withColumn("payer", F.lower("payer"))
        .filter("payer != wallet AND payer != '' AND wallet != ''")
        .selectExpr("greatest(wallet, payer) AS high", "least(wallet, payer) AS low")
    )
    return stage(edges.distinct(), "links")


def describe_clusters(clusters: StagedTable, scores: DataFrame) -> DataFrame:
    """Return each linked address with its cluster's ID, size and lowest score."""
    members = clusters.frame.selectExpr(
        "high AS wallet", "low AS cluster_id"
    ).unionByName(
        clusters.frame.selectExpr("low AS wallet", "low AS cluster_id").distinct()
    )
    cluster_stats = (
        members.join(scores.select("wallet", "score"), "wallet", "left")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_size"), F.min("score").alias("lowest_score"))
    )
    enriched = skew_join(
        members, cluster_stats, ["cluster_id"], "inner", 2 * clusters.rows
    )
    return enriched.select("wallet", "cluster_id", "cluster_size", "lowest_score")


def nearest_sources(edges: StagedTable, sources: DataFrame) -> DataFrame:
    """Return each vertex's ``nearest`` source and its distance in ``hops``, null if unreachable.

    Ties are broken by the smallest source address, and path length is unbounded. Leaves are pruned
    first, since no shortest path passes through one. This can reduce their parents to degree-2
    chain vertices, and a contracted chain is traversed in a single iteration.
    """
    sources = stage(sources.select("wallet").distinct(), "sources").frame
    all_vertices = vertices = _stage_vertices(edges, sources)
    pruned_layers = []
    while vertices.measures["leaves"] > _PEELED_SHARE * edges.rows:
        is_inner_edge = "NOT (high_is_leaf OR low_is_leaf)"
        flagged = _with_endpoint_flags(edges, vertices.frame, "is_leaf")
        flagged = stage(flagged, "leaves", {"inner": f"count_if({is_inner_edge})"})
        pruned_layers.append(flagged)
        inner_edges = flagged.frame.filter(is_inner_edge).select("high", "low")
        edges = replace(flagged, frame=inner_edges, rows=flagged.measures["inner"])
        vertices = _stage_vertices(edges, sources)

    start = all_vertices.frame.filter("is_source").selectExpr(
        "wallet", "0L hops", "wallet nearest"
    )
    distances = _propagate_distances(start, _contract_chains(edges, vertices.frame))
    for layer in reversed(pruned_layers):
        leaves = layer.frame.filter("high_is_leaf != low_is_leaf").selectExpr(
            "if(high_is_leaf, high, low) AS leaf",
            "if(high_is_leaf, low, high) AS wallet",
        )
        leaf_distances = skew_join(leaves, distances, ["wallet"], "inner", layer.rows)
        leaf_distances = leaf_distances.selectExpr(
            "leaf AS wallet", "hops + 1 AS hops", "nearest"
        )
        distances = distances.union(stage(leaf_distances, "hops").frame)
    return all_vertices.frame.select("wallet").join(distances, "wallet", "left")


def _stage_vertices(edges: StagedTable, sources: DataFrame) -> StagedTable:
    vertices = (
        edges.frame.selectExpr("explode(array(high, low)) AS wallet")
        .groupBy("wallet")
        .agg(F.count("*").alias("degree"))
        .join(sources.withColumn("is_source", F.lit(True)), "wallet", "left")
        .fillna(False)
        .withColumn("is_leaf", F.expr("degree = 1 AND NOT is_source"))
        .withColumn("passes_on", F.expr("degree = 2 AND NOT is_source"))
    )
    return stage(vertices, "addresses", {"leaves": "count_if(is_leaf)"})


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    nearest = F.min(F.struct("hops", "nearest")).alias("best")
    return candidates.groupBy("wallet").agg(nearest).select("wallet", "best.*")


def _propagate_distances(start: DataFrame, routes: StagedTable) -> DataFrame:
    """Relax distances along routes until convergence, staging only each iteration's updates."""
    hot_keys = find_hot_keys(routes.frame, ["target"], routes.rows)
    distances = start
    frontier = start
    not_improved = (
        "old.wallet = new.wallet AND (old.hops, old.nearest) <= (new.hops, new.nearest)"
    )
    for iteration in count(1):
        sides = (routes.frame, frontier.withColumnRenamed("wallet", "target"))
        join_keys = ["target"]
        if hot_keys:
            sides = salt_hot_keys(*sides, join_keys, hot_keys, "salt")
            join_keys = ["target", "salt"]
        candidates = (
            sides[0]
            .join(sides[1], join_keys)
            .withColumn("hops", F.expr("hops + length"))
        )
        updates = (
            _select_nearest_source(candidates)
            .alias("new")
            .join(distances.alias("old"), F.expr(not_improved), "left_anti")
        )
        staged_updates = stage(updates, "frontier")
        if not staged_updates.rows:
            break
        distances = distances.union(staged_updates.frame)
        frontier = staged_updates.frame
        if iteration % _PASSES_PER_MERGE == 0:
            distances = stage(_select_nearest_source(distances), "hops").frame
    return _select_nearest_source(distances)


def _with_endpoint_flags(
    edges: StagedTable, vertices: DataFrame, flag: str
) -> DataFrame:
    """Join a vertex flag onto both edge endpoints, as ``high_<flag>`` and ``low_<flag>``."""
    flagged = edges.frame
    for endpoint in ("high", "low"):
        vertex_flags = vertices.selectExpr(
            f"wallet AS {endpoint}", f"{flag} AS {endpoint}_{flag}"
        )
        flagged = skew_join(flagged, vertex_flags, [endpoint], "inner", edges.rows)
    return flagged


def _single_link_routes(edges: StagedTable, vertices: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed routes of length 1."""
    flagged = _with_endpoint_flags(edges, vertices, "passes_on")
    route_structs = ", ".join(
        f"""({src} AS wallet, {src}_passes_on AS in_chain, {dst} AS exit,
            {dst} AS target, {src} AS entry, 1L AS length, {dst}_passes_on AS open)"""
        for src, dst in (("high", "low"), ("low", "high"))
    )
    return flagged.selectExpr(f"inline(array({route_structs}))")


def _contract_chains(edges: StagedTable, vertices: DataFrame) -> StagedTable:
    """Extend each edge to the next branch vertex, leaf or source using pointer doubling.

    A route leaves ``wallet`` through ``exit`` and reaches ``target`` from ``entry`` after
    ``length`` edges. It is ``open`` while its target is a non-source vertex of degree 2.
    """
    metrics = {"open": "count_if(open)"}
    routes = stage(_single_link_routes(edges, vertices), "routes", metrics)
    prev_open_count = None
    # Chains close at least one route per iteration. If none closes, only sourceless cycles remain.
    while routes.measures["open"] not in (0, prev_open_count):
        # Each chain vertex has exactly two outgoing routes, so this join has no hot keys.
        join_condition = "first.target = next.wallet AND first.entry != next.exit"
        doubled = (
            routes.frame.filter("open")
            .alias("first")
            .join(routes.frame.filter("in_chain").alias("next"), F.expr(join_condition))
            .selectExpr(
                "first.wallet",
                "first.in_chain",
                "first.exit",
                "next.target",
                "next.entry",
                "first.length + next.length AS length",
                "next.open",
            )
        )
        extended = stage(
            routes.frame.filter("NOT open").unionByName(doubled), "routes", metrics
        )
        routes.release()
        routes, prev_open_count = extended, routes.measures["open"]
    return routes
