"""Connected components of a graph stored as an edge list of ``high`` and smaller ``low`` nodes.

Each iteration is staged to truncate lineage, and its convergence metric is collected during the
write. Adjacency lists are never collected, and the edges of high-degree nodes are salted.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.operators.skew import skew_join
from walletgrade.storage.scratch import StagedTable, stage


def find_connected_components(links: StagedTable) -> StagedTable:
    """Return an edge from each node to its component's minimum node, excluding self-loops.

    Large-star and small-star steps alternate until neither changes an edge (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). In practice the number of iterations
    grows with the logarithm of a component's size rather than with its diameter, and the edge
    count never increases.
    """
    current, unchanged_steps = links, 0
    for step in cycle([_large_star, _small_star]):
        min_neighbours = current.frame.groupBy("high").agg(F.min("low").alias("lowest"))
        updated = stage(
            step(current, min_neighbours), "stars", {"moved": "count_if(moved)"}
        )
        if current is not links:
            current.release()
        current = updated
        unchanged_steps = 0 if updated.measures["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return current


def _large_star(links: StagedTable, lowest: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = lowest.withColumnRenamed("high", "low")
    return skew_join(
        links.frame, min_neighbours, ["low"], "left", links.rows
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(links: StagedTable, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(links.frame, lowest, ["high"], "inner", links.rows)
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
