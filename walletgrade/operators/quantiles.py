"""Exact quantiles of many columns at once, for populations of any size.

Spark's ``percentile`` collects every distinct value of a column in one task. This module uses a
sketch only to choose cut points. Exact counts between the cuts identify the cell containing each
requested rank, and only those cells are refined recursively until they are small enough to sort.
Values equal to a cut are counted separately, so heavily repeated values need not be shuffled.

The input is in long format: ``series`` (an integer) and ``value`` (a non-null double).
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant, with_count_at_most
from walletgrade.session import create_local_dataframe, get_max_group_rows
from walletgrade.storage.scratch import stage

# An approximate quantile's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Cut point budget per pass across all series, and the minimum and maximum per series.
_CUT_BUDGET = 32_768
_FEWEST_CUTS, _MOST_CUTS = 7, 1023
# Multiplier on the per-task row limit when sorting single numbers instead of full rows.
_NUMBERS_PER_ROW = 5


class Rank(NamedTuple):
    """A zero-based position in the sorted values of one series."""

    series: int
    position: int


class _Cell(NamedTuple):
    series: int
    number: int
    size: int


class Quantile(NamedTuple):
    """A quantile, stored as its two neighbouring values and an interpolation weight."""

    lower: float
    upper: float
    weight: float

    @property
    def value(self) -> float:
        """The linearly interpolated value, exact when both neighbours are equal."""
        if self.lower == self.upper:
            return self.lower
        # Halving is exact, and keeps the difference of two huge values from overflowing.
        lower, upper = self.lower / 2, self.upper / 2
        return min(2 * (lower + self.weight * (upper - lower)), self.upper)

    def capped(self, cap: float) -> Quantile:
        """Return the same quantile of the capped series, relying on capping to preserve order."""
        return Quantile(min(self.lower, cap), min(self.upper, cap), self.weight)


def as_series(
    df: DataFrame, columns: Sequence[str], cohort_sql: str = "0"
) -> DataFrame:
    """Unpivot columns to long format, with series ID ``cohort * len(columns) + column index``."""
    values = ", ".join(f"double({column})" for column in columns)
    return (
        df.selectExpr(
            f"{cohort_sql} AS cohort", f"posexplode(array({values})) AS (column, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr(f"cohort * {len(columns)} + column AS series", "value")
    )


def quantiles(
    values: DataFrame,
    sizes: Mapping[int, int],
    levels: Mapping[int, Collection[Fraction]],
    approximate: bool = False,
) -> dict[int, dict[Fraction, Quantile]]:
    """Compute quantiles at ``levels`` for each non-empty series, given row counts in ``sizes``.

    With ``approximate`` this takes a single pass. Each neighbour then has a relative rank error of
    at most ``1 / SKETCH_ACCURACY``, and levels 0 and 1 stay exact. Infinite neighbours are clamped
    to the nearest finite double, so every quantile is finite.
    """
    positions = {
        (series, level): level * (sizes[series] - 1)
        for series, series_levels in levels.items()
        for level in series_levels
        if sizes[series]
    }
    ranks = {
        Rank(series, round_fn(position))
        for (series, _), position in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    rank_values = (
        (_approximate_rank_values if approximate else _select_rank_values)(
            values, sizes, ranks
        )
        if ranks
        else {}
    )
    result: dict[int, dict[Fraction, Quantile]] = {series: {} for series in levels}
    for (series, level), position in positions.items():
        lower = rank_values[series, math.floor(position)]
        upper = rank_values[series, math.ceil(position)]
        result[series][level] = Quantile(
            clamp_to_finite(lower), clamp_to_finite(upper), float(position % 1)
        )
    return result


def clamp_to_finite(value: float) -> float:
    """Clamp a value to the range of finite doubles."""
    return max(min(value, sys.float_info.max), -sys.float_info.max)


def _sketch_quantiles(
    values: DataFrame, levels: Sequence[float], accuracy: int
) -> DataFrame:
    percentiles = F.percentile_approx(
        "value", constant(levels, "array<double>"), accuracy
    )
    return values.groupBy("series").agg(
        percentiles.alias("points"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _approximate_rank_values(
    values: DataFrame, sizes: Mapping[int, int], ranks: Collection[Rank]
) -> dict[Rank, float]:
    level_by_rank = {rank: (rank.position + 0.5) / sizes[rank.series] for rank in ranks}
    levels = sorted(set(level_by_rank.values()))
    sketches = {
        row.series: row
        for row in _sketch_quantiles(values, levels, SKETCH_ACCURACY).collect()
    }
    rank_values = {}
    for rank, level in level_by_rank.items():
        sketch = sketches[rank.series]
        extrema = {0: sketch.least, sizes[rank.series] - 1: sketch.greatest}
        rank_values[rank] = extrema.get(
            rank.position, sketch.points[bisect_right(levels, level) - 1]
        )
    return rank_values


def _select_rank_values(
    values: DataFrame, sizes: Mapping[int, int], ranks: Collection[Rank]
) -> dict[Rank, float]:
    spark = values.sparkSession
    max_sort_rows = _NUMBERS_PER_ROW * get_max_group_rows(spark)
    if max(sizes.values()) <= max_sort_rows:
        return _select_by_sorting(values, sizes, ranks)

    cut_count = max(_FEWEST_CUTS, min(_MOST_CUTS, _CUT_BUDGET // len(sizes)))
    levels = [(cut + 1) / (cut_count + 1) for cut in range(cut_count)]
    sketches = _sketch_quantiles(values, levels, accuracy=4 * cut_count)
    cuts = {row.series: row.points for row in sketches.collect()}
    cells = _assign_cells(values, cuts, cut_count)
    locations = _locate_ranks(ranks, cells.groupBy("series", "cell").count().collect())
    rank_values = {
        rank: cuts[cell.series][cell.number // 2]
        for rank, (cell, _) in locations.items()
        if cell.number % 2
    }
    if len(rank_values) == len(ranks):
        return rank_values

    # Each cell containing an unresolved rank becomes a new series. There is at most one per rank,
    # so the mapping is small enough to broadcast.
    unresolved = {
        rank: location
        for rank, location in locations.items()
        if rank not in rank_values
    }
    series_by_cell = {
        cell: new_id
        for new_id, cell in enumerate({cell for cell, _ in unresolved.values()})
    }
    mapping_rows = [
        (cell.series, cell.number, new_id) for cell, new_id in series_by_cell.items()
    ]
    mapping_df = F.broadcast(
        create_local_dataframe(
            spark, mapping_rows, "series int, cell int, new_series int"
        )
    )
    candidates = cells.join(mapping_df, ["series", "cell"]).selectExpr(
        "new_series AS series", "value"
    )
    if any(cell.size > max_sort_rows for cell in series_by_cell):
        candidates = stage(candidates, "quantile-cells").frame
    new_sizes = {new_id: cell.size for cell, new_id in series_by_cell.items()}
    new_ranks = {
        rank: Rank(series_by_cell[cell], offset)
        for rank, (cell, offset) in unresolved.items()
    }
    refined_values = _select_rank_values(candidates, new_sizes, set(new_ranks.values()))
    return rank_values | {
        rank: refined_values[new_rank] for rank, new_rank in new_ranks.items()
    }


def _locate_ranks(
    ranks: Collection[Rank], counts: list[Row]
) -> dict[Rank, tuple[_Cell, int]]:
    """Map each rank to the cell that contains it and its offset within that cell."""
    cells: dict[int, list[_Cell]] = defaultdict(list)
    for row in sorted(counts):
        cells[row.series].append(_Cell(*row))
    starts = {
        series: list(accumulate((cell.size for cell in sorted_cells), initial=0))
        for series, sorted_cells in cells.items()
    }
    locations = {}
    for rank in ranks:
        index = bisect_right(starts[rank.series], rank.position) - 1
        locations[rank] = (
            cells[rank.series][index],
            rank.position - starts[rank.series][index],
        )
    return locations


def _assign_cells(
    values: DataFrame, cuts: Mapping[int, list[float]], cut_count: int
) -> DataFrame:
    """Bucket values into ordered cells: ``2i + 1`` is cut ``i``, ``2i`` the interval below it."""
    cuts_df = create_local_dataframe(
        values.sparkSession, cuts.items(), "series int, cuts array<double>"
    )
    with_cuts = values.join(F.broadcast(cuts_df), "series")
    return with_count_at_most(
        with_cuts, "reached", "cuts", "value", cut_count
    ).selectExpr(
        "series",
        "value",
        "2 * reached - if(get(cuts, reached - 1) = value, 1, 0) AS cell",
    )


def _select_by_sorting(
    values: DataFrame, sizes: Mapping[int, int], ranks: Collection[Rank]
) -> dict[Rank, float]:
    """Find each rank's value by sorting. The caller must ensure each series fits in one task."""
    spark = values.sparkSession
    ranks_df = F.broadcast(
        create_local_dataframe(spark, ranks, "series int, position int")
    )
    # The values compress so well that Spark would otherwise coalesce all series into one partition.
    num_partitions = min(len(sizes), 2 * spark.sparkContext.defaultParallelism)
    position = F.row_number().over(Window.partitionBy("series").orderBy("value")) - 1
    selected = (
        values.repartitionById(num_partitions, "series")
        .withColumn("position", position)
        .join(ranks_df, ["series", "position"])
    )
    return {Rank(row.series, row.position): row.value for row in selected.collect()}
