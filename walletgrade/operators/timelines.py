"""Skew-aware window operations over each wallet's time-ordered transactions.

A window partitioned by wallet sorts the wallet's whole history in one task. That is the cheapest
plan for most wallets but does not scale to bots, so hot wallets are first detected by row count.
Their histories are range-partitioned into slices; windows run within each slice, and one summary
row per slice propagates state to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from walletgrade.functions.times import utc_date
from walletgrade.operators.skew import Slices, find_hot_keys
from walletgrade.storage.scratch import StagedTable, stage


@dataclass(frozen=True)
class Timelines:
    """Transactions split by whether their wallet exceeds the per-task row limit."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_rows: int = 0

    @classmethod
    def of(cls, transactions: StagedTable) -> Timelines:
        """Detect hot wallets by row count and separate their transactions from the rest."""
        frame = transactions.frame
        hot_keys = find_hot_keys(frame, ["wallet"], transactions.rows)
        if hot_keys is None:
            return cls(frame)
        hot_wallets = F.broadcast(hot_keys.frame.select("wallet"))
        # The hot rows are read several times, so stage them to avoid repeating the semi join.
        staged_hot = stage(frame.join(hot_wallets, "wallet", "left_semi"), "hot-rows")
        return cls(
            frame.join(hot_wallets, "wallet", "left_anti"),
            staged_hot.frame,
            staged_hot.rows,
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_hot_columns(self, *columns: str) -> Timelines:
        """Select only ``columns`` from the hot rows to reduce shuffle size when slicing."""
        return (
            self if self.hot is None else replace(self, hot=self.hot.select(*columns))
        )

    def with_previous(self, *tie_breakers: str) -> Timelines:
        """Add lag columns per wallet, ordered by ``ts`` and the tie-breakers.

        Adds ``previous`` (the previous row's sort key) and ``gap_micros`` (the time since it), both
        null for a wallet's first row, and ``starts_day`` to flag the first row of a UTC date. The
        tie-breakers should make the sort key unique, so that rows sharing a timestamp can be sliced.
        """
        order = ["ts", *tie_breakers]
        sort_key = F.struct(*order)
        wallet_window = Window.partitionBy("wallet").orderBy(*order)
        ordinary = self.ordinary.withColumn(
            "previous", F.lag(sort_key).over(wallet_window)
        )
        if self.hot is None:
            return replace(self, ordinary=_with_gaps(ordinary))

        slices = Slices.of(self.hot, ["wallet", *order], self.hot_rows)
        slice_boundaries = (
            slices.frame.groupBy("wallet", "slice")
            .agg(F.max(sort_key).alias("last"))
            .select(
                "wallet",
                "slice",
                F.lag("last").over(_wallet_slice_window()).alias("carried"),
            )
        )
        slice_window = Window.partitionBy("wallet", "slice").orderBy(*order)
        hot = (
            slices.one_per_task()
            .withColumn("previous", F.lag(sort_key).over(slice_window))
            .join(F.broadcast(slice_boundaries), ["wallet", "slice"])
            .withColumn("previous", F.coalesce("previous", "carried"))
            .drop("slice", "carried")
        )
        return replace(self, ordinary=_with_gaps(ordinary), hot=_with_gaps(hot))

    def running_totals(self, amount_cols: Sequence[str]) -> DataFrame:
        """For each ``tx_hash``, sum the wallet's ``amount_cols`` up to and including its ``ts``."""
        id_cols = ["tx_hash", "wallet", "ts"]
        wallet_window = Window.partitionBy("wallet").orderBy("ts")
        ordinary = self.ordinary.select(
            *id_cols,
            *(F.sum(name).over(wallet_window).alias(name) for name in amount_cols),
        )
        if self.hot is None:
            return ordinary

        # Aggregate each timestamp's amounts into an extra row with a null hash, which sorts first.
        # All transactions at that timestamp then get the full total, even across slice boundaries.
        ts_totals = self.hot.groupBy("wallet", "ts").agg(
            *(F.sum(n).alias(n) for n in amount_cols)
        )
        combined = ts_totals.unionByName(
            self.hot.select(*id_cols), allowMissingColumns=True
        )
        slices = Slices.of(
            combined.fillna(0, list(amount_cols)),
            ["wallet", "ts", "tx_hash"],
            2 * self.hot_rows,
        )
        preceding_window = _wallet_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_sums = F.struct(
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in amount_cols
            )
        )
        slice_offsets = (
            slices.frame.groupBy("wallet", "slice")
            .agg(*(F.sum(name).alias(name) for name in amount_cols))
            .select("wallet", "slice", prefix_sums.alias("carried"))
        )
        slice_window = Window.partitionBy("wallet", "slice").orderBy("ts")
        hot = (
            slices.one_per_task()
            .withColumns({name: F.sum(name).over(slice_window) for name in amount_cols})
            .filter("tx_hash IS NOT NULL")
            .join(F.broadcast(slice_offsets), ["wallet", "slice"])
            .selectExpr(
                *id_cols,
                *(f"carried.{name} + {name} AS {name}" for name in amount_cols),
            )
        )
        return ordinary.unionByName(hot)


def _with_gaps(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {
            "gap_micros": F.expr("unix_micros(ts) - unix_micros(previous.ts)"),
            "starts_day": ~utc_date("ts").eqNullSafe(utc_date("previous.ts")),
        }
    )


def _wallet_slice_window() -> WindowSpec:
    return Window.partitionBy("wallet").orderBy("slice")
