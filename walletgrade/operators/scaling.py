"""Quantile scaling, which maps every model feature to the range [0, 1]."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant, interval_index_sql
from walletgrade.operators.quantiles import as_series, quantiles
from walletgrade.session import create_local_dataframe
from walletgrade.storage.tables import Table

# A feature gets one knot for every ten wallets, within these limits.
WALLETS_PER_KNOT = 10
FEWEST_KNOTS, MOST_KNOTS = 2, 100

_INTERVAL_SCHEMA = (
    "struct<start: double, half_width: double, idx: double, at_start: double>"
)


def knot_levels(wallet_count: int) -> list[Fraction]:
    """Return the evenly spaced quantile levels of the knots for a population of this size."""
    if wallet_count == 0:
        return []
    knot_count = min(max(wallet_count // WALLETS_PER_KNOT, FEWEST_KNOTS), MOST_KNOTS)
    return [Fraction(index, knot_count - 1) for index in range(knot_count)]


@dataclass(frozen=True)
class QuantileScaler:
    """Scales each feature by linear interpolation between its quantile knots."""

    knots: Mapping[str, Sequence[float]]

    @property
    def is_fitted(self) -> bool:
        """Whether the scaler has any knots; false if fitted on an empty population."""
        return any(self.knots.values())

    @classmethod
    def fit(
        cls, features: DataFrame, columns: Sequence[str], approximate: bool = False
    ) -> QuantileScaler:
        """Fit on all rows, ignoring nulls. Materialise the input first; it is read repeatedly."""
        cleaned = features.selectExpr(
            *(f"{_nan_to_null_sql(name)} AS {name}" for name in columns)
        )
        wallet_count, *counts = cleaned.agg(
            F.count("*"), *map(F.count, columns)
        ).first()
        levels = dict.fromkeys(range(len(columns)), knot_levels(wallet_count))
        series_quantiles = quantiles(
            as_series(cleaned, columns), dict(enumerate(counts)), levels, approximate
        )
        return cls(
            {
                name: [q.value for q in series_quantiles[i].values()]
                for i, name in enumerate(columns)
            }
        )

    def transform(self, features: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<feature>_scaled`` for each column. This is a row-wise transformation.

        Values at or beyond the end knots map to 0 and 1. A value equal to repeated knots maps to
        the midpoint of their levels, other values are interpolated, and missing values map to null.
        """
        if unknown := [name for name in columns if name not in self.knots]:
            raise ValueError(f"the scaler was not fitted on {', '.join(unknown)}")
        intervals = [_pieces(self.knots[name]) for name in columns]
        starts = [
            [interval["start"] for interval in feature_intervals]
            for feature_intervals in intervals
        ]
        lookup_columns = {
            "_starts": constant(starts, "array<array<double>>"),
            "_pieces": constant(intervals, f"array<array<{_INTERVAL_SCHEMA}>>"),
        }
        interval_exprs = [
            f"get(_pieces[{i}], {interval_index_sql(f'_starts[{i}]', name, len(intervals[i]))}) AS _{name}"
            for i, name in enumerate(columns)
        ]
        scaled_sql = ", ".join(
            f"{_scaled_value_sql(name, f'_{name}', len(self.knots[name]))} AS {name}_scaled"
            for name in columns
        )
        # Emit the results through a one-row generator to block predicate pushdown on them.
        # Otherwise a filter on a score duplicates the lookups and can take minutes to plan.
        return (
            features.drop(*(f"{name}_scaled" for name in columns))
            .withColumns(lookup_columns)
            .selectExpr("*", *interval_exprs)
            .selectExpr("*", f"inline(array(struct({scaled_sql})))")
            .drop(*lookup_columns, *(f"_{name}" for name in columns))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature and knot."""
        rows = [
            (name, *knot)
            for name, knots in self.knots.items()
            for knot in enumerate(knots)
        ]
        return create_local_dataframe(
            spark, rows, "feature string, idx bigint, knot double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with the knots. Does nothing if the scaler is unfitted."""
        if self.is_fitted:
            Table(spark, path).replace(self.to_frame(spark).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantileScaler | None:
        """Load the scaler from ``path``, or return ``None`` if no save has completed there."""
        table = Table(spark, path)
        if not table.exists():
            return None
        knots = defaultdict(list)
        for row in sorted(table.read().collect()):
            knots[row.feature].append(row.knot)
        return cls(dict(knots))


def _pieces(knots: Sequence[float]) -> list[dict[str, float | None]]:
    """Build the interpolation intervals: one below the first knot and one starting at each knot.

    ``half_width`` is the distance to the next knot, halved to avoid overflow, and is null for the
    constant outer intervals. ``at_start`` is the scaled value of the knot itself.
    """
    intervals = [{"start": None, "half_width": None, "idx": 0, "at_start": 0.0}]
    last_idx = len(knots) - 1
    for idx, knot in enumerate(knots):
        if knot == knots[0] or idx == last_idx:
            at_start = float(knot != knots[0])
        else:
            at_start = (bisect_left(knots, knot) + idx) / (2 * last_idx)
        half_width = knots[idx + 1] / 2 - knot / 2 if idx < last_idx else None
        intervals.append(
            {"start": knot, "half_width": half_width, "idx": idx, "at_start": at_start}
        )
    return intervals


def _scaled_value_sql(column: str, interval: str, knot_count: int) -> str:
    """Build SQL for a feature's scaled value, given the interval that contains it."""
    if not knot_count:
        return "double(NULL)"
    fraction = f"coalesce(try_divide({column} / 2 - {interval}.start / 2, {interval}.half_width), 0D)"
    return f"""CASE
        WHEN {column} = {interval}.start THEN {interval}.at_start
        WHEN {_nan_to_null_sql(column)} IS NOT NULL THEN ({interval}.idx + {fraction}) / {knot_count - 1}
    END"""


def _nan_to_null_sql(column: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({column}), NULL)"
