"""Behavioural wallet segmentation using k-means on the health, trust and risk component scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.arrays import constant
from walletgrade.functions.numbers import sql_double
from walletgrade.scorecard import BASE_WEIGHTS, COMPONENT_SCORES, COMPONENTS
from walletgrade.session import create_local_dataframe
from walletgrade.storage.scratch import StagedTable
from walletgrade.storage.tables import Table

SEGMENTS = 3
CENTRE_COLUMNS = tuple(f"centre_{name}" for name in COMPONENTS)

Point = tuple[float, ...]

_POINT = f"array({', '.join(COMPONENT_SCORES)})"
# Clustering has converged once at most this fraction of wallets would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005
_SEEDING_STEPS = 50
_SEED = 7


@dataclass(frozen=True)
class Segments:
    """Fitted cluster centres, indexed by segment ID."""

    centres: Sequence[Point]

    def assign(self, scores: DataFrame) -> DataFrame:
        """Assign wallets not seen during fitting to the ``segment`` with the nearest centre."""
        return scores.withColumn("segment", F.expr(_nearest_centre_sql(self.centres)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with the cluster centres."""
        schema = ", ".join(
            ["segment bigint", *(f"{name} double" for name in CENTRE_COLUMNS)]
        )
        rows = [(segment, *centre) for segment, centre in enumerate(self.centres)]
        Table(spark, path).replace(
            create_local_dataframe(spark, rows, schema).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segments:
        """Load the cluster centres saved at ``path``."""
        return cls(
            [tuple(row)[1:] for row in sorted(Table(spark, path).read().collect())]
        )


def segment_wallets(
    components: StagedTable, num_segments: int = SEGMENTS
) -> tuple[DataFrame, Segments]:
    """Cluster wallets into ``num_segments`` non-empty segments, or one per distinct point if fewer.

    Returns each wallet's segment and cluster centre, along with the fitted model. Segments are
    numbered from the least to the most creditworthy centre.
    """
    points = components.frame
    seeds, means = (
        _refine_centres(components, num_segments) if components.rows else ([], [])
    )
    weights = [BASE_WEIGHTS[name] for name in COMPONENTS]
    centre_scores = [
        sum(w * x for w, x in zip(weights, mean, strict=True)) for mean in means
    ]
    order = sorted(range(len(means)), key=centre_scores.__getitem__)
    segment_ids = constant(
        [order.index(cluster) for cluster in range(len(order))], "array<bigint>"
    )
    centres = [means[cluster] for cluster in order]
    centre = constant(centres, "array<array<double>>")[F.col("segment")]
    assignments = points.select(
        "wallet",
        F.get(segment_ids, F.expr(_nearest_centre_sql(seeds))).alias("segment"),
    )
    coordinates = {name: centre[axis] for axis, name in enumerate(CENTRE_COLUMNS)}
    return assignments.withColumns(coordinates), Segments(centres)


def _squared_distances_sql(centres: Sequence[Point]) -> str:
    def squared_distance_sql(centre: Point) -> str:
        axes = zip(COMPONENT_SCORES, centre, strict=True)
        deltas = (f"({name} - {sql_double(coordinate)})" for name, coordinate in axes)
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"array({', '.join(map(squared_distance_sql, centres)) or '0D'})"


def _nearest_centre_sql(centres: Sequence[Point]) -> str:
    return f"array_position({_squared_distances_sql(centres)}, array_min({_squared_distances_sql(centres)})) - 1"


def _fit_initial_centres(points: DataFrame, num_segments: int) -> list[Point]:
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=_SEEDING_STEPS, tol=1e-3, solver="row"
    )
    model = kmeans.fit(points.select(array_to_vector(F.expr(_POINT)).alias("features")))
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _refine_centres(
    components: StagedTable, num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Return converged seed centres and the exact means of the clusters assigned to them.

    Spark's k-means can leave a cluster empty or stop early. An empty cluster is replaced by
    splitting another at two of its points, and further Lloyd iterations run until convergence.
    Both steps reduce within-cluster variance, so the loop always terminates.
    """
    seeds = _fit_initial_centres(components.frame, num_segments)
    # Clamp to [min, max] so that the mean of identical points is exactly that point.
    mean_sql = ", ".join(
        f"least(greatest(avg({n}), min({n})), max({n}))" for n in COMPONENT_SCORES
    )
    agg_exprs = [
        f"array({mean_sql}) AS mean",
        f"min({_POINT}) AS first",
        f"max({_POINT}) AS last",
    ]
    while True:
        by_seed = components.frame.groupBy(
            F.expr(_nearest_centre_sql(seeds)).alias("seed")
        )
        clusters = sorted(by_seed.agg(*map(F.expr, agg_exprs)).collect())
        seeds = [seeds[cluster.seed] for cluster in clusters]
        means = [tuple(cluster.mean) for cluster in clusters]
        splittable = next(
            (cluster for cluster in clusters if cluster.first != cluster.last), None
        )
        if len(clusters) < num_segments and splittable:
            seeds[clusters.index(splittable)] = tuple(splittable.first)
            seeds.append(tuple(splittable.last))
        elif _reassigned_fraction(components, seeds, means) > _CONVERGENCE_TOLERANCE:
            seeds = means
        else:
            return seeds, means


def _reassigned_fraction(
    components: StagedTable, old_centres: Sequence[Point], new_centres: Sequence[Point]
) -> float:
    reassigned = components.frame.filter(
        f"{_nearest_centre_sql(old_centres)} != {_nearest_centre_sql(new_centres)}"
    )
    return reassigned.count() / components.rows
