"""Score history backfill, with one independently replaceable snapshot per date."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.times import within
from walletgrade.operators.features import stage_history
from walletgrade.operators.population import Population
from walletgrade.operators.scoring import SCORE_COLUMNS
from walletgrade.session import run_concurrently
from walletgrade.storage.scratch import scratch_scope
from walletgrade.storage.tables import Table

logger = logging.getLogger(__name__)

# Dates in the same batch share scans of the data. Limiting the batch size bounds both the fitted
# statistics held in memory and the work lost if the job is interrupted.
DATES_PER_PASS = 12


def snapshot_table(spark: SparkSession, output_dir: str, as_of: date) -> Table:
    """Return the snapshot table for ``as_of`` under ``output_dir``."""
    return Table(spark, f"{output_dir}/score_history/{as_of.isoformat()}")


def run_backfill(
    transactions: DataFrame,
    dates: Sequence[date],
    output_dir: str,
    redo: Collection[date] = (),
) -> DataFrame:
    """Score all wallets as of the start of each UTC date and return the score history.

    Each date uses only earlier transactions and is scaled independently. Dates that already have a
    snapshot are skipped unless they are in ``redo``, so rerunning resumes an interrupted backfill.
    """
    if not dates:
        raise ValueError("a backfill needs at least one date")
    spark = transactions.sparkSession
    snapshots = {day: snapshot_table(spark, output_dir, day) for day in sorted(dates)}
    pending_dates = [
        day for day, table in snapshots.items() if day in redo or not table.exists()
    ]
    logger.info("Scoring %d of %d dates", len(pending_dates), len(snapshots))

    def write_snapshot(day: date, population: Population) -> None:
        scores = population.scores().select(
            F.lit(day).alias("as_of"), "wallet", *SCORE_COLUMNS
        )
        snapshots[day].replace(scores)

    for start in range(0, len(pending_dates), DATES_PER_PASS):
        batch_dates = pending_dates[start : start + DATES_PER_PASS]
        with scratch_scope(spark):
            history = stage_history(
                transactions.filter(within("ts", None, batch_dates[-1]))
            )
            populations = zip(
                batch_dates, Population.at_dates(history, batch_dates), strict=True
            )
            run_concurrently(
                spark, *(partial(write_snapshot, *args) for args in populations)
            )
    return reduce(DataFrame.unionByName, (table.read() for table in snapshots.values()))
