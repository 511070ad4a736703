"""Data skew utilities that distribute hot keys across tasks in joins and window functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletgrade.session import get_max_group_rows
from walletgrade.storage.scratch import StagedTable, stage

# Maximum number of salt buckets or slices per table. This bounds the size of the hot-key and
# per-slice tables, so they are safe to broadcast.
MAX_SALT_BUCKETS = 100_000

# Maps an output column to its aggregate (``F.sum``, ``F.min`` or ``F.max``) and input SQL expression.
RunningAggregates = Mapping[str, tuple[Callable[[Column | str], Column], str]]


def max_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows per key that a single task may process, given ``total_rows``."""
    return max(get_max_group_rows(spark), math.ceil(total_rows / MAX_SALT_BUCKETS))


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], total_rows: int
) -> StagedTable | None:
    """Return the keys that exceed the per-task row limit, or ``None`` if there are none.

    ``pieces`` is the number of salt buckets each key needs. Fewer than ``MAX_SALT_BUCKETS`` keys
    can be hot, because each holds more than ``1 / MAX_SALT_BUCKETS`` of the rows.
    """
    row_limit = max_rows_per_task(frame.sparkSession, total_rows)
    if total_rows <= row_limit:
        return None
    hot_key_counts = (
        frame.groupBy(*keys)
        .agg(F.count("*").alias("key_rows"))
        .filter(F.col("key_rows") > row_limit)
        .withColumn("pieces", F.ceil(F.col("key_rows") / row_limit))
    )
    hot_keys = stage(hot_key_counts, "hot-keys")
    return hot_keys if hot_keys.rows else None


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: StagedTable,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys on the skewed side of a join and replicate the other side per salt value."""
    bucket_counts = F.broadcast(hot_keys.frame.select(*keys, "pieces"))
    num_buckets = F.coalesce("pieces", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*skewed_df.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        skewed_df.join(bucket_counts, list(keys), "left")
        .withColumn(salt_col, row_salt)
        .drop("pieces"),
        other_df.join(bucket_counts, list(keys), "left")
        .withColumn(salt_col, all_salts)
        .drop("pieces"),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_row_count: int,
) -> DataFrame:
    """Perform an inner, left or semi join, salting any hot keys in ``left``."""
    hot_keys = find_hot_keys(left, keys, left_row_count)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    left, right = salt_hot_keys(left, right, keys, hot_keys, "salt")
    return left.join(right, [*keys, "salt"], how).drop("salt")


def lookup_join(
    frame: DataFrame, lookup: StagedTable, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a skew join otherwise."""
    if lookup.rows <= get_max_group_rows(frame.sparkSession):
        return frame.join(F.broadcast(lookup.frame), list(keys), how)
    return skew_join(frame, lookup.frame, keys, how, frame.count())


@dataclass(frozen=True)
class Slices:
    """A DataFrame split into balanced range partitions, identified by a ``slice`` column."""

    frame: DataFrame
    count: int

    @classmethod
    def of(
        cls, frame: DataFrame, order: Sequence[Column | str], total_rows: int
    ) -> Slices:
        """Range-partition ``frame``. It is staged because Spark resamples the bounds on every run."""
        spark = frame.sparkSession
        min_slices = math.ceil(total_rows / max_rows_per_task(spark, total_rows))
        if min_slices <= 1:
            return cls(frame.withColumn("slice", F.lit(0)), 1)
        num_slices = min(
            MAX_SALT_BUCKETS, max(min_slices, 2 * spark.sparkContext.defaultParallelism)
        )
        partitioned = frame.repartitionByRange(num_slices, *order).withColumn(
            "slice", F.spark_partition_id()
        )
        return cls(stage(partitioned, "slices").frame, num_slices)

    def one_per_task(self) -> DataFrame:
        """Repartition so that slice ``i`` is partition ``i``, for per-slice window functions."""
        return self.frame.repartitionById(self.count, "slice")


def number_rows(
    frame: DataFrame, order: Sequence[Column | str], total_rows: int, output_col: str
) -> DataFrame:
    """Return the rows in order with a global 1-based row number, avoiding a single-partition sort."""
    slices = Slices.of(frame, order, total_rows)
    slice_row_number = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    numbered = slices.one_per_task().withColumn(
        output_col, slice_row_number.cast("long")
    )
    if slices.count > 1:
        row_offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
        offsets = (
            slices.frame.groupBy("slice")
            .count()
            .select("slice", row_offset.alias("offset"))
        )
        numbered = numbered.join(F.broadcast(offsets), "slice")
        numbered = numbered.withColumn(output_col, F.col(output_col) + F.col("offset"))
    return numbered.select(*frame.columns, output_col)


def running(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: RunningAggregates,
) -> DataFrame:
    """Add running aggregates per key, including the current row. ``order`` must have no ties."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return frame.withColumns(
        {
            name: agg_fn(F.expr(expr)).over(window)
            for name, (agg_fn, expr) in aggregates.items()
        }
    )


def running_in_slices(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: RunningAggregates,
    total_rows: int,
) -> DataFrame:
    """Compute ``running`` for hot keys by merging each slice with preceding slices' aggregates."""
    slices = Slices.of(frame, [*keys, *order], total_rows)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = (
        agg_fn(name).over(preceding_window).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    # Only a slice's first key can continue from an earlier slice, so this has at most one row per slice.
    prefix_aggs = (
        slices.frame.groupBy(*keys, "slice")
        .agg(
            *(
                agg_fn(F.expr(expr)).alias(name)
                for name, (agg_fn, expr) in aggregates.items()
            )
        )
        .withColumns(
            {
                "carried": F.struct(*prefix_exprs),
                "continues": F.count("*").over(preceding_window) > 0,
            }
        )
        .filter("continues")
        .select(*keys, "slice", "carried")
    )
    combiners = {
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
        F.min: F.least,
        F.max: F.greatest,
    }
    merged_cols = {
        name: combiners[agg_fn](F.col(name), F.col("carried")[name])
        for name, (agg_fn, _) in aggregates.items()
    }
    return (
        running(slices.one_per_task(), ["slice", *keys], order, aggregates)
        .join(F.broadcast(prefix_aggs), [*keys, "slice"], "left")
        .withColumns(merged_cols)
        .drop("slice", "carried")
    )
