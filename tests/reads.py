"""Helpers for inspecting Spark's input and shuffle metrics."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_task_metric(spark: SparkSession, metric_name: str) -> int:
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return sources.head().metricRegistry().counter(metric_name).getCount()


def get_rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by a local session's tasks."""
    return _get_task_metric(spark, "recordsRead")


def get_rows_shuffled(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle rows written by a local session's tasks."""
    return _get_task_metric(spark, "shuffleRecordsWritten")
