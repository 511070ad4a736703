"""Shared helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletgrade.storage import files
from walletgrade.storage.scratch import StagedTable, scratch_scope, stage
from walletgrade.storage.tables import KeyedTable, Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table | KeyedTable,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from a checkpoint in the target ``table``.

    ``every`` is a trigger interval such as ``"1 minute"``. If it is ``None``, the query processes
    all available data and stops.
    """
    checkpoint_path = f"{table.path}/_checkpoints/{job_name}"
    # Batch IDs restart with a new checkpoint, so the table would mistake new batches for replays.
    if table.exists() and not files.exists(stream.sparkSession, checkpoint_path):
        raise FileExistsError(
            f"{table.path} was filled by another job; use a new output folder"
        )

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_in_scratch_scope)
        .option("checkpointLocation", checkpoint_path)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )


def start_stateful_query(
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[StagedTable, int], None],
    table: Table | KeyedTable,
    every: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query like ``start``, for a stream with keyed state.

    Unless overridden in the session config, state uses one RocksDB store per core. The partition
    count is fixed on the first run. Each batch is staged so that state is updated exactly once,
    even if ``process_batch`` reads the rows several times or skips a replayed batch.
    """

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(stage(batch_df, "batch"), batch_id)

    conf = stream.sparkSession.conf
    cores = stream.sparkSession.sparkContext.defaultParallelism
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER_CLASS,
        "spark.sql.shuffle.partitions": cores,
    }
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return start(job_name, stream, stage_and_process, table, every, output_mode)
    finally:
        # Restoring the session config is safe because the query keeps its own copy.
        for key in unset_keys:
            conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, this uses partial aggregation to reduce hot keys before the shuffle.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
