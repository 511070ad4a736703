"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized here as Parquet. This truncates lineage,
tolerates executor loss, enables column pruning on later reads, and gives Spark accurate size
statistics.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from walletgrade.storage.files import PrivateFolder, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[PrivateFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_process_folders: dict[str, PrivateFolder] = {}


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table, with its row count and the metrics observed on write."""

    frame: DataFrame
    rows: int
    measures: Mapping[str, Any]
    folder: PrivateFolder

    def release(self) -> None:
        """Delete the staged files early. ``frame`` cannot be read afterwards."""
        self.folder.remove()


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _remove_at_exit(folder: PrivateFolder) -> None:
    # If the JVM has already shut down, leave cleanup to the storage's retention policy.
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def create_process_folder(spark: SparkSession, label: str) -> PrivateFolder:
    """Return a new folder that is deleted at process exit, regardless of the active scope."""
    root = get_shared_root(spark)
    if root not in _process_folders:
        folder = _process_folders.setdefault(
            root, PrivateFolder(spark, root, "walletgrade")
        )
        atexit.register(functools.partial(_remove_at_exit, folder))
    return PrivateFolder(spark, _process_folders[root].path, label)


def create_scratch_folder(spark: SparkSession, label: str) -> PrivateFolder:
    """Return a new folder that is deleted when the enclosing ``scratch_scope`` or process exits."""
    scope = _current_scope.get()
    return (
        PrivateFolder(spark, scope.path, label)
        if scope
        else create_process_folder(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit. Publish results before the block ends."""
    folder = create_scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def stage(
    frame: DataFrame,
    label: str,
    measures: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> StagedTable:
    """Materialize a DataFrame as scratch Parquet files and return a table backed by them."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    metrics = write_parquet(frame, folder.path, measures, partition_by)
    return StagedTable(
        spark.read.schema(frame.schema).parquet(folder.path),
        metrics["rows"],
        metrics,
        folder,
    )
