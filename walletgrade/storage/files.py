"""File operations using the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark reports it for input files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow filesystem and path, for use in Python workers."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        entry.getPath().getName()
        for entry in filesystem.listStatus(hadoop_path, glob_filter)
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def publish_file_atomically(spark: SparkSession, finished: str, target: str) -> None:
    """Atomically rename ``finished`` to ``target``, overwriting any existing file."""
    filesystem, source = _resolve_hadoop_path(spark, finished)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context = file_context_class.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    context.rename(source, _resolve_hadoop_path(spark, target)[1], options)


class PrivateFolder:
    """A temporary folder with a unique random name. This library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)


def write_parquet(
    frame: DataFrame,
    folder: str,
    measures: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> dict[str, Any]:
    """Write a new Parquet folder and return its row count (``rows``) and the given SQL aggregates.

    The metrics are observed in the write stage, so they need no extra pass and retried tasks are
    not double-counted.
    """
    metric_exprs = {"rows": "count(*)", **(measures or {})}
    observation = Observation()
    observed = frame.observe(
        observation,
        *(F.expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items()),
    )
    observed.write.options(**options or {}).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return observation.get
