"""Read raw JSON exports from a drop folder as rows of ``file_name``, ``delivered_at`` and ``body``.

A source is a folder path, a ``.parquet`` path to a packed table (one row per file, with those three
columns), or a DataFrame with the same columns, such as a subset of files. Use a packed table for
archives with so many files that listing them is expensive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_batches, ship_package
from walletgrade.sources import folders
from walletgrade.sources.feeds import SCHEMAS, stream_parquet
from walletgrade.storage.files import get_qualified_uri, get_total_bytes

ExportSource = str | DataFrame

_MIN_SPLIT_BYTES = 4 * 2**20


def list_exports(spark: SparkSession, source: ExportSource) -> DataFrame:
    """List file names, delivery times and (for folders only) ``bytes``, without reading contents."""
    if _is_folder(source):
        return spark.createDataFrame(
            folders.list_folder(get_qualified_uri(spark, source))
        )
    return _read_packed_exports(spark, source).selectExpr(
        "file_name", "delivered_at", "bigint(NULL) AS bytes"
    )


def read_exports(spark: SparkSession, source: ExportSource) -> DataFrame:
    """Read all delivered files, regardless of name, size or content."""
    if _is_folder(source):
        return read_selected_exports(source, list_exports(spark, source))
    return (
        source
        if isinstance(source, DataFrame)
        else _repartition_if_small(_read_packed_exports(spark, source), source)
    )


def read_selected_exports(source: ExportSource, listing_df: DataFrame) -> DataFrame:
    """Read the files listed in ``listing_df``.

    For a folder, only those files are read. A table is scanned from the earliest listed
    ``delivered_at`` onwards and semi-joined to the listing.
    """
    spark = listing_df.sparkSession
    file_count, total_bytes, min_delivered_micros = listing_df.selectExpr(
        "count(*)",
        "coalesce(sum(bytes), 0)",
        "coalesce(unix_micros(min(delivered_at)), 0)",
    ).first()
    if not _is_folder(source):
        time_filter = F.col("delivered_at") >= F.timestamp_micros(
            F.lit(min_delivered_micros)
        )
        return (
            read_exports(spark, source)
            .filter(time_filter)
            .join(listing_df, "file_name", "left_semi")
        )
    uri = get_qualified_uri(spark, source)
    num_partitions = folders.compute_task_count(
        file_count, total_bytes, spark.sparkContext.defaultParallelism
    )
    return map_batches(
        listing_df.repartition(num_partitions, "file_name"),
        lambda batches: (
            file for batch in batches for file in folders.read_listed_files(uri, batch)
        ),
        folders.DELIVERY_SCHEMA,
    )


def stream_exports(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_exports`` as files arrive.

    ``files_per_batch`` limits the Parquet files per micro-batch for a packed table. For a folder,
    each micro-batch reads all new files, so a file must be fully written before it is renamed to
    ``.json``.
    """
    if not _is_folder(source):
        packed_df = stream_parquet(
            spark, source, SCHEMAS["chunk_files"], files_per_batch
        )
        return _repartition_if_small(packed_df, source)
    ship_package(spark)
    spark.dataSource.register(folders.DropFolderDataSource)
    # Without this, an availableNow query would stop after replaying an uncommitted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    options = {
        "uri": get_qualified_uri(spark, source),
        "cores": spark.sparkContext.defaultParallelism,
    }
    return spark.readStream.format(folders.DropFolderDataSource.name()).load(**options)


def _read_packed_exports(spark: SparkSession, source: ExportSource) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS["chunk_files"]).parquet(source)


def _repartition_if_small(packed_df: DataFrame, source: str) -> DataFrame:
    """Repartition a table too small for one input split per core, to parallelise costly parsing."""
    num_cores = packed_df.sparkSession.sparkContext.defaultParallelism
    if get_total_bytes(packed_df.sparkSession, source) < num_cores * _MIN_SPLIT_BYTES:
        return packed_df.repartition(num_cores, "file_name")
    return packed_df


def _is_folder(source: ExportSource) -> bool:
    return isinstance(source, str) and not source.rstrip("/").endswith(".parquet")
