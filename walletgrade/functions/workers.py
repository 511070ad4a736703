"""Helpers for running library code on Spark executors over bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from walletgrade.storage.files import create_file
from walletgrade.storage.scratch import create_process_folder

# Number of rows materialized as Python objects at a time.
SLICE_ROWS = 256

_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package so all executors, including replacements, can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{create_process_folder(spark, 'code').path}/{package_dir.name}-workers.zip"
        create_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_to.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples, converting ``slice_rows`` rows at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), slice_rows)
            for row in zip(
                *(c.to_pylist() for c in batch.slice(start, slice_rows).columns)
            )
        )
        for results in batched(func(rows), slice_rows):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a batch function (one result per string) as an Arrow UDF. Nulls become empty strings."""
    ship_package(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        slices = (
            texts[start : start + SLICE_ROWS]
            for start in range(0, len(texts), SLICE_ROWS)
        )
        results = [pa.array(func(chunk.to_pylist()), arrow_type) for chunk in slices]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    udf = F.arrow_udf(apply, data_type)
    return lambda text: udf(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode them."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))
