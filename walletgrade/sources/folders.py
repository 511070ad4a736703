"""List and read files in a drop folder.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and would
read every other file in full. This module lists all files, and tasks read only the JSON exports.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from walletgrade.sources.feeds import SCHEMAS
from walletgrade.storage.files import resolve_arrow_filesystem

_FILE_METADATA_FIELDS = {
    "file_name": pa.string(),
    "delivered_at": pa.timestamp("us", "UTC"),
}
LISTING_ARROW_SCHEMA = pa.schema(_FILE_METADATA_FIELDS | {"bytes": pa.int64()})
_DELIVERY_ARROW_SCHEMA = pa.schema(
    _FILE_METADATA_FIELDS | {"body": pa.string(), "oversized": pa.bool_()}
)
DELIVERY_SCHEMA = f"{SCHEMAS['chunk_files']}, oversized boolean"

# A single Spark value must be smaller than 2 GiB.
MAX_FILE_BYTES = 2**31 - 2**20
_TARGET_BYTES_PER_TASK = 64 * 2**20
_FILE_HASH_LENGTH = 16


def list_folder(uri: str) -> pa.Table:
    """Recursively list a folder, returning each file's relative path, modification time and size."""
    filesystem, root = resolve_arrow_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    files = [info for info in entries if info.is_file]
    columns = (
        [info.path[len(root) :].lstrip("/") for info in files],
        [info.mtime_ns // 1000 for info in files],
        [info.size for info in files],
    )
    return pa.table(list(columns), LISTING_ARROW_SCHEMA)


def compute_task_count(file_count: int, total_bytes: int, cores: int) -> int:
    """Return the number of read tasks for the given file count, total size and cores."""
    return max(
        1, min(file_count, max(cores, math.ceil(total_bytes / _TARGET_BYTES_PER_TASK)))
    )


def read_listed_files(
    uri: str, listing: pa.Table | pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one delivery record per file. Only a readable top-level ``*.json`` has a ``body``."""
    filesystem, root = resolve_arrow_filesystem(uri)
    for name, mtime, size in zip(
        *(listing[column].to_pylist() for column in LISTING_ARROW_SCHEMA.names)
    ):
        body, oversized = None, size > MAX_FILE_BYTES
        if name.endswith(".json") and "/" not in name and not oversized:
            try:
                with filesystem.open_input_stream(f"{root}/{name}") as file:
                    body = file.readall().decode()
            # Other errors may be transient, so let them fail the task and trigger a Spark retry.
            except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                body = None
        yield pa.record_batch(
            [[name], [mtime], [body], [oversized]], _DELIVERY_ARROW_SCHEMA
        )


def _hash_file_name(file_name: str) -> str:
    return hashlib.sha256(file_name.encode()).hexdigest()[:_FILE_HASH_LENGTH]


def _parse_offset_hashes(offset: dict) -> set[str]:
    return set(map("".join, batched(offset["files"], _FILE_HASH_LENGTH)))


class _FileArrivalStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the set of files in the folder, as truncated name hashes.

    A micro-batch is the set difference of two offsets, which makes replays deterministic.
    """

    def __init__(self, uri: str, cores: int) -> None:
        self.uri, self.cores = uri, cores

    def initialOffset(self) -> dict:
        return {"files": ""}

    def latestOffset(self) -> dict:
        names = list_folder(self.uri)["file_name"].to_pylist()
        return {"files": "".join(sorted(map(_hash_file_name, names)))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        listing = list_folder(self.uri)
        new_hashes = _parse_offset_hashes(end) - _parse_offset_hashes(start)
        new_files = [
            file
            for file in listing.to_pylist()
            if _hash_file_name(file["file_name"]) in new_hashes
        ]
        task_count = compute_task_count(
            len(new_files), sum(file["bytes"] for file in new_files), self.cores
        )
        return [InputPartition(new_files[i::task_count]) for i in range(task_count)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return read_listed_files(
            self.uri, pa.Table.from_pylist(partition.value, LISTING_ARROW_SCHEMA)
        )


class DropFolderDataSource(DataSource):
    """Streaming source for new files in a folder, regardless of name, size or modification time."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return DELIVERY_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options["uri"], int(self.options["cores"]))
