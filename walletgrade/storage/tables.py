"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is committed with a small, versioned manifest. Readers use the
latest manifest, so they always see a complete snapshot, even if a job is interrupted. Replayed
batches are detected by batch ID. Nothing is ever deleted; data folders not listed in the latest
manifest are safe to expire. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletgrade.functions.key_filters import split_by_keys
from walletgrade.session import get_max_group_rows
from walletgrade.storage import files

RowFilter = Callable[[DataFrame], DataFrame]

# Folder count that triggers compaction of the small per-batch folders.
MAX_FOLDERS = 24
# Maximum number of lookup values to push down to the scan. More would touch most pages anyway.
MAX_SOUGHT_VALUES = 256


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    rows_by_folder: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    last_batch: int = -1
    previous_batch: int = -1


class _VersionedTable(ABC):
    _partition_by: Sequence[str] = ()
    _options: Mapping[str, str] | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifest = self._latest_manifest()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest.version > 0

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._manifest.last_batch

    @property
    def stored_rows(self) -> int:
        """The total row count of the current folders, including superseded rows."""
        return sum(self._manifest.rows_by_folder.values())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed. Batches are written in ascending order."""
        return batch_id <= self.last_batch

    @property
    def folders(self) -> list[str]:
        """The Parquet folders that make up the current version, oldest first."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return [f"{self.path}/{name}" for name in self._manifest.rows_by_folder]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _latest_manifest(self) -> _Manifest:
        """Find the latest manifest by binary search; streams write too many to list per batch."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(latest)))
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest.schema)

    def _commit(
        self,
        rows: DataFrame,
        retained_count: int,
        batch_id: int | None,
        measures: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Commit a version with the first ``retained_count`` folders plus a new one for ``rows``."""
        version = self._manifest.version + 1
        name = f"version={version:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{name}"
        output_rows = self._laid_out(rows)
        metrics = files.write_parquet(
            output_rows, folder, measures, self._partition_by, self._options
        )
        retained_folders = list(self._manifest.rows_by_folder.items())[:retained_count]
        manifest = _Manifest(
            version=version,
            rows_by_folder=dict([*retained_folders, (name, metrics["rows"])]),
            schema=rows.schema.jsonValue(),
            last_batch=self.last_batch if batch_id is None else batch_id,
            previous_batch=self.last_batch,
        )
        content = json.dumps(asdict(manifest)).encode()
        files.create_file(self.spark, self._manifest_path(version), content)
        self._manifest = manifest
        return metrics

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def _add_folder(self, rows: DataFrame, batch_id: int | None) -> None:
        sizes = list(self._manifest.rows_by_folder.values())
        if len(sizes) >= MAX_FOLDERS:
            # To avoid rewriting large folders, compact from the first one that is no larger than
            # all later folders combined.
            candidates = (
                i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
            )
            first = next(candidates, len(sizes) - 2)
            self._commit(self._as_one_folder(first), first, None)
        self._commit(rows, len(self._manifest.rows_by_folder), batch_id)

    @abstractmethod
    def _as_one_folder(self, first: int) -> DataFrame:
        """Return the compacted rows that replace all folders from index ``first`` onward."""


class Table(_VersionedTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.folders)

    def last_written(self) -> DataFrame:
        """Return the rows of the latest write."""
        return self._scan(self.folders[-1:])

    def written_earlier(self) -> DataFrame | None:
        """Return the rows from before the latest write, or ``None`` if that was the first."""
        return self._scan(self.folders[:-1]) if len(self.folders) > 1 else None

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        measures: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Overwrite the table with ``rows`` and return the row count and the given aggregates."""
        return self._commit(rows, 0, batch_id, measures)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(rows)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if not self.has_batch(batch_id):
            self._add_folder(rows, batch_id)

    def _as_one_folder(self, first: int) -> DataFrame:
        return self._scan(self.folders[first:])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(*folders)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    A merge writes only added and retracted rows instead of rewriting the table. These rows also
    serve as the change feed for downstream tables.

    Rows are range-partitioned and sorted by ``order`` (the key by default) and stored in small
    pages, so Parquet statistics let a small batch skip irrelevant pages.
    """

    _partition_by = ("change",)
    # Rows are mostly hexadecimal hashes and addresses, which the default codec cannot compress.
    _options = {"parquet.page.row.count.limit": "1000", "compression": "zstd"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.order = list(order or key)

    def read(
        self,
        row_filter: RowFilter | None = None,
        lookup_keys: DataFrame | None = None,
        latest: bool = True,
    ) -> DataFrame:
        """Read the current snapshot, applying ``row_filter`` before any shuffle.

        ``lookup_keys`` must contain every value of the first ``order`` column that the selected
        rows can have. A small set is pushed down for page skipping, and a very large set pre-filters
        the input to ``row_filter``. If ``latest`` is false, rows added by the latest merge are skipped.
        """
        predicate = self._one_of(lookup_keys)

        def apply_filters(rows: DataFrame) -> DataFrame:
            if predicate is None:
                rows = self._sieved(rows, lookup_keys)
            return rows if row_filter is None else row_filter(rows)

        return self._standing(
            self.folders, apply_filters, predicate or "true", latest
        ).drop("change")

    def follows(self, batch_id: int) -> bool:
        """Return whether the latest merge is the only change since ``batch_id``."""
        return self._manifest.previous_batch == batch_id

    def last_changes(self) -> DataFrame:
        """Return the latest merge's change feed, with ``change`` set to ``add`` or ``retract``."""
        return self._scan(self.folders[-1:]).drop("version")

    def compare(self, rows: DataFrame, matching: DataFrame | None = None) -> DataFrame:
        """Full outer join existing (``before``) and new (``after``) rows on the key.

        Either side can be null. ``matching`` restricts the existing rows to the given keys.
        """
        after = rows.select(*self.key, F.struct(*rows.columns).alias("after"))
        if not self.exists():
            null_struct = F.lit(None).cast(after.schema["after"].dataType)
            return after.select(null_struct.alias("before"), "after")
        row_filter = (
            None if matching is None else lambda df: df.join(matching, self.key, "semi")
        )
        existing_rows = self.read(row_filter, matching)
        before = existing_rows.select(
            *self.key, F.struct(*rows.columns).alias("before")
        )
        return before.join(after, self.key, "full").select("before", "after")

    def merge(
        self, row_pairs: DataFrame, batch_id: int | None = None, ranged: bool = False
    ) -> None:
        """Apply changes by retracting each ``before`` row and adding each ``after`` row.

        Set ``ranged`` to skip the shuffle if the input is still partitioned by ``in_ranges``.
        """
        changes = (
            row_pairs.selectExpr(
                "explode(map('retract', before, 'add', after)) AS (change, image)"
            )
            .filter("image IS NOT NULL")
            .select("image.*", "change")
        )
        self._add_folder(changes if ranged else self.in_ranges(changes), batch_id)

    def exchange(
        self, rows_to_retract: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Retract ``rows_to_retract`` and add ``rows`` without a join. Keys must remain unique."""
        retractions = rows_to_retract.withColumn("change", F.lit("retract"))
        changes = rows.withColumn("change", F.lit("add")).unionByName(retractions)
        self._add_folder(self.in_ranges(changes), batch_id)

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows by the table's sort columns."""
        return rows.repartitionByRange(*self.order)

    def mirror(self, source: KeyedTable, columns: Sequence[str]) -> None:
        """Sync ``columns`` from a source table with the same key, at most once per batch."""
        if self.has_batch(source.last_batch):
            return
        if self.exists() and source.follows(self.last_batch):
            changes = source.last_changes().select(*columns, "change")
            self._add_folder(self.in_ranges(changes), source.last_batch)
        else:
            row_pairs = self.compare(source.read().select(*columns))
            self.merge(row_pairs.filter("NOT before <=> after"), source.last_batch)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("change", *self.order)

    def _sieved(self, rows: DataFrame, lookup_keys: DataFrame | None) -> DataFrame:
        """Filter out most non-matching rows if neither side is small enough to broadcast."""
        column = self.order[0]
        row_threshold = get_max_group_rows(self.spark)
        if (
            lookup_keys is None
            or column not in lookup_keys.columns
            or self.stored_rows <= row_threshold
        ):
            return rows
        key_count = lookup_keys.count()
        return (
            split_by_keys(rows, lookup_keys, [column], key_count)[0]
            if key_count > row_threshold
            else rows
        )

    def _one_of(self, lookup_keys: DataFrame | None) -> str | None:
        """Build a SQL predicate for a small key set, using equalities for Parquet page skipping."""
        column = self.order[0]
        if lookup_keys is None or column not in lookup_keys.columns:
            return None
        values = lookup_keys.selectExpr(f"hex(string({column}))").take(
            MAX_SOUGHT_VALUES + 1
        )
        if len(values) > MAX_SOUGHT_VALUES:
            return None
        data_type = lookup_keys.schema[column].dataType.simpleString()
        conditions = [
            f"{column} = cast(string(X'{value}') AS {data_type})"
            for (value,) in set(values)
        ]
        return " OR ".join(conditions) or "false"

    def _standing(
        self,
        folders: Sequence[str],
        row_filter: RowFilter | None = None,
        predicate: str = "true",
        latest: bool = True,
    ) -> DataFrame:
        """Return the rows added in ``folders`` that no later folder in the list retracts."""
        added = self._scan(folders).filter("change = 'add'").filter(predicate)
        if not latest:
            added = added.filter(
                F.col("version") != folders[-1].rpartition("version=")[2]
            )
        if row_filter is not None:
            added = row_filter(added)
        # Read retractions by partition path so Spark can estimate their size. While they are
        # small, Spark broadcasts them and avoids shuffling the table.
        retraction_paths = [f"{folder}/change=retract" for folder in folders[1:]]
        if retraction_paths := [
            path for path in retraction_paths if files.exists(self.spark, path)
        ]:
            key_condition = " AND ".join(
                f"stored.{column} = later.{column}" for column in self.key
            )
            is_superseded = F.expr(
                f"{key_condition} AND stored.version < later.version"
            )
            retractions = self._scan(retraction_paths).filter(predicate).alias("later")
            added = added.alias("stored").join(retractions, is_superseded, "left_anti")
        return added.select(*self._schema().names)

    def _as_one_folder(self, first: int) -> DataFrame:
        live_rows = self._standing(self.folders[first:])
        if first == 0:
            return self.in_ranges(live_rows)
        # Preserve retractions, since they may apply to earlier folders that are not compacted.
        retractions = (
            self._scan(self.folders[first:])
            .filter("change = 'retract'")
            .drop("version")
        )
        return self.in_ranges(live_rows.unionByName(retractions))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema().add("version", "string"))
        return reader.option("basePath", self.path).parquet(*folders)
