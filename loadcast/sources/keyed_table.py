"""Merge-on-read upserts on plain Parquet.

A table is a sequence of versioned Parquet folders: a snapshot followed by change sets. Writes are append-only and
readers see only committed folders. As a result, an upsert's cost depends only on its own rows, a failed write loses
no data, and a DataFrame stays pinned to the version it was read from. Each table supports one writer at a time.

`tidy` limits table growth. It merges change sets, compacts them into the snapshot once they are large relative to it,
and deletes superseded folders. Merged rows are sorted by time, and compacted rows are partitioned by day.
"""

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadcast.functions.timegrid import (
    DAY,
    MICROSECOND,
    period_index,
    datetime_to_period_index,
)
from loadcast.operators.constraints import require_not_null, require_unique
from loadcast.operators.upsert import latest_per_key, upsert_series
from loadcast.schemas import LONG, nullable_fields, required_field_names
from loadcast.session import task_count
from loadcast.sources.folders import FolderManager, list_committed_folders, glob_paths

VERSION_COLUMN = "table_version"

# Spark does not use Parquet statistics on `timestamp_ntz` columns, so each timestamp is also stored as an integer.
_TIME_NUMBER_COLUMN = "table_time"
_DAY_NUMBER_COLUMN = "table_day"

# Folders with the same version sort in this order; each kind supersedes more data than the previous one.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_EMPTY_SNAPSHOT = "snapshot_empty"

# The `_SUCCESS` marker commits a folder. Small pages let a time filter skip most of a region's year of data.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.page.row.count.limit": "4096",
}

KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RetentionPolicy:
    """Controls when a table is compacted and how long superseded folders are retained for active readers.

    Once there are more than `max_change_sets` change sets, they are merged, or compacted into the snapshot if they
    reach `fold_share` of its row count. Superseded folders are retained for `grace` further merges or compactions.
    """

    max_change_sets: int = 8
    fold_share: float = 0.5
    grace: int = 1


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`. `time` names the key column that `between` uses for data skipping.

    Conflicts are resolved by last-write-wins, unless `precedence` is set: then the row with the highest values in
    those columns wins, regardless of write order. `changes_by_day` also partitions new change sets by the day of `time`.
    `varied` lists high-cardinality columns for which Parquet dictionary encoding is disabled, as it would slow writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str] = ()
    time: str | None = None
    changes_by_day: bool = False
    varied: Sequence[str] = ()

    def read(
        self, key_filter: KeyFilter | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Read the current rows. `key_filter` may filter on key columns and is applied before deduplication.

        If it keeps only certain days, pass their `period_index` values as `days` to prune the other partitions.
        """
        return self._resolve(self._current_folders(), key_filter, days).select(
            *self.schema.names
        )

    def read_between(
        self, start: datetime, end: datetime, key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the current rows from `start` to `end`, inclusive. See `read` for `key_filter`."""
        return self.read(
            lambda df: key_filter(df.filter(self.between(start, end))),
            _day_range(start, end),
        )

    def read_versioned(self) -> DataFrame:
        """Read the current rows, each with the `table_version` that wrote it."""
        return self._resolve(self._current_folders()).select(
            *self.schema.names, VERSION_COLUMN
        )

    @staticmethod
    def between(start: datetime, end: datetime) -> Column:
        """Build a time range predicate for stored rows, such as `upsert` output, that allows file and page skipping."""
        return col(_TIME_NUMBER_COLUMN).between(
            datetime_to_period_index(start, MICROSECOND),
            datetime_to_period_index(end, MICROSECOND),
        )

    def keys(
        self, since: datetime | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Return the stored keys, possibly with duplicates. Cheaper than `read` because it skips deduplication.

        Keys earlier than `since` are excluded, and partitions outside `days` may be pruned.
        """
        df = self._scan(
            self._current_folders(), _day_range(since, datetime.max) if since else days
        )
        return (df.filter(self.between(since, datetime.max)) if since else df).select(
            *self.key
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return _latest_version(self._current_folders())

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, populated from `df` or empty by default."""
        if not self.version():
            self.load(self._scan([]) if df is None else df)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must come from another table with the same key."""
        self._write(self._conform(df), _SNAPSHOT)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` and return its rows as stored.

        The write fails on a missing required field, or on duplicate keys unless `precedence` resolves them.
        """
        return self._write(self._settle(self._conform(df)), _CHANGES)

    def compact(self) -> None:
        """Compact the change sets into a new snapshot, so reads are plain scans. Safe to run alongside the writer."""
        folders = self._current_folders()
        if len(folders) > 1:
            self._add_folder(
                self._resolve(folders),
                _latest_version(folders),
                _SNAPSHOT,
                self._folds_by_day,
            )

    def tidy(self, retention: RetentionPolicy = RetentionPolicy()) -> None:
        """Merge or compact change sets and delete expired folders according to `retention`.

        Only folders written by this instance are deleted; those from earlier runs remain in `obsolete_folders`.
        Readers see the same rows throughout, so it is safe to interrupt and retry.
        """
        folders = self._current_folders()
        change_folders = [name for name in folders if _SNAPSHOT not in name]
        if len(folders) > 1 and len(change_folders) > retention.max_change_sets:
            self._condense(folders, change_folders, retention)
        self._own_folders.remove(
            _expired_folders(
                list_committed_folders(self.spark, self.path), retention.grace
            )
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded folders. Their owner may delete them once no job is reading them."""
        return [
            f"{self.path}/{name}"
            for name in _expired_folders(list_committed_folders(self.spark, self.path))
        ]

    def stored_rows(self) -> int:
        """Count the rows in all data files under the table path, including superseded ones."""
        return self._read_files(glob_paths(self.spark, f"{self.path}/*")).count()

    @cached_property
    def _own_folders(self) -> FolderManager:
        return FolderManager(self.spark, self.path)

    @property
    def _folds_by_day(self) -> bool:
        return self.time is not None

    @property
    def _write_options(self) -> dict[str, str]:
        # Parquet v2 delta-encodes steadily increasing timestamps.
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in (*self.varied, _TIME_NUMBER_COLUMN)
        }
        return (
            {
                **_WRITE_OPTIONS,
                **dictionary_options,
                "parquet.writer.version": "PARQUET_2_0",
            }
            if self.varied
            else _WRITE_OPTIONS
        )

    def _condense(
        self, folders: list[str], change_folders: list[str], retention: RetentionPolicy
    ) -> None:
        if (
            self._scan(change_folders).count()
            >= retention.fold_share
            * self._scan(folders[: -len(change_folders)]).count()
        ):
            self.compact()
        elif len(change_folders) > 1:
            self._merge(change_folders)

    def _merge(self, change_folders: list[str]) -> None:
        # Late writes touch nearly every day, so partitioning by day would make every reader open hundreds of small files.
        df = self._resolve(change_folders)
        if self._folds_by_day and not self.changes_by_day:
            df = df.sortWithinPartitions(_TIME_NUMBER_COLUMN)
        self._add_folder(
            df, _latest_version(change_folders), _MERGED, self.changes_by_day
        )

    def _settle(self, df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, self.key, self.precedence)
            if self.precedence
            else require_unique(df, self.key)
        )

    def _overlay(
        self, snapshot_df: DataFrame | None, changes_df: DataFrame, num_change_sets: int
    ) -> DataFrame:
        if num_change_sets > 1:
            changes_df = latest_per_key(
                changes_df, self.key, [*self.precedence, VERSION_COLUMN]
            )
        return (
            changes_df
            if snapshot_df is None
            else upsert_series(snapshot_df, changes_df, self.key, self.precedence)
        )

    def _resolve(
        self,
        folders: list[str],
        key_filter: KeyFilter | None = None,
        days: Container[int] | None = None,
    ) -> DataFrame:
        def scan(names: list[str]) -> DataFrame:
            return (
                key_filter(self._scan(names, days))
                if key_filter
                else self._scan(names, days)
            )

        if len(folders) <= 1:
            return scan(folders)
        if _SNAPSHOT in folders[0]:
            return self._overlay(scan(folders[:1]), scan(folders[1:]), len(folders) - 1)
        return self._overlay(None, scan(folders), len(folders))

    def _current_folders(self) -> list[str]:
        return [
            name
            for name in _active_folders(list_committed_folders(self.spark, self.path))
            if _EMPTY_SNAPSHOT not in name
        ]

    def _scan(
        self, folders: list[str], days: Container[int] | None = None
    ) -> DataFrame:
        paths = []
        for folder in (f"{self.path}/{name}" for name in folders):
            partition_paths = (
                []
                if days is None
                else glob_paths(self.spark, f"{folder}/{_DAY_NUMBER_COLUMN}=*")
            )
            paths += (
                [
                    path
                    for path in partition_paths
                    if int(path.rpartition("=")[2]) in days
                ]
                if partition_paths
                else [folder]
            )
        return self._read_files(paths)

    def _read_files(self, paths: list[str]) -> DataFrame:
        metadata_columns = (
            [VERSION_COLUMN, _TIME_NUMBER_COLUMN] if self.time else [VERSION_COLUMN]
        )
        file_schema = StructType(
            self.schema.fields + nullable_fields(LONG, *metadata_columns)
        )
        if not paths:
            return (
                self.spark.range(0)
                .select(
                    *[lit(None).cast(f.dataType).alias(f.name) for f in file_schema]
                )
                .limit(0)
            )
        return self.spark.read.schema(file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema, dropping extra columns and filling missing ones with null."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        casts = [
            f"CAST({quoted_names.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        ]
        return df.selectExpr(*casts)

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        version = self.version() + 1
        versioned_df = require_not_null(
            df, required_field_names(self.schema)
        ).withColumn(VERSION_COLUMN, lit(version).cast(LONG))
        if self.time:
            versioned_df = versioned_df.withColumn(
                _TIME_NUMBER_COLUMN, period_index(self.time, MICROSECOND)
            )
        return self._scan(
            [self._add_folder(versioned_df, version, kind, self.changes_by_day)]
        )

    def _add_folder(self, df: DataFrame, version: int, kind: str, by_day: bool) -> str:
        name = self._own_folders.add(f"{version:010d}-{kind}")
        writer = df.write
        if by_day:
            # Range partitioning by time produces few files per day while still splitting a heavily skewed day.
            repartitioned_df = df.repartitionByRange(
                task_count(self.spark), _TIME_NUMBER_COLUMN, *self.key
            )
            with_day_df = repartitioned_df.withColumn(
                _DAY_NUMBER_COLUMN, period_index(self.time, DAY)
            )
            writer = with_day_df.sortWithinPartitions(
                _DAY_NUMBER_COLUMN, _TIME_NUMBER_COLUMN
            ).write.partitionBy(_DAY_NUMBER_COLUMN)
        writer.options(**self._write_options).parquet(f"{self.path}/{name}")
        return name


class GroupedTable(KeyedTable):
    """A table whose `key` identifies a group of rows, such as a region's. An upsert replaces the whole group."""

    @property
    def _folds_by_day(self) -> bool:
        return False

    def _condense(
        self, folders: list[str], change_folders: list[str], retention: RetentionPolicy
    ) -> None:
        """Merge or compact. If the last write replaced every group, insert an empty snapshot before it to avoid a rewrite."""
        previous_keys, latest_keys = (
            self._scan(names).select(*self.key).distinct()
            for names in (folders[:-1], folders[-1:])
        )
        if previous_keys.join(latest_keys, list(self.key), "left_anti").isEmpty():
            self._add_folder(
                self._scan([]),
                _latest_version(folders[:-1]),
                _EMPTY_SNAPSHOT,
                by_day=False,
            )
        else:
            super()._condense(folders, change_folders, retention)

    def _settle(self, df: DataFrame) -> DataFrame:
        return df

    def _overlay(
        self, snapshot_df: DataFrame | None, changes_df: DataFrame, num_change_sets: int
    ) -> DataFrame:
        latest_versions = changes_df.groupBy(*self.key).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        if num_change_sets > 1:
            # Most writes replace every group, so filtering by version avoids reading non-key columns from most folders.
            active_versions = [
                version
                for (version,) in latest_versions.select(VERSION_COLUMN)
                .distinct()
                .collect()
            ]
            changes_df = changes_df.filter(
                col(VERSION_COLUMN).isin(active_versions)
            ).join(latest_versions, [*self.key, VERSION_COLUMN], "left_semi")
        return (
            changes_df
            if snapshot_df is None
            else snapshot_df.join(
                latest_versions, list(self.key), "left_anti"
            ).unionByName(changes_df)
        )


def _active_folders(folders: list[str]) -> list[str]:
    """From sorted committed folders, return the last snapshot, the last merge after it and any later change sets."""
    active = []
    for name in folders:
        if _CHANGES not in name:
            active = [
                earlier
                for earlier in active
                if _SNAPSHOT in earlier and _MERGED in name
            ]
        active.append(name)
    return active


def _expired_folders(folders: list[str], grace: int = 0) -> list[str]:
    """Return the folders that were already superseded before the last `grace` merges or snapshots."""
    cutoffs = [
        position for position, name in enumerate(folders) if _CHANGES not in name
    ] + [len(folders)]
    candidates = folders[: cutoffs[-1 - grace]] if grace < len(cutoffs) else []
    return sorted(set(candidates) - set(_active_folders(candidates)))


def _day_range(start: datetime, end: datetime) -> range:
    return range(
        datetime_to_period_index(start, DAY), datetime_to_period_index(end, DAY) + 1
    )


def _latest_version(folders: list[str]) -> int:
    return int(folders[-1].split("-")[0]) if folders else 0
