"""Partitioning and bucketing of tables into Parquet folders, with partition pruning for reads and updates.

A ledger partition is named by its day and id range, and a bucket by the leading bits of a hash. An unpartitioned
("loose") folder has no partition name and may contain any row. These hold imported files and writes too small to split.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.sql import is_in
from reeltrace.operators.narrowing import (
    BUCKET_BITS,
    RowKeyFilter,
    LookupKeys,
    key_bucket_sql,
)
from reeltrace.operators.skew import materialize_with_join_hint, broadcast_size_sql
from reeltrace.runtime import materialize_with_metric, exprs
from reeltrace.schemas import Table
from reeltrace.sources import files

# A ledger up to this size, about one full partition, does not benefit from partitioning.
SMALL_LEDGER_BYTES = 16 * 1024 * 1024

# Writes skip the shuffle if that produces at most this many files per partition, on average,
_FILES_PER_PARTITION = 3
# or bucket files of at least this size.
_MIN_FILE_BYTES = 512 * 1024

# Snappy can't compress hex digests, while Zstandard's fastest level halves their size.
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_TASK_ID_SQL = "spark_partition_id() AS _task"
_IS_CLUSTERED_SQL = f"approx_count_distinct(xxhash64(_task, part)) <= {_FILES_PER_PARTITION} * approx_count_distinct(part)"
_MANAGED_FOLDER_PATTERN = r"/tables/(\w+-[0-9a-f]{32}(?:/part=([^/]+))?)"


def name_of(folder: str) -> str | None:
    """Return a folder's partition name, or None if it is unpartitioned."""
    return _parse_managed_folder(folder)[1]


def prune_folders(
    folders: Collection[str], partitions: Collection[object]
) -> list[str]:
    """Return the folders that may contain rows of the given partitions, days or buckets."""
    names = [name_of(folder) for folder in folders]
    requested = set(map(str, partitions)) if any(names) else set()
    covering = {
        prefix
        for partition in requested
        for prefix in _get_covering_partitions(partition)
    }
    return [
        folder
        for folder, name in zip(folders, names)
        if name is None
        or name in covering
        or not requested.isdisjoint(_get_covering_partitions(name))
    ]


@dataclass(frozen=True)
class TableStorage:
    """Reads and writes one table's folders under ``root``. Every write creates new folders."""

    spark: SparkSession
    root: str
    table: Table

    def read(self, folders: Collection[str]) -> DataFrame:
        return (
            self.table.read(self.spark, *folders)
            if folders
            else self.table.empty(self.spark)
        )

    def write(self, df: DataFrame) -> list[str]:
        """Write ``df`` and return the non-empty output folders. The bucket count grows with the data size."""
        table, df = self.table, self.table.conform(df)
        if table.part:
            return self.write_parts(self.with_part(df).hint("rebalance", "part"))
        unpartitioned_folders = self.write_loose(df)
        n_bytes = (
            sum(map(files.size, unpartitioned_folders)) if table.bucketed_by else 0
        )
        if n_bytes < table.bucket_bytes:
            return unpartitioned_folders
        staged_df = self.read(unpartitioned_folders)
        bucket_folders = self.write_sized(
            staged_df, n_bytes, staged_df.rdd.getNumPartitions()
        )
        files.delete_new_folder(*unpartitioned_folders)
        return bucket_folders

    def write_sized(self, df: DataFrame, n_bytes: int, n_tasks: int) -> list[str]:
        """Like :meth:`write`, for a bucketed table with about ``n_bytes`` of input spread over ``n_tasks`` tasks.

        Rows are written directly to their buckets, avoiding an extra write and read just to measure their size.
        """
        table = self.table
        if n_bytes < table.bucket_bytes:
            return self.write(df)
        bucket_bits = min((n_bytes // table.bucket_bytes).bit_length(), BUCKET_BITS)
        bucketed_df = table.conform(df).withColumn(
            "part", F.expr(key_bucket_sql(table.bucketed_by, bucket_bits, table.stride))
        )
        if n_bytes < _MIN_FILE_BYTES * 2**bucket_bits * n_tasks:
            bucketed_df = bucketed_df.hint("rebalance", "part")
        return self.write_parts(
            bucketed_df.sortWithinPartitions(
                "part", *table.sorted_by, *table.bucketed_by
            )
        )

    def copy(self, folders: Collection[str]) -> list[str]:
        """Rewrite ``folders`` to new ones. Unpartitioned data that is already clustered is split without a shuffle."""
        if (
            self.table.part
            and not any(map(name_of, folders))
            and self.is_clustered(folders)
        ):
            return self.write_parts(self.with_part(self.read(folders)))
        return self.write(self.read(folders))

    def is_clustered(self, folders: Collection[str]) -> bool:
        """Return whether each partition's rows span only a few tasks, on average, when ``folders`` are scanned."""
        return (
            self.with_part(self.read(folders))
            .selectExpr("part", _TASK_ID_SQL)
            .agg(F.expr(_IS_CLUSTERED_SQL))
            .first()[0]
        )

    def with_part(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"coalesce(string({self.table.part}), 'none') AS part"
        )

    def write_parts(self, df: DataFrame) -> list[str]:
        self._writer(df).partitionBy("part").parquet(folder := self._new_folder())
        return [
            f"{folder}/{name}"
            for name, _ in files.list_folder(folder)
            if name.startswith("part=")
        ]

    def write_loose(self, df: DataFrame) -> list[str]:
        observation = Observation()
        self._writer(df.observe(observation, F.expr("count(*) AS n"))).parquet(
            folder := self._new_folder()
        )
        return [folder] if observation.get["n"] else []

    def without(
        self, folders: Collection[str], keys: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Delete ``keys`` from a bucketed table by copy-on-write. Return the affected folders and their replacements."""
        lookup_keys = LookupKeys.of(keys, self.table.bucketed_by, self.table.stride)
        regexp_args = rf"_metadata.file_path, r'{_MANAGED_FOLDER_PATTERN}/[^/]*\z'"
        candidates = prune_folders(folders, lookup_keys.buckets)
        if not (candidates and lookup_keys.buckets):
            return [], []
        keys_with_origin = self.read(candidates).selectExpr(
            *lookup_keys.columns, f"regexp_extract({regexp_args}, 1) AS origin"
        )
        origins = {
            origin
            for (origin,) in lookup_keys.among(keys_with_origin)
            .select("origin")
            .distinct()
            .collect()
        }
        old_folders = [
            folder
            for folder in candidates
            if _parse_managed_folder(folder)[0] in origins
        ]
        new_folders = []
        anti_join_args = (
            materialize_with_join_hint(lookup_keys.keys),
            list(lookup_keys.columns),
            "anti",
        )
        if bucket_folders := list(filter(name_of, old_folders)):
            bucketed_df = self.read(bucket_folders).selectExpr(
                "*", f"regexp_extract({regexp_args}, 2) AS part"
            )
            new_folders += self.write_parts(bucketed_df.join(*anti_join_args))
        if unpartitioned_folders := [
            folder for folder in old_folders if not name_of(folder)
        ]:
            new_folders += self.write(
                self.read(unpartitioned_folders).join(*anti_join_args)
            )
        return old_folders, new_folders

    def scattered(self, folders: list[str]) -> list[str]:
        """Select the folders to compact, skipping unfragmented partitions and a write much larger than the rest."""
        if self.table.part:
            folders_per_partition = Counter(map(name_of, folders))
            return [
                folder
                for folder in folders
                if None in folders_per_partition
                or folders_per_partition[name_of(folder)] > 1
            ]
        folders_per_write = Counter(
            folder.rpartition("/")[0] if name_of(folder) else folder
            for folder in folders
        )
        for largest_write, n_folders in folders_per_write.most_common(1):
            if n_folders > 2 * (len(folders) - n_folders):
                del folders_per_write[largest_write]
        to_compact = [
            folder
            for folder in folders
            if folder in folders_per_write
            or folder.rpartition("/")[0] in folders_per_write
        ]
        return to_compact if len(folders_per_write) > 1 else []

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**_ZSTD_OPTIONS) if self.table.bulky else df.write

    def _new_folder(self) -> str:
        return f"{self.root}/tables/{self.table.name}-{uuid.uuid4().hex}"


class PartitionUpdate:
    """A copy-on-write upsert of ``changed`` rows into a partitioned table, replacing ``old`` folders with ``new``."""

    def __init__(
        self, storage: TableStorage, folders: Collection[str], updates: DataFrame
    ):
        self._shelf = storage
        key_columns = storage.table.key
        updates_with_part = storage.with_part(
            storage.table.conform(updates)
        ).selectExpr("*", _TASK_ID_SQL)
        metrics_sql = f"struct({broadcast_size_sql(updates_with_part.select(*key_columns))}, collect_set(part), {_IS_CLUSTERED_SQL})"
        updates_with_part, (key_bytes, self.parts, self._is_clustered) = (
            materialize_with_metric(updates_with_part, metrics_sql)
        )
        self.changed = updates_with_part.drop("_task")
        self._keys = RowKeyFilter(self.changed.select(*key_columns), key_bytes)
        self.old, self.new, self._seen = [], [], prune_folders(folders, self.parts)

    def begin(self, folders: Collection[str]) -> bool:
        """Merge into the table's current ``folders``. Return False if a concurrent writer changed any of the same rows.

        This avoids rewriting folders that were replaced since the job started, as that work would be discarded.
        """
        if set(self._seen) - set(folders) and not self.catch_up(folders):
            return False
        self._merge(self._seen, self.changed)
        return True

    def catch_up(self, folders: Collection[str]) -> bool:
        """Re-merge only the partitions that concurrent writers replaced. Return False on a row-level conflict."""
        current = prune_folders(folders, self.parts)
        removed = set(self._seen) - set(current)
        added = set(current) - set(self._seen)
        if (removed or added) and self._differ(removed, added):
            return False
        self._seen, stale_partitions = current, {
            name_of(folder) for folder in removed.intersection(self.old)
        }
        if stale_partitions and set(map(name_of, self.old)) <= set(self.parts):
            self.old = [
                folder for folder in self.old if name_of(folder) not in stale_partitions
            ]
            self.new = [
                folder for folder in self.new if name_of(folder) not in stale_partitions
            ]
            self._merge(
                prune_folders(current, stale_partitions),
                self.changed.where(is_in("part", stale_partitions)),
            )
        elif stale_partitions:
            self.old, self.new = [], []
            self._merge(current, self.changed)
        return True

    def _merge(self, folders: list[str], updates: DataFrame) -> None:
        """Rewrite ``folders`` with ``updates`` applied. If the keys are broadcast, only unclustered rows are shuffled."""
        storage = self._shelf
        partitions = set(map(name_of, folders))
        unchanged_rows = storage.with_part(self._keys.others(storage.read(folders)))
        if partitions == {None} and sum(map(files.size, folders)) <= SMALL_LEDGER_BYTES:
            new_folders = storage.write_loose(
                updates.unionByName(unchanged_rows).drop("part")
            )
        elif self._keys.are_broadcast and (
            None not in partitions or storage.is_clustered(folders)
        ):
            clustered_updates = (
                updates if self._is_clustered else updates.hint("rebalance", "part")
            )
            new_folders = storage.write_parts(
                clustered_updates.unionByName(unchanged_rows)
            )
        else:
            new_folders = storage.write_parts(
                updates.unionByName(unchanged_rows).hint("rebalance", "part")
            )
        self.old, self.new = self.old + folders, self.new + new_folders

    def _differ(
        self, old_folders: Collection[str], new_folders: Collection[str]
    ) -> bool:
        old_rows, new_rows = (
            self._keys.among(self._shelf.read(folders)).selectExpr(
                "struct(*) AS row", f"{sign} AS sign"
            )
            for folders, sign in ((old_folders, -1), (new_folders, 1))
        )
        return (
            not old_rows.union(new_rows)
            .groupBy("row")
            .agg(*exprs("sum(sign) AS n"))
            .where("n != 0")
            .isEmpty()
        )


def _parse_managed_folder(folder: str) -> tuple[str, str | None]:
    match = re.search(rf"{_MANAGED_FOLDER_PATTERN}\Z", folder)
    return match.groups() if match else ("", None)


def _get_covering_partitions(name: str) -> list[str]:
    """Return a partition's name and those of its ancestors: its day, or the buckets with a shorter hash prefix."""
    return (
        [name[:end] for end in range(1, len(name) + 1)]
        if name[0] == "h"
        else [name, name.partition("_")[0]]
    )
