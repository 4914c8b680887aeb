"""Key lookups on the stored URL ledger, whose cost scales with the requested keys rather than the ledger's history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.operators.narrowing import RowKeyFilter, LookupKeys
from reeltrace.operators.skew import semi_join, broadcast_size_sql
from reeltrace.operators.worklists import WorkList, newest_day
from reeltrace.runtime import concurrently, materialize, materialize_with_metric, exprs
from reeltrace.schemas import ID_RANGE, URL_KEYS, URL_LEDGER
from reeltrace.sources.guides import (
    ANY_ROW_LOOKUP,
    LEDGER_KEYS,
    LedgerLookupKey,
    get_work_list_keys,
)
from reeltrace.sources.partitions import name_of
from reeltrace.sources.state import State


@dataclass(frozen=True)
class Ledger:
    """Read-only lookups on a state's snapshot of the ledger.

    Without the indexes from :meth:`State.keep_guides`, lookups return the same rows by scanning the table, and still
    pass only matching rows downstream.
    """

    state: State

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Return the ledger rows whose ``id`` appears in ``df``, reading only the matching id ranges."""
        ids = df.select("id").dropna().distinct()
        metrics_sql = f"struct({broadcast_size_sql(ids)}, min(id), max(id), collect_set({ID_RANGE}))"
        ids, (key_bytes, min_id, max_id, id_ranges) = materialize_with_metric(
            ids, metrics_sql
        )
        candidates = self._in_ranges(set(id_ranges)).where(
            f"id >= {literal(min_id)} AND id <= {literal(max_id)}"
        )
        return RowKeyFilter(ids, key_bytes).among(candidates)

    def last_id(self) -> int:
        """Return the maximum id, with a lower bound of 0."""
        last_range = max(
            (id_range for id_range in self._ranges().values() if id_range is not None),
            default=None,
        )
        return (
            self._in_ranges({last_range}).agg(F.expr("greatest(max(id), 0)")).first()[0]
        )

    def newest_day(self) -> date | None:
        """Return the latest feed day, reading only that day's partitions."""
        days = sorted(
            day for day in map(_get_partition_day, self._ranges()) if day[0].isdigit()
        )
        return newest_day(self.state.read(URL_LEDGER, days[-1:]))

    def last_changes(self) -> DataFrame:
        """Return an upper bound on ``updated_at`` per ``url_date``. With an index, no ledger partition is read."""
        if self.state.is_guided(URL_LEDGER):
            index_entries = self.state.find(
                URL_KEYS, self.state.spark.sql(f"SELECT {ANY_ROW_LOOKUP.hashed} AS key")
            )
            changes = index_entries.selectExpr("url_date", "last_change AS updated_at")
        else:
            changes = self.state.read(URL_LEDGER)
        return changes.groupBy("url_date").agg(*exprs("max(updated_at) AS updated_at"))

    def listed(self, *work_lists: WorkList) -> DataFrame:
        """Return the rows that match any of the work lists, without duplicates.

        Reads only the partitions within a list's days that have held a matching row since the last compaction.
        """
        partitions = concurrently(
            self.state.spark,
            *(partial(self._places_of, work_list) for work_list in work_lists),
        )
        return self.state.read(URL_LEDGER, set().union(*partitions)).where(
            " OR ".join(work_list.where for work_list in work_lists)
        )

    def find(
        self, key: LedgerLookupKey, key_values: DataFrame | LookupKeys
    ) -> DataFrame:
        """Return the ledger rows that exactly match any of ``key_values`` on the key columns. Nulls never match."""
        lookup_keys = LookupKeys.of(key_values, key.columns)
        partitions = (
            _collect_partitions(self._leads(key, lookup_keys))
            if self.state.is_guided(URL_LEDGER)
            else None
        )
        return self._read(key, lookup_keys, partitions)

    def find_first(
        self,
        key: LedgerLookupKey,
        key_values: DataFrame | LookupKeys,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Return the :meth:`find` match with the smallest id per key. ``columns`` must include the key and the id.

        Reads one partition per key, however many contain it. The others are read only if the indexed row's key has
        changed since the last compaction.
        """
        if not self.state.is_guided(URL_LEDGER):
            return _get_first_row_per_key(
                key, self.find(key, key_values).select(*columns)
            )
        lookup_keys = LookupKeys.of(key_values, key.columns)
        index_entries = materialize(self._leads(key, lookup_keys))
        earliest = index_entries.groupBy("key").agg(
            *exprs("min(id) AS id", f"min_by({URL_LEDGER.part}, id) AS place")
        )
        expected, (partitions, n_expected) = materialize_with_metric(
            earliest, "struct(collect_set(place), count(*))"
        )
        if not partitions:
            return URL_LEDGER.empty(self.state.spark)
        matches = _get_first_row_per_key(
            key, self._read(key, lookup_keys, partitions).select(*columns)
        ).selectExpr("*", f"{key.hashed} AS key")
        confirmed, n_confirmed = materialize_with_metric(
            matches.join(expected, ["key", "id"], "semi"), "count(*)"
        )
        if n_confirmed == n_expected:
            return confirmed.select(*matches.columns).drop("key")
        fallback_rows = self._read(
            key,
            lookup_keys,
            _collect_partitions(
                semi_join(index_entries, expected.join(confirmed, "key", "anti"), "key")
            ),
        )
        return _get_first_row_per_key(
            key, fallback_rows.select(*columns).unionByName(confirmed.drop("key"))
        )

    def _places_of(self, work_list: WorkList) -> list[str]:
        is_indexed = self.state.is_guided(URL_LEDGER)
        partitions = (
            _collect_partitions(
                self.state.find(
                    URL_KEYS, get_work_list_keys(self.state.spark, work_list)
                )
            )
            if is_indexed
            else self._ranges()
        )
        return [
            partition
            for partition in partitions
            if work_list.covers(_get_partition_day(partition))
        ]

    def _leads(self, key: LedgerLookupKey, lookup_keys: LookupKeys) -> DataFrame:
        index_entries = self.state.find(
            URL_KEYS, lookup_keys.keys.selectExpr(f"{key.hashed} AS key")
        )
        # The hash implies the kind, but the scan needs an explicit filter to skip the pages of other kinds.
        return index_entries.where(f"kind = {LEDGER_KEYS.index(key)}").select(
            "key", "url_date", "id"
        )

    def _read(
        self,
        key: LedgerLookupKey,
        lookup_keys: LookupKeys,
        partitions: list[str] | None,
    ) -> DataFrame:
        return lookup_keys.among(
            self.state.read(URL_LEDGER, partitions).where(key.where)
        )

    def _ranges(self) -> dict[str, int | None]:
        """Map each partition to its id range, or to None if it is named by day only and may contain any id."""
        names = filter(None, map(name_of, self.state.folders(URL_LEDGER)))
        return {
            name: int(name.partition("_")[2]) if "_" in name else None for name in names
        }

    def _in_ranges(self, id_ranges: set[int | None]) -> DataFrame:
        partitions = [
            name
            for name, id_range in self._ranges().items()
            if id_range is None or id_range in id_ranges
        ]
        return self.state.read(URL_LEDGER, partitions)


def _get_partition_day(place: str) -> str:
    return place.partition("_")[0]


def _collect_partitions(index_entries: DataFrame) -> list[str]:
    return [
        partition
        for (partition,) in index_entries.selectExpr(URL_LEDGER.part)
        .distinct()
        .collect()
    ]


def _get_first_row_per_key(key: LedgerLookupKey, df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*key.columns)
        .agg(*exprs("min_by(struct(*), id) AS first"))
        .select("first.*")
    )
