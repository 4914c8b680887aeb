"""The stored fingerprint index: entries bucketed by label, and their postings bucketed by feature.

A lookup reads the postings for its query features, then only the entries that share enough of them to match.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.operators.narrowing import LookupKeys, hash_bucket_sql
from reeltrace.operators.similarity import with_features
from reeltrace.operators.skew import with_join_hint, broadcast_size_sql
from reeltrace.runtime import materialize_with_metric
from reeltrace.schemas import FINGERPRINT_INDEX, POSTINGS, Table
from reeltrace.settings import MatchRule
from reeltrace.sources import files
from reeltrace.sources.state import Commit, State

# Missing postings are built once the index exceeds this many entries per lookup sample.
_ENTRIES_PER_SAMPLE = 10
# A lookup with more samples reads nearly every postings bucket, so it is worth counting the entries first.
_SMALL_SAMPLE_COUNT = 1_000


class IndexUnavailableError(RuntimeError):
    """The index was never stored or has missing files. This must not be mistaken for a lookup with no matches."""


@dataclass(frozen=True)
class StoredIndex:
    """The fingerprint index as seen in a state's current view."""

    state: State

    def entries(self) -> DataFrame:
        return self._read(FINGERPRINT_INDEX)

    def near(self, fingerprints_df: DataFrame, rule: MatchRule) -> DataFrame:
        """Return candidate entries: a superset of those that match any of the fingerprints.

        The input should be materialized rows with ``hashes`` or their ``features``. Postings cannot prune a lookup
        that is about as large as the index, so they are neither built nor read in that case.
        """
        n_samples = fingerprints_df.count()
        if n_samples > _SMALL_SAMPLE_COUNT or not self.state.is_guided(
            FINGERPRINT_INDEX
        ):
            entries_df = self.entries()
            if entries_df.count() <= _ENTRIES_PER_SAMPLE * n_samples or not n_samples:
                return entries_df if n_samples else entries_df.limit(0)
            self.state.keep_guides(FINGERPRINT_INDEX)
        query_features_df = with_features(fingerprints_df).selectExpr(
            "explode(features) AS feature"
        )
        overlap_counts_df = (
            self._find(POSTINGS, query_features_df).groupBy("entry", "size").count()
        )
        candidates_df = overlap_counts_df.where(
            f"100 * count >= {rule.entry_percent}L * size"
        ).select("entry")
        metrics_sql = f"struct({broadcast_size_sql(candidates_df)}, collect_set({hash_bucket_sql('entry')}))"
        candidates_df, (broadcast_size, buckets) = materialize_with_metric(
            candidates_df, metrics_sql
        )
        entries_df = self._read(FINGERPRINT_INDEX, buckets).where("label IS NOT NULL")
        return entries_df.join(
            with_join_hint(candidates_df, broadcast_size),
            F.expr("xxhash64(label) = entry"),
            "semi",
        )

    def register(
        self, commit: Commit, entries_df: DataFrame, registered_at: datetime
    ) -> None:
        """Upsert ``(label, hashes)`` rows. If a label already exists, merge the old and new hashes into one entry."""

        def upsert_entries() -> None:
            lookup_df = self._find(FINGERPRINT_INDEX, entries_df).selectExpr(
                "label", "hashes AS older"
            )
            upserts_df, (existing_df, n_existing) = entries_df, materialize_with_metric(
                lookup_df, "count(*)"
            )
            if n_existing:
                merged_hashes_sql = "array_union(hashes, array_compact(coalesce(older, array()))) AS hashes"
                upserts_df = entries_df.join(existing_df, "label", "left").selectExpr(
                    "label", merged_hashes_sql
                )
                commit.remove(FINGERPRINT_INDEX, existing_df)
            commit.append(
                FINGERPRINT_INDEX, with_registered_at(upserts_df, registered_at)
            )

        commit.require(upsert_entries)

    def _find(self, table: Table, keys_df: DataFrame) -> DataFrame:
        lookup_keys = LookupKeys(keys_df, *table.bucketed_by)
        return lookup_keys.among(self._read(table, lookup_keys.buckets))

    def _read(self, table: Table, buckets: Collection[str] | None = None) -> DataFrame:
        for folder in self.state.folders(table, buckets):
            if not files.size(folder):
                raise IndexUnavailableError(f"{folder} has lost its files")
        return self.state.read(table, buckets)


def with_registered_at(entries_df: DataFrame, registered_at: datetime) -> DataFrame:
    return entries_df.selectExpr(
        "label", "hashes", f"{literal(registered_at)} AS registered_at"
    )
