"""Narrow, bucketed secondary indexes: postings for the fingerprint index, key-to-partition mappings for the ledger.

A secondary index is append-only and is written in the same commit as its base table rows. It may therefore contain
stale entries, but never misses a row. Lookups read all results from the base table, and compaction drops stale entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.functions.statuses import IS_MATCHED, IS_OPEN, IS_OWNER
from reeltrace.operators.similarity import with_features
from reeltrace.operators.worklists import WorkList
from reeltrace.runtime import exprs
from reeltrace.schemas import (
    FINGERPRINT_INDEX,
    ID_RANGE,
    POSTINGS,
    URL_KEYS,
    URL_LEDGER,
    Table,
)


@dataclass(frozen=True)
class LedgerLookupKey:
    """Key columns for looking up the URL ledger rows that satisfy a predicate."""

    name: str
    columns: tuple[str, ...]
    where: str = "true"

    @property
    def hashed(self) -> str:
        """SQL expression for the key hash stored in ``URL_KEYS``; evaluates to null if any key column is null."""
        not_null_condition = (
            " AND ".join(f"{column} IS NOT NULL" for column in self.columns) or "true"
        )
        return f"IF({not_null_condition}, xxhash64({', '.join([literal(self.name), *self.columns])}), NULL)"


RECORD_LOOKUP = LedgerLookupKey("record", ("ad_idc",))
NAME_LOOKUP = LedgerLookupKey("name", ("file_name", "domain"))
DIGEST_LOOKUP = LedgerLookupKey("digest", ("file_md5",))
LABEL_LOOKUP = LedgerLookupKey("label", ("match_meta",))
ANY_OWNER_LOOKUP = LedgerLookupKey("any owner", NAME_LOOKUP.columns, IS_OWNER)
ANY_DONOR_LOOKUP = LedgerLookupKey("any donor", DIGEST_LOOKUP.columns, IS_MATCHED)
# Streaming workers track the owners and donors they create in their own tables.
OWNER_LOOKUP = LedgerLookupKey(
    "owner", NAME_LOOKUP.columns, f"{IS_OWNER} AND file_from_stream IS NOT TRUE"
)
DONOR_LOOKUP = LedgerLookupKey(
    "donor", DIGEST_LOOKUP.columns, f"{IS_MATCHED} AND label_from_stream IS NOT TRUE"
)
STATUS_LOOKUP = LedgerLookupKey("status", ("status",), IS_OPEN)
# Out-of-scope rows stay in the new status indefinitely, so a lookup by status alone would match every partition.
STATUS_IN_SCOPE_LOOKUP = LedgerLookupKey(
    "status in scope", ("status", "domain"), f"{IS_OPEN} AND is_valid_url"
)
# Every partition is indexed under this key, along with its last update time.
ANY_ROW_LOOKUP = LedgerLookupKey("any row", ())

LEDGER_KEYS = (
    RECORD_LOOKUP,
    NAME_LOOKUP,
    DIGEST_LOOKUP,
    LABEL_LOOKUP,
    ANY_OWNER_LOOKUP,
    ANY_DONOR_LOOKUP,
    OWNER_LOOKUP,
    DONOR_LOOKUP,
    STATUS_LOOKUP,
    STATUS_IN_SCOPE_LOOKUP,
    ANY_ROW_LOOKUP,
)


@dataclass(frozen=True)
class SecondaryIndex:
    """A secondary index table and the function that derives its rows from the base table.

    A stored index built for different ``keys`` would be incomplete, so it is treated as missing.
    """

    table: Table
    derive: Callable[[DataFrame], DataFrame]
    keys: str


def key_places(ledger: DataFrame) -> DataFrame:
    """Return one row per lookup key and partition, regardless of how many ledger rows share the key.

    ``url_date`` and the group's minimum ``id`` identify the partition. ``kind`` is a position in ``LEDGER_KEYS``.
    """
    key_exprs = ", ".join(f"IF({key.where}, {key.hashed}, NULL)" for key in LEDGER_KEYS)
    exploded_df = ledger.selectExpr(
        f"posexplode(array({key_exprs})) AS (kind, key)", "url_date", "id", "updated_at"
    )
    grouped = exploded_df.where("key IS NOT NULL").groupBy(
        "key", "kind", "url_date", F.expr(f"{ID_RANGE} AS id_range")
    )
    agg_exprs = exprs(
        "min(id) AS id",
        f"max(IF(key = {ANY_ROW_LOOKUP.hashed}, updated_at, NULL)) AS last_change",
    )
    return grouped.agg(*agg_exprs).drop("id_range")


def get_work_list_keys(spark: SparkSession, work: WorkList) -> DataFrame:
    """Return each ``key`` under which :func:`key_places` indexes the rows of a work list."""
    values_df = spark.range(1, numPartitions=1)
    lookup_key = STATUS_LOOKUP if work.publishers is None else STATUS_IN_SCOPE_LOOKUP
    for column, allowed_values in zip(
        lookup_key.columns, (work.statuses, work.publishers)
    ):
        values_df = values_df.withColumn(
            column, F.explode(F.lit(list(allowed_values)).cast("ARRAY<STRING>"))
        )
    return values_df.selectExpr(f"{lookup_key.hashed} AS key")


def postings(index: DataFrame) -> DataFrame:
    """Return one row per feature of each index entry, with the entry's label hash and feature count."""
    entries_df = with_features(index.select("label", "hashes")).selectExpr(
        "*", "size(features) AS size"
    )
    return entries_df.selectExpr(
        "explode(features) AS feature", "xxhash64(label) AS entry", "size"
    )


SECONDARY_INDEXES = {
    URL_LEDGER.name: SecondaryIndex(
        URL_KEYS, key_places, "by kind: " + ", ".join(key.name for key in LEDGER_KEYS)
    ),
    FINGERPRINT_INDEX.name: SecondaryIndex(POSTINGS, postings, "feature, entry"),
}
