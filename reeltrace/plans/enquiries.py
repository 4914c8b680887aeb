"""Look up individual records in the current ledger to answer customer enquiries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import concurrently, materialize, exprs, spill
from reeltrace.sources.guides import (
    DIGEST_LOOKUP,
    LABEL_LOOKUP,
    NAME_LOOKUP,
    RECORD_LOOKUP,
    LedgerLookupKey,
)
from reeltrace.sources.ledger import Ledger

HISTORY_KEYS = (NAME_LOOKUP, DIGEST_LOOKUP, LABEL_LOOKUP)

_FIELDS = ("url_date", "status", "file_name", "domain", "file_md5", "match_meta")


def trace_records(ledger: Ledger, enquiries: DataFrame) -> DataFrame:
    """Return a ``found`` flag, the record's state and its history for each distinct non-empty ``ad_idc``.

    If several rows share an ``ad_idc``, the one with the lowest id is used. For each history key (name and publisher,
    digest, label), ``n_same_<key>`` counts the rows with the same value, including the record itself, and
    ``<key>_since`` is their earliest day. Null or empty values have no history. Only partitions that contain one of
    these values are read.
    """
    # Spark underestimates the size of parsed or exploded enquiries and would broadcast them. Spill for accurate stats.
    requested_keys = spill(_select_non_empty_keys(enquiries, RECORD_LOOKUP).distinct())
    found_df = ledger.find_first(RECORD_LOOKUP, requested_keys).selectExpr(
        "ad_idc", "true AS found", *_FIELDS
    )
    result_df = records = materialize(
        requested_keys.join(found_df, "ad_idc", "left").fillna({"found": False})
    )
    histories = concurrently(
        ledger.state.spark,
        *(partial(history, ledger, key, records) for key in HISTORY_KEYS),
    )
    for key, counts in zip(HISTORY_KEYS, histories):
        result_df = lookup_join(result_df, counts, *key.columns).fillna(
            {f"n_same_{key.name}": 0}
        )
    return result_df


def history(ledger: Ledger, key: LedgerLookupKey, rows: DataFrame) -> DataFrame:
    """Return the ledger row count and first-seen day for each value of ``key`` in ``rows``."""
    aggregations = exprs(
        f"count(*) AS n_same_{key.name}", f"min(url_date) AS {key.name}_since"
    )
    return (
        ledger.find(key, _select_non_empty_keys(rows, key))
        .groupBy(*key.columns)
        .agg(*aggregations)
    )


def _select_non_empty_keys(rows: DataFrame, key: LedgerLookupKey) -> DataFrame:
    return rows.select(*key.columns).where(
        " AND ".join(f"{column} != ''" for column in key.columns)
    )
