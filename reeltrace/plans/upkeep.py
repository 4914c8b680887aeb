"""Migrate an existing installation and maintain the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.operators.catalogue import match_or_register
from reeltrace.operators.database_form import as_text, cast_to_schema
from reeltrace.operators.merges import apply_labels
from reeltrace.operators.skew import lookup_join
from reeltrace.plans.run import Run
from reeltrace.plans.tidying import COMPACTING
from reeltrace.runtime import materialize_with_metric, qualify_path, union_all
from reeltrace.schemas import (
    CORE_TABLES,
    CREATIVE_LEDGER,
    FINGERPRINT_INDEX,
    GROWING_TABLES,
    MERGED_LABELS,
    REJECTED_LEDGER_ROWS,
    STREAM_DONORS,
    URL_LEDGER,
    Table,
)
from reeltrace.settings import MatchRule
from reeltrace.sources import files
from reeltrace.sources.guides import LABEL_LOOKUP

_log = logging.getLogger(__name__)


def register_existing_tables(run: Run, tables_dir: str) -> None:
    """Initialize the state from existing NAME.parquet ledgers, index and media store, without copying them."""
    with run.state.commit() as commit:
        for table in CORE_TABLES:
            if files.exists(
                path := qualify_path(run.spark, f"{tables_dir}/{table.name}.parquet")
            ):
                commit.adopt(table, path)


def import_database_ledgers(
    run: Run, ledgers: Mapping[Table, DataFrame], placeholder: str | None = None
) -> None:
    """Import ledgers in their database schema, from a dump or through JDBC, preserving their ids.

    Rows that can't be converted go to ``REJECTED_LEDGER_ROWS`` with their raw values and the reason. All ledgers are
    written in one commit, and rows that already exist in the state are skipped.
    """
    converted = {
        table: cast_to_schema(table, as_text(table, df), placeholder)
        for table, df in ledgers.items()
    }
    with run.state.commit() as commit:
        for table, df in converted.items():
            commit.append(
                table,
                table.conform(df.where("problem IS NULL")).join(
                    run.state.read(table), "id", "anti"
                ),
            )
        tagged = (
            df.selectExpr(f"'{table.name}' AS ledger", "problem", "raw")
            for table, df in converted.items()
        )
        rejected = union_all([REJECTED_LEDGER_ROWS.empty(run.spark), *tagged]).where(
            "problem IS NOT NULL"
        )
        commit.append(
            REJECTED_LEDGER_ROWS,
            rejected.join(
                run.state.read(REJECTED_LEDGER_ROWS), ["ledger", "raw"], "anti"
            ),
        )


def merge_duplicate_labels(
    run: Run, percent: int = MatchRule.sample_percent
) -> DataFrame:
    """Deduplicate index entries for the same creative, and relabel the ledgers so that it is counted once.

    Entries are processed in label order. An entry that shares at least ``percent`` of both sides' features with an
    earlier retained entry is merged into its best such match. The index, ledgers and ``MERGED_LABELS`` are updated in
    one commit. Returns each ``label`` with its ``kept_label`` and, if merged, ``n_shared``.
    """
    index = run.state.read(FINGERPRINT_INDEX)
    candidates = index.selectExpr(
        "label AS turn", "label AS file_md5", "label AS own_label"
    )
    features = index.selectExpr("label AS file_md5", "hashes")
    empty_index = FINGERPRINT_INDEX.empty(run.spark)
    match_results = match_or_register(
        candidates, features, empty_index, MatchRule(percent, percent)
    )
    label_mapping, n_merged = materialize_with_metric(
        match_results.selectExpr(
            "own_label AS label", "coalesce(label, own_label) AS kept_label", "n_shared"
        ),
        "count(n_shared)",
    )
    if not n_merged:
        return label_mapping

    merged = label_mapping.where("n_shared IS NOT NULL")
    renames = merged.selectExpr("label AS match_meta", "kept_label AS label")
    merge_log = merged.selectExpr("*", f"{literal(run.as_of)} AS merged_at")
    ledger_dfs = {
        URL_LEDGER: run.ledger.find(LABEL_LOOKUP, renames),
        CREATIVE_LEDGER: run.state.read(CREATIVE_LEDGER),
    }
    with run.state.commit() as commit:
        commit.remove(FINGERPRINT_INDEX, merged)
        for ledger, df in ledger_dfs.items():
            commit.update(
                ledger, apply_labels(df, renames, run.as_of, key="match_meta")
            )
        commit.replace(
            STREAM_DONORS,
            _remap_labels(run.state.read(STREAM_DONORS), "match_meta", merged),
        )
        commit.replace(
            MERGED_LABELS,
            _remap_labels(run.state.read(MERGED_LABELS), "kept_label", merged).union(
                merge_log
            ),
        )
    return label_mapping


def compact(run: Run) -> None:
    """Compact the small folders of the ledgers, index, features and logs, then log the unused folders.

    Streaming compaction is suspended from the start of this compaction until it, or a later one, completes.
    """
    with run.state.commit() as commit:
        commit.mark(COMPACTING, True)
    run.state.refresh()
    with run.state.commit() as commit:
        commit.mark(COMPACTING, None)
        for table in GROWING_TABLES:
            commit.compact(table)
    for folder in run.state.unused_folders():
        _log.info("no longer used: %s", folder)


def _remap_labels(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    replacements = merged.selectExpr(f"label AS {column}", "kept_label AS successor")
    return (
        lookup_join(df, replacements, column)
        .withColumn(column, F.coalesce("successor", column))
        .drop("successor")
    )
