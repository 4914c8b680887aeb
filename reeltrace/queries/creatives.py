"""Queries that verify and ingest the customer's creatives and check the daily failure threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrace.operators.creatives import (
    flag_held_days,
    get_latest_results,
    build_failure_notices,
    find_stale_copies,
    verify_creatives,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.plans import ingestion
from reeltrace.queries.snapshot import read, create_trial_run
from reeltrace.schemas import CREATIVE_LEDGER, LIST_LINES, MEDIA_FILES


def creative_verify(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listed creative's position, and whether its file exists and matches the checksum in its name."""
    checked = verify_creatives(
        read(spark, tables, LIST_LINES), read(spark, tables, MEDIA_FILES)
    )
    return checked.selectExpr(
        "video_date", "number", "filename", "verdict", "file_size"
    )


def stale_blob_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the creatives that an incremental sync must copy, with the reason for each."""
    return find_stale_copies(
        read(spark, tables, LIST_LINES), read(spark, tables, MEDIA_FILES)
    )


def failure_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Return each recorded day's failure counts, and whether they exceed the threshold for manual review."""
    return flag_held_days(get_latest_results(read(spark, tables, CREATIVE_LEDGER)))


def problem_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each recorded day's failed creatives, as listed in the customer notification."""
    return build_failure_notices(
        get_latest_results(read(spark, tables, CREATIVE_LEDGER))
    )


def ingest_creatives(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily ingestion and return each listed file's status and label."""
    return ingestion.ingest_creatives(create_trial_run(spark, tables))


def ingest_creatives_manual(spark: SparkSession, tables: str) -> DataFrame:
    """Run a manual backfill of every missing or held day and return each listed file's status and label."""
    return ingestion.rerun_open_days(create_trial_run(spark, tables))


def upsert_creatives(spark: SparkSession, tables: str) -> DataFrame:
    """Rerun every missing or held day and return the creative ledger with each row's change type."""
    run = create_trial_run(spark, tables)
    before = run.state.read(CREATIVE_LEDGER).selectExpr("id", "id AS old_id")
    rerun_keys = ingestion.rerun_open_days(run).selectExpr(
        "video_date", "number", "true AS rerun"
    )
    after = lookup_join(
        run.state.read(CREATIVE_LEDGER).join(before, "id", "left"),
        rerun_keys,
        "video_date",
        "number",
    )
    return after.selectExpr(
        "id",
        "old_id",
        "video_date",
        "number",
        "filename",
        "status",
        "match_meta",
        "CASE WHEN old_id IS NULL THEN 'inserted' WHEN rerun THEN 'updated' ELSE 'kept' END AS change_kind",
    )
