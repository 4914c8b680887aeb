"""Queries that label downloaded URLs using the built-in matcher or a plug-in matcher's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.statuses import AWAITS_MATCH
from reeltrace.operators.matching import (
    build_backfill_queue,
    classify_runs,
    describe_donors,
    rematch,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.plans import backfill, resolution, upkeep
from reeltrace.queries.snapshot import SNAPSHOT_TIME, read, create_trial_run
from reeltrace.schemas import (
    CREATIVE_LEDGER,
    FINGERPRINT_INDEX,
    MATCHER_RESULTS,
    MEDIA_FILES,
    URL_LEDGER,
)
from reeltrace.sources.media import MediaStore


def digest_reuse(spark: SparkSession, tables: str) -> DataFrame:
    """For each download without a match result, find a labelled file with the same digest to avoid a lookup."""
    ledger = read(spark, tables, URL_LEDGER)
    return describe_donors(
        ledger.where(f"{AWAITS_MATCH} OR status = 'query_failed'"), ledger
    )


def match_downloaded_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Match all downloaded URLs and return each outcome with its updated ledger row."""
    run = create_trial_run(spark, tables)
    outcomes = resolution.match_downloaded_urls(run).selectExpr("id", "outcome")
    return outcomes.join(run.state.read(URL_LEDGER), "id").selectExpr(
        "id", "outcome", "status", "match_meta", "is_valid_file", "query_count"
    )


def resolve_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Download and match all new and retryable URLs in one pass, and return the full updated ledger."""
    run = create_trial_run(spark, tables)
    resolution.resolve_urls(run)
    return run.state.read(URL_LEDGER).selectExpr(
        "id",
        "status",
        "brother_id",
        "file_md5",
        "match_meta",
        "download_count",
        "query_count",
    )


def rematch_history(spark: SparkSession, tables: str) -> DataFrame:
    """Rematch completed URLs against the current index and compare the new labels with the recorded ones."""
    store = MediaStore.of(read(spark, tables, MEDIA_FILES))
    return rematch(
        read(spark, tables, URL_LEDGER), store, read(spark, tables, FINGERPRINT_INDEX)
    )


def oldest_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct unmatched files in backfill order."""
    return build_backfill_queue(read(spark, tables, URL_LEDGER), SNAPSHOT_TIME.date())


def backfill_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Match or register all unmatched files and return every ledger row whose digest was processed."""
    run = create_trial_run(spark, tables)
    outcomes = backfill.backfill_unmatched(run)
    processed_rows = lookup_join(
        run.state.read(URL_LEDGER), outcomes, "file_md5", how="inner"
    )
    return processed_rows.selectExpr(
        "id", "file_md5", "status", "outcome", "match_meta"
    )


def label_propagate(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate creative labels to downloads with the same digest and return every row's old and new label."""
    run = create_trial_run(spark, tables)
    old_labels = run.state.read(URL_LEDGER).selectExpr(
        "id", "match_meta AS old_match_meta"
    )
    backfill.propagate_creative_labels(run)
    return (
        run.state.read(URL_LEDGER)
        .join(old_labels, "id")
        .selectExpr(
            "id",
            "status",
            "old_match_meta",
            "match_meta",
            "old_match_meta IS DISTINCT FROM match_meta AS changed",
        )
    )


def merge_duplicate_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Merge index entries for the same creative and return each label's result and new row counts in both ledgers."""
    run = create_trial_run(spark, tables)
    results = upkeep.merge_duplicate_labels(run)
    for ledger, count_col in ((URL_LEDGER, "n_urls"), (CREATIVE_LEDGER, "n_creatives")):
        counts = (
            run.state.read(ledger)
            .groupBy("match_meta")
            .count()
            .toDF("label", count_col)
        )
        results = results.join(counts, "label", "left").fillna({count_col: 0})
    return results


def matcher_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the outcome of each logged plug-in matcher call."""
    return (
        classify_runs(read(spark, tables, MATCHER_RESULTS))
        .drop("finished_at")
        .distinct()
    )


def apply_match_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the plug-in matcher's log into the ledger and return the full updated ledger."""
    run = create_trial_run(spark, tables)
    resolution.merge_matcher_runs(run, read(spark, tables, MATCHER_RESULTS))
    return run.state.read(URL_LEDGER).selectExpr(
        "id", "status", "match_meta", "is_valid_file", "query_count", "updated_at"
    )
