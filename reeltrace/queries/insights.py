"""Reports, audits and models built on the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrace.operators import audits, insights
from reeltrace.plans import training
from reeltrace.queries.snapshot import SNAPSHOT_TIME, read, create_trial_run
from reeltrace.runtime import new_scratch_path
from reeltrace.schemas import (
    CREATIVE_LEDGER,
    FINGERPRINT_INDEX,
    MEDIA_FILES,
    RETURN_DAYS,
    URL_LEDGER,
)


def match_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count URLs at each stage from import to labelling, by day and publisher with subtotals."""
    return insights.compute_funnel(read(spark, tables, URL_LEDGER))


def reuse_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Report the downloads, bytes and lookups saved by reuse each day, and the remaining duplicate downloads."""
    return insights.compute_reuse_savings(read(spark, tables, URL_LEDGER))


def creative_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often, where and when each creative was seen, and whether the customer supplied it."""
    return insights.compute_reach(
        *(
            read(spark, tables, table)
            for table in (URL_LEDGER, CREATIVE_LEDGER, FINGERPRINT_INDEX)
        )
    )


def top_creatives_by_publisher(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten creatives by URL count for each publisher and month."""
    return insights.get_top_creatives(read(spark, tables, URL_LEDGER))


def approx_publisher_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct URL, file and creative counts per publisher, by month and overall."""
    return insights.estimate_reach(read(spark, tables, URL_LEDGER))


def approx_download_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of download speed, size and attempts per publisher, for tuning limits."""
    return insights.estimate_download_quantiles(read(spark, tables, URL_LEDGER))


def name_reuse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find file names that a publisher reused for different content."""
    return audits.find_ambiguous_names(read(spark, tables, URL_LEDGER))


def ledger_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find invalid owner references, digests, labels and record positions in the URL ledger."""
    return audits.find_ledger_problems(
        read(spark, tables, URL_LEDGER), read(spark, tables, FINGERPRINT_INDEX)
    )


def media_store_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile stored downloads with the ledger, flagging missing, corrupt, orphaned and duplicate files."""
    return audits.audit_store(
        read(spark, tables, MEDIA_FILES), read(spark, tables, URL_LEDGER)
    )


def stale_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Find delivered result files that need resending because their URL rows changed after export."""
    return audits.find_outdated_results(
        read(spark, tables, URL_LEDGER), read(spark, tables, RETURN_DAYS)
    )


def learned_match_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Fit match thresholds to the recorded labels and return predictions for held-out files."""
    return training.train_match_rule(
        create_trial_run(spark, tables), new_scratch_path(spark, "match-rule")
    )


def learned_download_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Train a download failure model on earlier months and score the snapshot month's attempts."""
    model_dir = new_scratch_path(spark, "failure-model")
    month_start = SNAPSHOT_TIME.date().replace(day=1)
    return training.train_failure_model(
        create_trial_run(spark, tables), model_dir, month_start
    )
