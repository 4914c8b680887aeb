"""Queries that download files or reuse existing downloads by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.statuses import LACKS_FILE
from reeltrace.operators.downloads import (
    download,
    is_reusable,
    ledger_owners,
    try_fallbacks,
    with_owner,
)
from reeltrace.plans import handoff, resolution, resumption
from reeltrace.queries.snapshot import read, create_trial_run
from reeltrace.runtime import new_scratch_path
from reeltrace.schemas import FETCH_RESPONSES, URL_LEDGER
from reeltrace.settings import DownloadRule
from reeltrace.sources.fetching import Fetcher


def asset_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch and store every pending URL once, and return each row's outcome, size, checksum and download speed."""
    return resolution.prefetch(create_trial_run(spark, tables))


def fallback_url(spark: SparkSession, tables: str) -> DataFrame:
    """For repeatedly failing downloads, return the URL without its query string and whether fetching it succeeds."""
    return try_fallbacks(
        read(spark, tables, URL_LEDGER), read(spark, tables, FETCH_RESPONSES)
    )


def name_reuse(spark: SparkSession, tables: str) -> DataFrame:
    """For each pending URL, look up a reusable download with the same file name and publisher."""
    ledger = read(spark, tables, URL_LEDGER)
    pending = ledger.where(LACKS_FILE).selectExpr(
        "id", "file_name", "domain", "url_date"
    )
    return with_owner(pending, ledger_owners(ledger)).selectExpr(
        "id",
        f"{is_reusable(DownloadRule())} IS TRUE AS reusable",
        "owner.id AS owner_id",
        "owner.file_md5",
        "owner.video_path",
        "datediff(url_date, owner.url_date) AS age_days",
    )


def download_owner(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a cold start: determine which pending URLs must be fetched if all stored files are lost."""
    pending = read(spark, tables, URL_LEDGER).where(LACKS_FILE)
    tasks = pending.selectExpr(
        "* EXCEPT (download_count)",
        "0 AS download_count",
        "struct(url_date, id) AS turn",
    )
    fetcher = Fetcher(landed=read(spark, tables, FETCH_RESPONSES))
    outcomes = download(tasks, ledger_owners(URL_LEDGER.empty(spark)), fetcher)
    return outcomes.selectExpr(
        "id",
        "CASE outcome WHEN 'fetched' THEN 'owner' WHEN 'reused' THEN 'reuser' ELSE outcome END AS role",
        "brother_id AS owner_id",
        "file_md5",
    )


def download_claimed_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Download or reuse the file for every claimed URL, and return each outcome with its updated ledger row."""
    run = create_trial_run(spark, tables)
    outcomes = resolution.download_claimed_urls(run).selectExpr("id", "outcome")
    return outcomes.join(run.state.read(URL_LEDGER), "id").selectExpr(
        "id",
        "outcome",
        "status",
        "brother_id",
        "file_md5",
        "file_size",
        "download_count",
    )


def media_file_handoff(spark: SparkSession, tables: str) -> DataFrame:
    """Write the claimed URLs' downloads and features to files, and summarize the content at each match task's path."""
    tasks = handoff.hand_off_media(
        create_trial_run(spark, tables), new_scratch_path(spark, "media")
    )
    return tasks.select(
        "id",
        "outcome",
        "file_md5",
        "video_path",
        "opened_md5",
        "opened_size",
        "n_hashes",
    )


def resume_partial_downloads(spark: SparkSession, tables: str) -> DataFrame:
    """Resume every failed download from its byte offset, and return the received byte count and updated ledger row."""
    run = create_trial_run(spark, tables)
    outcomes = resumption.resume_partial_downloads(run)
    received = outcomes.selectExpr(
        "id", "resumed_from", "file_size - resumed_from AS n_received"
    )
    ledger = run.state.read(URL_LEDGER).selectExpr(
        "id",
        "file_size",
        "status",
        "IF(status = 'download_success', file_md5, NULL) AS file_md5",
        "download_count",
    )
    return received.join(ledger, "id")
