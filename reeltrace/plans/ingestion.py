"""Ingest customer-supplied creatives into the index and report their labels."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from reeltrace.functions.layout import CREATIVE_ROOT, LOCAL_COPY_ROOT, day_path
from reeltrace.functions.sql import literals, is_in
from reeltrace.functions.statuses import CREATIVE_FAILURES
from reeltrace.functions.text import content_id
from reeltrace.operators.calendar import (
    closed_creative_days,
    due_creative_days,
    parse_day,
)
from reeltrace.operators.catalogue import match_or_register, build_index_entries
from reeltrace.operators.creatives import flag_held_days, verify_creatives
from reeltrace.operators.fingerprints import extract_content_fingerprints
from reeltrace.operators.merges import upsert
from reeltrace.plans.bookkeeping import (
    create_daily_df,
    record_problems,
    record_alerts,
    upsert_day_ledger,
)
from reeltrace.plans.delivery import deliver_with_daily_fallback
from reeltrace.plans.reports import CREATIVE_REPORT
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize
from reeltrace.schemas import CREATIVE_DAYS, CREATIVE_LEDGER, FINGERPRINT_INDEX, Table
from reeltrace.sources.index import with_registered_at
from reeltrace.sources.outbox import DeliveryResult
from reeltrace.sources.state import Commit

JOB = "ingest_creatives"

_RESULTS_TABLE = Table(
    "results",
    "video_date DATE, number BIGINT, filename STRING, status STRING, match_meta STRING, released BOOLEAN",
)
_DAY_RECORD_SCHEMA = "video_date DATE, num BIGINT, status BOOLEAN, started_at TIMESTAMP, ended_at TIMESTAMP"


class InvalidDayError(ValueError):
    """Raised when a manually requested day is not a valid date or has already been delivered."""


def ingest_creatives(run: Run) -> DataFrame:
    """Run the daily ingestion of all recent unrecorded days, newest first. Return one row per listed file name."""
    due_days = due_creative_days(
        run.state.read(CREATIVE_DAYS), run.today, run.settings.calendar
    )
    return ingest_days(
        run, sorted((day for day, _ in due_days.collect()), reverse=True), finishes=JOB
    )


def rerun_day(run: Run, day: str) -> DataFrame:
    """Manually rerun one missing or held ``yyyyMMdd`` day, bypassing the failure-rate threshold."""
    try:
        requested_day = parse_day(day)
    except ValueError as error:
        raise InvalidDayError(f"{day!r} is no yyyyMMdd day") from error
    days = _filter_open_days(run, [requested_day])
    if not days:
        raise InvalidDayError(f"the creatives of {day} have been delivered already")
    return ingest_days(run, days, gated=False)


def rerun_open_days(run: Run) -> DataFrame:
    """Rerun every listed day that is eligible for :func:`rerun_day`, oldest first, in a single job."""
    return ingest_days(
        run, _filter_open_days(run, run.inbox.list_days(CREATIVE_ROOT)), gated=False
    )


def ingest_days(
    run: Run, days: Sequence[date], gated: bool = True, finishes: str | None = None
) -> DataFrame:
    """Verify, match or register, quality-check and report the creatives for ``days``, in the order given.

    The index, ledgers and alerts are updated in one commit, after the reports are published. Creatives are registered
    even if their day is held by the quality gate or its report can't be published. A day that fails to publish
    triggers an alert and remains due, without blocking other days.
    """
    if not days:
        return _RESULTS_TABLE.empty(run.spark)
    started_at = run.now()
    local_copies = run.media.below([day_path(LOCAL_COPY_ROOT, day) for day in days])
    files = materialize(run.inbox.creatives(days).unionByName(local_copies))
    validated = materialize(
        verify_creatives(run.inbox.lines(CREATIVE_ROOT, days), files)
    )
    fingerprints = run.fingerprints(validated.select("file_md5", "location").dropna())
    results = materialize(_label_creatives(run, validated, fingerprints, days))
    day_summaries = flag_held_days(results, run.settings.gate).collect()
    file_counts_by_day = {row.video_date: row.n_files for row in day_summaries}
    released_days = [
        row.video_date for row in day_summaries if not (gated and row.held)
    ]

    def publish_reports(report_days: list[date]) -> DeliveryResult:
        report = results.where(is_in("video_date", report_days)).selectExpr(
            "*", "position AS id"
        )
        with CREATIVE_REPORT.render(report) as export:
            return CREATIVE_REPORT.upload(export, run.outbox)

    def finalize_days(commit: Commit) -> None:
        delivery_errors = (
            deliver_with_daily_fallback(released_days, publish_reports).failed
            if released_days
            else {}
        )
        finalized_days = [
            day for day in file_counts_by_day if day not in delivery_errors
        ]
        records = [
            (day, file_counts_by_day[day], day in released_days, started_at, run.now())
            for day in finalized_days
        ]
        upsert_day_ledger(
            commit,
            run,
            CREATIVE_DAYS,
            finalized_days,
            create_daily_df(run.spark, _DAY_RECORD_SCHEMA, records),
        )
        alerts_by_day = dict.fromkeys(days, "list_missing") | dict.fromkeys(
            file_counts_by_day, "day_held"
        )
        alerts_by_day |= dict.fromkeys(
            released_days, "creatives_delivered"
        ) | dict.fromkeys(delivery_errors, "report_error")
        record_alerts(commit, run, list(alerts_by_day.items()))
        if finishes and not delivery_errors:
            run.finish(commit, finishes)

    with run.state.commit() as commit:
        stale_copies = validated.where("stale").selectExpr(
            "local_path AS file_path", "source_location AS location"
        )
        commit.require(lambda: run.media.put(stale_copies.distinct()))
        commit.require(lambda: finalize_days(commit))
        run.index.register(
            commit, build_index_entries(results, fingerprints), run.as_of
        )
        _record_results(commit, run, results, file_counts_by_day)
        failures = results.where(is_in("status", CREATIVE_FAILURES))
        record_problems(
            commit,
            run,
            JOB,
            failures.selectExpr("video_date", "filename", "number", "status"),
        )
    return _RESULTS_TABLE.conform(
        results.selectExpr("*", f"{is_in('video_date', released_days)} AS released")
    )


def rebuild_index(run: Run) -> DataFrame:
    """Rebuild and overwrite the index from all stored media, in order of arrival. Return all assigned labels."""
    fingerprints = materialize(
        extract_content_fingerprints(run.media.below(), run.extractor).where(
            "hashes IS NOT NULL"
        )
    )
    requests = fingerprints.selectExpr(
        "file_md5",
        "struct(first_seen, file_md5) AS turn",
        f"{content_id('file_md5')} AS own_label",
    )
    labelled = materialize(
        match_or_register(
            requests,
            fingerprints,
            FINGERPRINT_INDEX.empty(run.spark),
            run.settings.match,
        )
    )
    with run.state.commit() as commit:
        commit.replace(
            FINGERPRINT_INDEX,
            with_registered_at(build_index_entries(labelled, fingerprints), run.as_of),
        )
    return labelled.selectExpr(
        "file_md5",
        "IF(registered, 'insert_ok', 'dna_ok') AS status",
        "label",
        "n_shared",
    )


def _filter_open_days(run: Run, days: Collection[date]) -> list[date]:
    closed_days = closed_creative_days(
        run.state.read(CREATIVE_DAYS).where(is_in("video_date", days))
    )
    return sorted(set(days) - {day for (day,) in closed_days.collect()})


def _label_creatives(
    run: Run, validated: DataFrame, fingerprints: DataFrame, days: Sequence[date]
) -> DataFrame:
    requests = validated.selectExpr(
        "*",
        f"shiftleft(array_position(array({literals(days)}), video_date), 40) + number AS turn",
        f"{content_id('file_md5')} AS own_label",
    )
    match_rule = run.settings.match
    labelled = match_or_register(
        requests, fingerprints, run.index.near(fingerprints, match_rule), match_rule
    )
    return labelled.selectExpr(
        "* EXCEPT (turn, own_label, location, source_location)",
        "label AS match_meta",
        """CASE WHEN verdict != 'present' THEN verdict
                WHEN registered THEN 'insert_ok'
                WHEN NOT registered THEN 'dna_ok'
                ELSE 'dna_err' END AS status""",
    )


def _record_results(
    commit: Commit, run: Run, results: DataFrame, days: Collection[date]
) -> None:
    updates = results.selectExpr(
        "video_date",
        "number",
        "filename",
        "status",
        "match_meta",
        "local_path AS video_path",
        "file_size",
        "position AS slot",
    )
    ledger = run.state.read(CREATIVE_LEDGER)
    existing_rows = ledger.where(is_in("video_date", days))
    commit.update(
        CREATIVE_LEDGER,
        upsert(existing_rows, updates, ["video_date", "number"], run.as_of, ledger),
    )
