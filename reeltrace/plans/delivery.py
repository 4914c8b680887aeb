"""Deliver one result file per feed file after a day's waiting period, and redeliver it if its URLs change.

Days are processed in one batch but succeed or fail independently. A failed day is recorded and triggers an alert
instead of raising an exception.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import sanitize_name
from reeltrace.functions.sql import literal, is_in
from reeltrace.operators.audits import find_outdated_results, with_changed_flag
from reeltrace.operators.calendar import due_return_days, filter_by_days
from reeltrace.operators.skew import lookup_join
from reeltrace.plans.bookkeeping import (
    create_daily_df,
    record_problems,
    record_alerts,
    upsert_day_ledger,
)
from reeltrace.plans.reports import URL_REPORT
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize, materialize_with_metric, union_all
from reeltrace.schemas import RETURN_DAYS, URL_LEDGER, Table
from reeltrace.sources.outbox import LISTED_FILE_SUFFIX, DeliveryResult, Outbox
from reeltrace.sources.state import Commit, Conflict

JOB = "daily_return"

_STORED_NAME = "substring_index(file.path, '/', -1)"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery(DeliveryResult):
    """A delivery result that also lists the unfinished days resumed from an earlier run."""

    resumed: list[date]


def daily_return(run: Run) -> Delivery:
    """Resume interrupted deliveries at any time of day, and start newly due ones after the morning cutoff.

    A day without URLs produces no file and no ledger record.
    """
    calendar = run.settings.calendar
    due_days = due_return_days(
        run.state.read(RETURN_DAYS), run.today, calendar
    ).collect()
    resumed_days = [day for day, reason in due_days if reason == "resume"]
    selected_days = (
        [day for day, _ in due_days]
        if run.as_of.time() > calendar.return_after
        else resumed_days
    )
    started_at, export_times = run.epoch_now(), {}

    def deliver(days: list[date]) -> DeliveryResult:
        with URL_REPORT.render(_read_urls_for_days(run, days)) as export:
            export_times.update(
                dict.fromkeys(
                    record_export(run, RETURN_DAYS, export.slices, started_at),
                    run.epoch_now(),
                )
            )
            return URL_REPORT.upload(export, run.outbox)

    result = deliver_with_daily_fallback(selected_days, deliver)
    with run.state.commit() as commit:
        record_upload(
            commit,
            run,
            RETURN_DAYS,
            export_times,
            result,
            min(export_times.values(), default=started_at),
        )
        record_alerts(
            commit,
            run,
            [(day, "export_error") for day in result.failed if day not in export_times],
        )
        if not result.failed:
            run.finish(commit, JOB)
    return Delivery(result.published, result.days, result.failed, resumed_days)


def find_stale_results(run: Run) -> DataFrame:
    """Find delivered files whose URLs changed after export. Only days that changed since their export are read."""
    deliveries = run.state.read(RETURN_DAYS)
    changed_days = (
        with_changed_flag(run.ledger.last_changes(), deliveries)
        .where("changed")
        .select("url_date")
    )
    return find_outdated_results(
        _read_urls_for_days(run, [day for (day,) in changed_days.collect()]), deliveries
    )


def redeliver_stale(run: Run) -> DeliveryResult:
    """Redeliver only the files whose URLs changed after export, for example through a backfill.

    Other files and their manifest lines are unchanged. A failed day keeps its old timestamps, so it stays stale.
    A day also fails if a stale file that the customer collects is missing from its delivery folder; that day's
    other files are still sent.
    """
    started_at = run.epoch_now()
    outbox = Outbox(run.spark, run.outbox, URL_REPORT.root)
    stale_results = find_stale_results(run).selectExpr(
        "url_date AS day", "csv_file", f"{sanitize_name(URL_REPORT.name)} AS name"
    )
    stale_files, stale_days = materialize_with_metric(stale_results, "collect_set(day)")

    def deliver(days: list[date]) -> DeliveryResult:
        delivered_files = stale_files.join(
            outbox.listing(days), ["day", "name"], "semi"
        )
        feed_keys = materialize(
            delivered_files.selectExpr("day AS url_date", "csv_file")
        )
        with URL_REPORT.render(
            lookup_join(
                _read_urls_for_days(run, days),
                feed_keys,
                "url_date",
                "csv_file",
                how="semi",
            )
        ) as export:
            return URL_REPORT.upload(export, run.outbox)

    result = deliver_with_daily_fallback(sorted(stale_days), deliver)
    days_to_verify = [day for day in stale_days if day not in result.failed]
    expected_files = stale_files.where(
        f"endswith(name, '{LISTED_FILE_SUFFIX}') AND {is_in('day', days_to_verify)}"
    )
    missing_files, incomplete_days = materialize_with_metric(
        expected_files.join(outbox.listing(days_to_verify), ["day", "name"], "anti"),
        "collect_set(day)",
    )
    failures = result.failed | dict.fromkeys(
        incomplete_days, "a stale file isn't in the delivery folder"
    )
    delivered_days = [day for day in result.days if day not in failures]
    timestamp_rows = [
        (day, *(started_at, run.epoch_now()) * 2) for day in delivered_days
    ]
    with run.state.commit() as commit:
        schema = (
            "daily DATE, ex_start BIGINT, ex_end BIGINT, ul_start BIGINT, ul_end BIGINT"
        )
        upsert_day_ledger(
            commit,
            run,
            RETURN_DAYS,
            delivered_days,
            create_daily_df(run.spark, schema, timestamp_rows),
        )
        _record_delivery_alerts(commit, run, delivered_days, failures)
        record_problems(
            commit,
            run,
            JOB,
            missing_files.selectExpr(
                "day", "name", "bigint(NULL)", "'not_in_delivery_folder'"
            ),
        )
    return DeliveryResult(result.published, delivered_days, failures)


def deliver_with_daily_fallback(
    days: list[date], deliver: Callable[[list[date]], DeliveryResult]
) -> DeliveryResult:
    """Deliver all days in one batch. If the batch fails, retry each day separately to isolate the failure."""
    try:
        return deliver(days)
    except Conflict:
        raise
    except Exception as error:
        _log.exception("the delivery of %s failed", ", ".join(map(str, days)))
        empty_result = deliver([])
        if len(days) == 1:
            return DeliveryResult(empty_result.published, [], {days[0]: str(error)})
    results = [
        empty_result,
        *(deliver_with_daily_fallback([day], deliver) for day in days),
    ]
    return DeliveryResult(
        union_all(result.published for result in results),
        sorted(day for result in results for day in result.days),
        {day: error for result in results for day, error in result.failed.items()},
    )


def record_export(
    run: Run,
    ledger: Table,
    written_files: DataFrame,
    started_at: int,
    folder: str | None = None,
) -> list[date]:
    """Mark the days of the written ``file`` rows as exported, and report names that changed or contain whitespace."""
    listings, days = materialize_with_metric(
        _collect_names_by_day(written_files, "files"), "collect_set(daily)"
    )
    exports = listings.selectExpr(
        "*",
        "'export_ok' AS status",
        "'' AS ul_files",
        f"{started_at}L AS ex_start",
        f"{run.epoch_now()}L AS ex_end",
        "0L AS ul_start",
        "0L AS ul_end",
        f"{literal(folder or run.outbox)} AS local_dir",
    )
    # A reader that splits manifest lines on whitespace would parse a name containing it as multiple fields.
    problem_sql = rf"""CASE WHEN {_STORED_NAME} != file.name THEN concat('stored_as ', {_STORED_NAME})
                        WHEN file.name RLIKE r'[ \t\r\n]' THEN 'white_space_in_name' END AS problem"""
    name_problems = written_files.selectExpr(
        "file.day", "file.name", "bigint(NULL)", problem_sql
    ).where("problem IS NOT NULL")
    with run.state.commit() as commit:
        upsert_day_ledger(commit, run, ledger, days, exports)
        record_problems(commit, run, JOB, name_problems.distinct())
    return days


def record_upload(
    commit: Commit,
    run: Run,
    ledger: Table,
    attempted_days: Collection[date],
    result: DeliveryResult,
    started_at: int,
) -> None:
    """Record the upload status, uploaded file names and delivery alerts for each attempted day."""
    statuses = [
        (day, "upload_err" if day in result.failed else "upload_ok")
        for day in attempted_days
    ]
    outcomes = create_daily_df(run.spark, "daily DATE, status STRING", statuses)
    uploads = outcomes.join(
        _collect_names_by_day(result.published, "names"), "daily", "left"
    ).selectExpr(
        "daily",
        "status",
        "coalesce(names, '') AS ul_files",
        f"{started_at}L AS ul_start",
        f"{run.epoch_now()}L AS ul_end",
    )
    upsert_day_ledger(commit, run, ledger, attempted_days, uploads)
    _record_delivery_alerts(
        commit,
        run,
        result.days,
        [day for day in attempted_days if day in result.failed],
    )


def _read_urls_for_days(run: Run, days: list[date]) -> DataFrame:
    return filter_by_days(run.state.read(URL_LEDGER, days), "url_date", days)


def _collect_names_by_day(written_files: DataFrame, column: str) -> DataFrame:
    names = F.expr(
        f"array_join(sort_array(collect_set({_STORED_NAME})), ',') AS {column}"
    )
    return written_files.groupBy(F.expr("file.day AS daily")).agg(names)


def _record_delivery_alerts(
    commit: Commit,
    run: Run,
    delivered_days: Collection[date],
    failed_days: Collection[date],
) -> None:
    kind_by_day = dict.fromkeys(delivered_days, "results_delivered") | dict.fromkeys(
        failed_days, "upload_error"
    )
    record_alerts(commit, run, list(kind_by_day.items()))
