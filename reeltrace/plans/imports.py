"""Import the customer's feed files into the URL ledger."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import FEED_ROOT, LIST_NAME
from reeltrace.functions.sql import literal, is_in
from reeltrace.functions.text import split_names
from reeltrace.operators.calendar import due_input_days, parse_day
from reeltrace.operators.feeds import (
    FILE,
    validate_feed_files,
    build_ledger_rows,
    find_overlong_records,
    compute_record_offsets,
)
from reeltrace.operators.manifests import validate_days, entries
from reeltrace.plans.bookkeeping import (
    create_daily_df,
    record_problems,
    record_alerts,
    upsert_day_ledger,
)
from reeltrace.plans.run import Run
from reeltrace.runtime import (
    concurrently,
    materialize,
    exprs,
    qualify_path,
    spill,
    union_all,
)
from reeltrace.schemas import INPUT_DAYS, URL_LEDGER
from reeltrace.sources.contents import file_location_sql
from reeltrace.sources.feeds import (
    filename_date_sql,
    get_feed_records,
    parse_feeds,
    get_unreadable_feeds,
)
from reeltrace.sources.guides import RECORD_LOOKUP
from reeltrace.sources.state import Commit

JOB = "daily_input"

_AWAITING_IMPORT = "verified_feed_days"
_LAST_IMPORT = "last_import"


@dataclass(frozen=True)
class ImportResult:
    """The ``days`` processed by an import. The ledger rows it added have ids greater than ``previous_id``."""

    days: list[date]
    previous_id: int

    def rows(self, run: Run) -> DataFrame:
        return run.state.read(URL_LEDGER).where(
            f"id > {self.previous_id} AND {is_in('url_date', self.days)}"
        )


def daily_input(run: Run) -> ImportResult:
    """Resume incomplete days, then verify and import recent days that have not been recorded yet."""
    due_days = due_input_days(
        run.state.read(INPUT_DAYS), run.today, run.settings.calendar
    ).collect()
    verify_days(run, [day for day, reason in due_days if reason == "missing"])
    return import_days(run, [day for day, reason in due_days if reason == "resume"])


def verify_days(run: Run, days: Collection[date]) -> None:
    """Record the days whose files all pass manifest validation. Failed days remain due for the next run."""
    if not days:
        return
    started_at = run.epoch_now()
    manifest_lines = run.inbox.lines(FEED_ROOT, days)
    validated = validate_days(manifest_lines, run.inbox.feeds(days, digested=True))
    results_by_day = dict(
        validated.selectExpr("folder_day", "struct(verdict, first_bad_line)").collect()
    )
    verdicts = dict.fromkeys(days, ("no_manifest", None)) | results_by_day
    valid_days = [day for day, (verdict, _) in verdicts.items() if verdict == "ok"]
    failures = [
        (day, LIST_NAME, line, verdict)
        for day, (verdict, line) in verdicts.items()
        if verdict != "ok"
    ]

    day_records = (
        entries(manifest_lines.where(is_in("folder_day", valid_days)))
        .groupBy(F.expr("folder_day AS daily"))
        .agg(F.expr("array_join(sort_array(collect_set(csv_file)), ',') AS files"))
        .selectExpr(
            "*",
            "'download_ok' AS status",
            "'' AS im_files",
            f"{started_at}L AS dl_start",
            f"{run.epoch_now()}L AS dl_end",
            "0L AS im_start",
            "0L AS im_end",
            f"{literal(run.inbox.root)} AS local_dir",
        )
    )
    with run.state.commit() as commit:
        upsert_day_ledger(commit, run, INPUT_DAYS, valid_days, day_records)
        commit.mark(
            _AWAITING_IMPORT,
            [
                day.isoformat()
                for day in sorted({*_get_days_awaiting_import(run), *valid_days})
            ],
        )
        record_alerts(
            commit,
            run,
            [
                (day, kind)
                for day, _, _, kind in failures
                if _should_report(run, day, kind)
            ],
        )
        if failures:
            problems = create_daily_df(
                run.spark,
                "day DATE, file STRING, line BIGINT, verdict STRING",
                failures,
            )
            record_problems(commit, run, JOB, problems)


def import_days(run: Run, resumed_days: Collection[date] = ()) -> ImportResult:
    """Load the remaining files of ``resumed_days``, then the days that passed :func:`verify_days`."""
    new_days = _get_days_awaiting_import(run)
    days = sorted({*resumed_days, *new_days})
    started_at = run.epoch_now()
    day_records = run.state.read(INPUT_DAYS).where(is_in("daily", days))
    with run.state.commit() as commit:
        run.finish(commit, JOB)
        commit.mark(_AWAITING_IMPORT, [])
        if not days:
            commit.mark(_LAST_IMPORT, None)
            return ImportResult([], 0)
        remaining_files = day_records.where(
            f"NOT {is_in('daily', new_days)}"
        ).selectExpr(
            "daily AS folder_day",
            f"explode({_pending_files_sql('im_files')}) AS csv_file",
        )
        pending = remaining_files.union(
            entries(run.inbox.lines(FEED_ROOT, new_days)).selectExpr(*FILE)
        ).distinct()
        feed_files = run.inbox.feeds(days).join(pending, list(FILE))
        day_order_sql = f"struct({is_in('folder_day', new_days)}, folder_day)"
        verdicts, previous_id = _load_feed_files(
            commit, run, feed_files, day_order_sql, pending
        )

        day_outcomes = materialize(_compute_day_outcomes(day_records, verdicts))
        timing_exprs = (f"{started_at}L AS im_start", f"{run.epoch_now()}L AS im_end")
        upsert_day_ledger(
            commit, run, INPUT_DAYS, days, day_outcomes.selectExpr("*", *timing_exprs)
        )
        record_alerts(
            commit,
            run,
            day_outcomes.where("status = 'import_err'").selectExpr(
                "daily", "'import_error'"
            ),
        )
        commit.mark(_LAST_IMPORT, [[day.isoformat() for day in days], previous_id])
    return ImportResult(days, previous_id)


def get_last_import(run: Run) -> ImportResult:
    """Return the result of the latest :func:`import_days` call, so that an interrupted job can resume."""
    days, previous_id = run.state.mark(_LAST_IMPORT) or ([], 0)
    return ImportResult([date.fromisoformat(day) for day in days], previous_id)


def scan_feeds(run: Run) -> DataFrame:
    """Return the records of all inbox feed files without importing them. Record unreadable files as problems."""
    parsed = materialize(parse_feeds(run.inbox.feeds()))
    with run.state.commit() as commit:
        record_problems(
            commit,
            run,
            JOB,
            get_unreadable_feeds(parsed).selectExpr(*FILE, "NULL", "damage"),
        )
    return get_feed_records(parsed)


def load_all_feeds(run: Run) -> DataFrame:
    """Bulk-load all inbox feed files, ignoring manifests and the calendar. Return each file's verdict."""
    with run.state.commit() as commit:
        verdicts, _ = _load_feed_files(commit, run, run.inbox.feeds(), "folder_day")
    return verdicts.drop("item")


def import_files(
    run: Run, paths: Sequence[str], given_day: str | None = None
) -> DataFrame:
    """Import feed files from arbitrary paths in order, dated by ``given_day`` (yyyyMMdd) or by each file name.

    Requires no manifest and leaves the day ledgers unchanged. Returns the verdicts from :func:`import_ad_hoc_files`.
    """
    day = None if given_day is None else parse_day(given_day)
    uri_rows = [
        (position, qualify_path(run.spark, path), day)
        for position, path in enumerate(paths, 1)
    ]
    files = create_daily_df(run.spark, "turn INT, uri STRING, given_day DATE", uri_rows)
    name_sql = "substring_index(uri, '/', -1) AS csv_file"
    location_sql = f"{file_location_sql('uri')} AS location"
    return import_ad_hoc_files(
        run, files.selectExpr("turn", "given_day", name_sql, location_sql)
    )


def import_ad_hoc_files(run: Run, files: DataFrame) -> DataFrame:
    """Import each file atomically from its ``location``, ordered by the sort key ``turn`` and then ``csv_file``.

    A file with no ``given_day`` and no date in its name is skipped with the verdict ``bad_day``. Returns each file's
    ``url_date``, ``verdict``, ``n_loaded`` and, if rows were loaded, the ``last_id`` preceding its ledger rows.
    """
    # Ad hoc files have no day folder, so key them by import order and date instead.
    url_date_sql = f"coalesce(given_day, {filename_date_sql('csv_file')}) AS url_date"
    keyed_files = materialize(
        files.selectExpr(
            f"struct(turn, {url_date_sql}) AS folder_day", "csv_file", "location"
        )
    )
    undated = keyed_files.where("folder_day.url_date IS NULL").selectExpr(
        *FILE, "'bad_day' AS verdict", "0L AS n_loaded"
    )
    with run.state.commit() as commit:
        dated = keyed_files.where("folder_day.url_date IS NOT NULL")
        verdicts, previous_id = _load_feed_files(
            commit, run, dated, "folder_day.turn", day="folder_day.url_date"
        )
        record_problems(
            commit,
            run,
            JOB,
            undated.selectExpr("folder_day.url_date", "csv_file", "NULL", "verdict"),
        )
    with_offsets = verdicts.join(
        compute_record_offsets(verdicts.where("n_loaded > 0")), list(FILE), "left"
    )
    return union_all([with_offsets, undated]).selectExpr(
        "folder_day.*",
        "csv_file",
        "verdict",
        "n_loaded",
        f"{previous_id} + n_before AS last_id",
    )


def _load_feed_files(
    commit: Commit,
    run: Run,
    feed_files: DataFrame,
    day_order_sql: str,
    expected_files: DataFrame | None = None,
    day: str = "folder_day",
) -> tuple[DataFrame, int]:
    records = parse_feeds(feed_files).hint("rebalance", *FILE, "csv_file_number")
    # A checkpoint would inherit the file listing's small size estimate, causing Spark to broadcast the records.
    parsed, previous_id = concurrently(
        run.spark, lambda: spill(records), run.ledger.last_id
    )
    verdicts = validate_feed_files(
        parsed, run.ledger.find(RECORD_LOOKUP, parsed), day_order_sql
    )
    commit.append(
        URL_LEDGER, build_ledger_rows(parsed, verdicts, previous_id, run.as_of, day)
    )

    rejected = verdicts.where("verdict != 'loaded'").selectExpr(
        day, "csv_file", "bigint(NULL)", "verdict"
    )
    overlong = find_overlong_records(get_feed_records(parsed), run.settings.fields)
    problems = rejected.union(
        overlong.selectExpr(day, "csv_file", "csv_file_number", "'overlong_field'")
    )
    if expected_files is not None:
        problems = problems.union(
            expected_files.join(verdicts, list(FILE), "anti").selectExpr(
                "*", "NULL", "'absent'"
            )
        )
    record_problems(commit, run, JOB, problems)
    return verdicts, previous_id


def _compute_day_outcomes(day_records: DataFrame, verdicts: DataFrame) -> DataFrame:
    loaded = verdicts.where("verdict = 'loaded'").selectExpr(
        "folder_day AS daily", "csv_file"
    )
    imported_files_sql = f"array_union({split_names('max(im_files)')}, sort_array(collect_list(csv_file)))"
    merged = (
        union_all([day_records.selectExpr("daily", "files", "im_files"), loaded])
        .groupBy("daily")
        .agg(
            *exprs(
                "max(files) AS files",
                f"array_join({imported_files_sql}, ',') AS imported",
            )
        )
    )
    status_sql = (
        f"IF(size({_pending_files_sql('imported')}) = 0, 'import_ok', 'import_err')"
    )
    return merged.selectExpr("daily", "imported AS im_files", f"{status_sql} AS status")


def _pending_files_sql(imported_column: str) -> str:
    return f"array_except({split_names('files')}, {split_names(imported_column)})"


def _get_days_awaiting_import(run: Run) -> list[date]:
    return [date.fromisoformat(day) for day in run.state.mark(_AWAITING_IMPORT) or []]


def _should_report(run: Run, day: date, verdict: str) -> bool:
    """Return whether to alert. Late manifests and MD5 mismatches are reported only for the latest due day."""
    is_latest_day = day >= run.today - timedelta(1)
    if verdict == "no_manifest":
        return (
            is_latest_day and run.as_of.time() > run.settings.calendar.manifest_deadline
        )
    return is_latest_day or verdict != "md5_mismatch"
