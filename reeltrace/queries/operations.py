"""Queries for the end-to-end daily pipeline: scheduling, job results and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.layout import FEED_ROOT
from reeltrace.functions.sql import is_in
from reeltrace.functions.text import split_names
from reeltrace.operators.calendar import listed_files, stage_times, work_calendar
from reeltrace.plans import (
    backfill,
    cycle,
    delivery,
    enquiries,
    imports,
    ingestion,
    side_by_side,
)
from reeltrace.plans.reports import URL_REPORT
from reeltrace.plans.run import Run
from reeltrace.queries.exports import RESULT_FIELDS
from reeltrace.queries.snapshot import (
    SNAPSHOT_TIME,
    read,
    restore_feeds,
    restore_lists,
    create_trial_run,
)
from reeltrace.runtime import concurrently, union_all
from reeltrace.schemas import (
    ALERTS,
    CREATIVE_DAYS,
    FEED_FILES,
    FINGERPRINT_INDEX,
    INPUT_DAYS,
    LIST_LINES,
    RETURN_DAYS,
    URL_LEDGER,
)
from reeltrace.sources.feeds import get_feed_records, parse_feeds


def due_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return the days that the next import, delivery and creative runs must resume or start."""
    ledgers = (
        read(spark, tables, table) for table in (INPUT_DAYS, RETURN_DAYS, CREATIVE_DAYS)
    )
    return work_calendar(*ledgers, SNAPSHOT_TIME.date())


def ledger_file_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Return the files listed in the day ledgers, with their full paths and a pending flag."""
    return listed_files(
        read(spark, tables, INPUT_DAYS), read(spark, tables, RETURN_DAYS)
    )


def stage_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's download, import, export and upload durations in seconds."""
    return stage_times(
        read(spark, tables, INPUT_DAYS), read(spark, tables, RETURN_DAYS)
    )


def feed_to_report(spark: SparkSession, tables: str) -> DataFrame:
    """Process raw feeds in day folders into result files and return the creative matched to each pending record."""
    run = create_trial_run(spark, tables, in_folders=(LIST_LINES, FEED_FILES))
    concurrently(
        spark,
        lambda: restore_feeds(read(spark, tables, FEED_FILES), run.inbox),
        lambda: restore_lists(read(spark, tables, LIST_LINES), FEED_ROOT, run.inbox),
    )
    return URL_REPORT.read(cycle.feed_to_report(run), run.outbox).selectExpr(
        "ad_idc", "file.day AS url_date", "file.csv_file", "record_no", *RESULT_FIELDS
    )


def daily_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Run all jobs for one full day and summarize the resulting ledger by feed day."""
    run = create_trial_run(spark, tables)
    run.state.keep_guides(URL_LEDGER, FINGERPRINT_INDEX)
    return cycle.daily_cycle(run)


def import_beside_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Run import, download and matching concurrently, and return every ledger row with the job that wrote it.

    Lookups read only the snapshot's media, so concurrent downloads cannot affect their results.
    """
    run = create_trial_run(spark, tables)
    results = side_by_side.import_beside_workers(
        run, lookup_root=f"{run.state.root}/snapshot_media"
    )
    rows_by_job = {
        "import": results.imported.rows(run),
        "download": results.downloads,
        "match": results.matches,
    }
    writers = union_all(
        df.selectExpr("id", f"'{job}' AS written_by") for job, df in rows_by_job.items()
    )
    ledger_cols = (
        "url_date",
        "status",
        "brother_id",
        "file_md5",
        "match_meta",
        "download_count",
        "query_count",
    )
    ledger = run.state.read(URL_LEDGER).join(writers, "id", "left")
    return ledger.selectExpr(
        "ad_idc",
        "IF(written_by = 'import', 0, id) AS old_id",
        "id",
        "written_by",
        *ledger_cols,
    )


def trace_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load pending feeds, propagate creative labels, then trace every record key found in the feeds."""
    run = create_trial_run(spark, tables)
    run.state.keep_guides(URL_LEDGER)
    imports.load_all_feeds(run)
    backfill.propagate_creative_labels(run)
    return enquiries.trace_records(
        run.ledger, get_feed_records(parse_feeds(run.inbox.feeds()))
    )


def daily_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Run import, delivery and ingestion independently from the snapshot and return the alerts they raised."""
    runs, _ = _run_daily_jobs(spark, tables)
    return union_all(run.state.read(ALERTS) for run in runs).drop("raised_at")


def upsert_day_ledgers(spark: SparkSession, tables: str) -> DataFrame:
    """Run import, delivery and ingestion independently from the snapshot and return the updated day ledgers."""
    runs, (imported, delivered, ingested) = _run_daily_jobs(spark, tables)
    ingested_days = [
        day for (day,) in ingested.select("video_date").distinct().collect()
    ]
    delivery_status = (
        "CASE status WHEN true THEN 'delivered' WHEN false THEN 'held' END"
    )
    ledger_specs = (
        (
            "input",
            INPUT_DAYS,
            "daily",
            "status",
            f"size({split_names('im_files')})",
            imported.days,
        ),
        (
            "return",
            RETURN_DAYS,
            "daily",
            "status",
            f"size({split_names('ul_files')})",
            delivered.days,
        ),
        (
            "creative",
            CREATIVE_DAYS,
            "video_date",
            delivery_status,
            "num",
            ingested_days,
        ),
    )
    summaries = []
    for run, (name, table, day_col, status_sql, n_files_sql, upserted_days) in zip(
        runs, ledger_specs
    ):
        latest_row_sql = f"max_by(struct(id, {status_sql} AS status, bigint({n_files_sql}) AS n_files), id) AS row"
        latest_rows = (
            run.state.read(table)
            .groupBy(F.expr(f"{day_col} AS ledger_day"))
            .agg(F.expr(latest_row_sql))
        )
        joined = latest_rows.join(
            read(spark, tables, table).selectExpr("id"), F.expr("row.id = id"), "left"
        )
        change_sql = f"CASE WHEN id IS NULL THEN 'inserted' WHEN {is_in('ledger_day', upserted_days)} THEN 'updated'"
        columns = (
            "ledger_day",
            "row.status",
            "row.n_files",
            f"{change_sql} ELSE 'kept' END AS change_kind",
        )
        summaries.append(joined.selectExpr(f"'{name}' AS ledger", *columns))
    return union_all(summaries)


def _run_daily_jobs(spark: SparkSession, tables: str) -> tuple[list[Run], list]:
    runs = [create_trial_run(spark, tables) for _ in range(3)]
    return runs, concurrently(
        spark,
        lambda: imports.daily_input(runs[0]),
        lambda: delivery.daily_return(runs[1]),
        lambda: ingestion.ingest_creatives(runs[2]),
    )
