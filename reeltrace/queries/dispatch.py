"""Queries that select, enqueue and validate tasks."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.statuses import LACKS_FILE
from reeltrace.functions.text import day_key
from reeltrace.operators.tasks import (
    DOWNLOAD_QUEUE,
    DOWNLOAD_QUEUES,
    MATCH_QUEUE,
    RETRY_QUEUE,
    parse_download_tasks,
    parse_match_tasks,
)
from reeltrace.operators.worklists import (
    build_storage_paths,
    summarize_retries,
    summarize_scope,
)
from reeltrace.plans import dispatch
from reeltrace.plans.run import Run
from reeltrace.queries.snapshot import SCOPE, read, create_trial_run
from reeltrace.runtime import union_all
from reeltrace.schemas import DOWNLOAD_TASKS, QUARANTINE, TASK_MESSAGES, URL_LEDGER
from reeltrace.sources.queues import read_queues

_TASK_DATE = f"{day_key('url_date')} AS task_date"
_DOWNLOAD_FIELDS = (
    "url",
    "domain",
    "csv_file",
    "csv_file_number",
    "file_name AS filename",
    _TASK_DATE,
    "download_count",
    "status",
)


def dispatch_new_downloads(spark: SparkSession, tables: str) -> DataFrame:
    """Enqueue and claim all new in-scope URLs, and return the tasks read back from the queue."""
    run = create_trial_run(spark, tables)
    dispatch.dispatch_new_downloads(run)
    tasks = parse_download_tasks(
        read_queues(spark, run.state.queue_root, DOWNLOAD_QUEUE)
    )
    return _with_status(run, tasks).selectExpr("id", "batch_no", *_DOWNLOAD_FIELDS)


def dispatch_download_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Enqueue and claim one batch of failed downloads, and return the tasks read back from the queue."""
    run = create_trial_run(spark, tables)
    dispatch.dispatch_download_retries(run)
    tasks = parse_download_tasks(read_queues(spark, run.state.queue_root, RETRY_QUEUE))
    return _with_status(run, tasks).selectExpr(
        "id", "int(message_id) AS task_no", *_DOWNLOAD_FIELDS
    )


def dispatch_match_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Enqueue and claim all recent failed lookups, and return the tasks read back from the queue."""
    run = create_trial_run(spark, tables)
    dispatch.dispatch_match_retries(run)
    tasks = parse_match_tasks(read_queues(spark, run.state.queue_root, MATCH_QUEUE))
    fields = (
        "file_md5",
        "csv_file",
        "csv_file_number",
        "video_path",
        "feature_dir",
        _TASK_DATE,
        "status",
    )
    return _with_status(run, tasks).selectExpr("id", "batch_no", *fields)


def requeue_stalled_tasks(spark: SparkSession, tables: str) -> DataFrame:
    """Requeue rows that have been in progress for over a day and return the queued tasks."""
    run = create_trial_run(spark, tables)
    dispatch.requeue_stalled_tasks(run)
    queued = read_queues(spark, run.state.queue_root, *DOWNLOAD_QUEUES, MATCH_QUEUE)
    return queued.selectExpr(
        "*", "json_tuple(body, 'id', 'date', 'url_date') AS (id, date, url_date)"
    ).selectExpr(
        "bigint(id) AS id",
        "queue_name",
        "coalesce(date, url_date) AS task_date",
        "size(json_object_keys(body)) AS n_keys",
        "body",
    )


def task_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the queued download tasks, quarantine invalid ones and return each message's validation result."""
    run = create_trial_run(spark, tables)
    dispatch.validate_download_tasks(run, read(spark, tables, TASK_MESSAGES))
    valid = run.state.read(DOWNLOAD_TASKS).selectExpr(
        "message_id",
        "queue_name",
        "'valid' AS verdict",
        "id AS url_id",
        "url_date AS task_date",
        "download_count",
    )
    return union_all([run.state.read(QUARANTINE).drop("source", "body"), valid])


def retry_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the retry cutoff date and the counts of in-flight retries and of retryable and abandoned failures."""
    return summarize_retries(read(spark, tables, URL_LEDGER), SCOPE)


def scope_filter(
    spark: SparkSession,
    tables: str,
    first_day: date | None = date(2024, 2, 1),
    last_day: date | None = date(2024, 4, 28),
) -> DataFrame:
    """Count each publisher's URLs that pass the allow-list and date filters, and its excluded URLs by reason."""
    return summarize_scope(
        read(spark, tables, URL_LEDGER),
        replace(SCOPE, first_day=first_day, last_day=last_day),
    )


def storage_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Return the download folder, feed path and result path of every URL that has no file yet."""
    return build_storage_paths(read(spark, tables, URL_LEDGER).where(LACKS_FILE))


def _with_status(run: Run, tasks: DataFrame) -> DataFrame:
    return tasks.join(run.state.read(URL_LEDGER).selectExpr("id", "status"), "id")
