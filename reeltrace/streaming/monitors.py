"""Streaming metrics for the queues and a plug-in matcher. Input may be duplicated or arrive arbitrarily late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltrace.functions.sql import is_in
from reeltrace.operators.matching import classify_runs
from reeltrace.operators.tasks import DOWNLOAD_QUEUES, MATCH_QUEUE, with_url_id
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize, exprs, union_all
from reeltrace.schemas import HANDOFFS, QUEUE_VOLUME, SENT_TASKS, URL_MATCH_STATE, Table
from reeltrace.sources.queues import MESSAGE_KEY, normalize_messages
from reeltrace.streaming.runner import for_each_batch


def track_match_state(
    run: Run, matcher_results: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep ``URL_MATCH_STATE`` up to date. Runs may be duplicated or arbitrarily late, so there is no watermark."""
    matcher_runs = (
        classify_runs(matcher_results)
        .where("outcome != 'extracted'")
        .dropDuplicates(["run_id"])
    )
    is_successful = "outcome IN ('matched', 'no_match')"
    url_aggregates = matcher_runs.groupBy("url_id").agg(
        *exprs(
            "count(*) AS n_attempts",
            f"max(struct(finished_at, run_id, outcome, {is_successful} AS answered)) AS last",
            f"max(IF({is_successful}, struct(finished_at, run_id, label), NULL)) AS answer",
        )
    )
    match_states = url_aggregates.selectExpr(
        "url_id",
        "n_attempts",
        "last.run_id AS last_run_id",
        "last.outcome AS last_outcome",
        "IF(last.answered, 'query_success', 'query_failed') AS status",
        "answer.label AS match_meta",
    )
    return for_each_batch(
        run,
        "match_state",
        match_states,
        _make_upsert_handler(URL_MATCH_STATE),
        interval,
        "update",
    )


def track_queue_volume(
    run: Run, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep ``QUEUE_VOLUME`` up to date. A message counts toward the hour it was sent, however late it arrives."""
    deliveries = normalize_messages(messages).selectExpr(
        *MESSAGE_KEY,
        "timestamp_seconds(unix_seconds(sent_at) - pmod(unix_seconds(sent_at), 3600)) AS hour_start",
        "coalesce(octet_length(body), 0) AS n_bytes",
    )
    first_deliveries = deliveries.dropDuplicates(list(MESSAGE_KEY)).selectExpr(
        "*", "true AS is_first"
    )
    hourly_volume = (
        first_deliveries.union(deliveries.selectExpr("*", "false"))
        .groupBy("queue_name", "hour_start")
        .agg(
            *exprs(
                "count_if(NOT is_first) AS n_deliveries",
                "count_if(is_first) AS n_messages",
                "sum(IF(is_first, n_bytes, 0)) AS body_bytes",
            )
        )
        .selectExpr("*", "n_deliveries - n_messages AS n_redelivered")
    )
    return for_each_batch(
        run,
        "queue_volume",
        hourly_volume,
        _make_upsert_handler(QUEUE_VOLUME),
        interval,
        "update",
    )


def track_handoffs(
    run: Run,
    messages: DataFrame,
    interval: str | None = None,
    within_seconds: int = 3_600,
) -> StreamingQuery:
    """Append to ``HANDOFFS`` each pair of a download task and a same-URL match task sent up to ``within_seconds`` later.

    Each micro-batch is joined with itself and the stored messages for its URLs, so late messages are always paired. The
    stored messages are also used to drop redeliveries, which have the same URL.
    """

    def append_handoffs(run: Run, batch_df: DataFrame) -> None:
        incoming_tasks = materialize(
            with_url_id(normalize_messages(batch_df).distinct())
        )
        stored_tasks = run.state.find(SENT_TASKS, incoming_tasks)
        new_tasks = materialize(
            incoming_tasks.join(stored_tasks, list(MESSAGE_KEY), "anti")
        )
        sent_tasks = union_all(
            [new_tasks.selectExpr("*", "true AS is_new"), stored_tasks]
        )
        with run.state.commit() as commit:
            commit.append(SENT_TASKS, new_tasks)
            commit.append(HANDOFFS, _join_handoffs(sent_tasks, within_seconds))

    return for_each_batch(run, "handoffs", messages, append_handoffs, interval)


def _join_handoffs(sent_tasks: DataFrame, within_seconds: int) -> DataFrame:
    # Add a time bucket to the join key to avoid comparing every pair of messages for a frequently sent URL.
    time_bucket = f"floor(unix_seconds(sent_at) / {within_seconds})"
    downloads = sent_tasks.where(is_in("queue_name", DOWNLOAD_QUEUES))
    downloads = downloads.selectExpr(
        "*", f"explode(array({time_bucket}, {time_bucket} + 1)) AS period"
    ).alias("d")
    matches = (
        sent_tasks.where(f"queue_name = '{MATCH_QUEUE}'")
        .selectExpr("*", f"{time_bucket} AS period")
        .alias("m")
    )
    join_condition = f"""d.url_id = m.url_id AND d.period = m.period AND (d.is_new OR m.is_new)
                  AND m.sent_at >= d.sent_at AND m.sent_at <= d.sent_at + INTERVAL {within_seconds} SECONDS"""
    return downloads.join(matches, F.expr(join_condition)).selectExpr(
        "d.message_id AS download_message_id",
        "m.message_id AS match_message_id",
        "d.url_id",
        "d.queue_name",
        "(unix_micros(m.sent_at) - unix_micros(d.sent_at)) DIV 1000 AS latency_ms",
    )


def _make_upsert_handler(table: Table) -> Callable[[Run, DataFrame], None]:
    """Return a handler that upserts into ``table``. It is idempotent because updates hold totals, not increments."""

    def upsert(run: Run, updates: DataFrame) -> None:
        with run.state.commit() as commit:
            commit.update(table, updates)

    return upsert
