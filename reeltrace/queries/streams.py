"""Queries that run the streaming jobs over a snapshot to completion and return the persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltrace.functions.layout import CREATIVE_ROOT, FEED_ROOT
from reeltrace.functions.statuses import AWAITS_DOWNLOAD, AWAITS_MATCH
from reeltrace.operators.downloads import with_owner
from reeltrace.operators.skew import lookup_join
from reeltrace.operators.tasks import MATCH_QUEUE
from reeltrace.plans.run import Run
from reeltrace.queries.feeds import IMPORTED_COLUMNS
from reeltrace.queries.snapshot import read, restore_lists, stream, create_trial_run
from reeltrace.runtime import union_all
from reeltrace.schemas import (
    CREATIVE_DAYS,
    CREATIVE_LEDGER,
    DOWNLOAD_LOG,
    HANDOFFS,
    LIST_LINES,
    MATCH_LOG,
    MATCHER_RESULTS,
    QUARANTINE,
    QUEUE_VOLUME,
    TASK_MESSAGES,
    URL_LEDGER,
    URL_MATCH_STATE,
)
from reeltrace.sources.queues import MESSAGE_KEY, RELAYED_SOURCE
from reeltrace.streaming import arrivals, monitors, workers


def stream_feed_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import each day's feed when its manifest arrives and return the appended ledger rows."""
    run = create_trial_run(spark, tables_dir, in_folders=[LIST_LINES])
    restore_lists(read(spark, tables_dir, LIST_LINES), FEED_ROOT, run.inbox)
    _drain_stream(run, arrivals.watch_feeds(run))
    prev_max_id = (
        read(spark, tables_dir, URL_LEDGER).agg(F.expr("greatest(max(id), 0)")).scalar()
    )
    return (
        run.state.read(URL_LEDGER)
        .where(F.col("id") > prev_max_id)
        .selectExpr("ad_idc", *IMPORTED_COLUMNS)
    )


def stream_register_creatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each day's creatives when their list arrives and return the persisted results."""
    run = create_trial_run(spark, tables_dir, in_folders=[LIST_LINES])
    restore_lists(read(spark, tables_dir, LIST_LINES), CREATIVE_ROOT, run.inbox)
    _drain_stream(run, arrivals.watch_creatives(run))
    new_days = run.state.read(CREATIVE_DAYS).join(
        read(spark, tables_dir, CREATIVE_DAYS), "video_date", "anti"
    )
    creatives_df = run.state.read(CREATIVE_LEDGER).join(
        F.broadcast(new_days.select("video_date", "num")), "video_date"
    )
    # An interrupted run may have left rows past the end of the list, or duplicates for one position.
    in_range_df = creatives_df.where("number BETWEEN 1 AND num")
    return in_range_df.selectExpr(
        "video_date", "number", "filename", "status", "match_meta"
    ).distinct()


def stream_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume both download queues and return the outcome of each valid message."""
    run = create_trial_run(spark, tables_dir)
    _drain_stream(
        run, workers.consume_downloads(run, stream(spark, tables_dir, TASK_MESSAGES))
    )
    log_df = run.state.read(DOWNLOAD_LOG)
    return log_df.selectExpr(
        "message_id", "id AS url_id", "outcome", "brother_id", "file_md5"
    )


def stream_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the match queue and return the outcome of each valid message."""
    run = create_trial_run(spark, tables_dir)
    _drain_stream(
        run, workers.consume_matches(run, stream(spark, tables_dir, TASK_MESSAGES))
    )
    return run.state.read(MATCH_LOG).selectExpr(
        "message_id", "id AS url_id", "outcome", "match_meta"
    )


def stream_download_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both workers as one service and return the outcomes of each message and its downstream match task."""
    run = create_trial_run(spark, tables_dir)
    workers.start_workers(run, stream(spark, tables_dir, TASK_MESSAGES))
    rejected_df = run.state.read(QUARANTINE).selectExpr(
        *MESSAGE_KEY, "'quarantined' AS outcome"
    )
    incoming_df = union_all([run.state.read(DOWNLOAD_LOG), rejected_df]).where(
        "source = ''"
    )
    relayed_df = incoming_df.selectExpr(
        "message_id", f"{RELAYED_SOURCE} AS source", "queue_name", "id", "outcome"
    )
    match_df = union_all([run.state.read(MATCH_LOG), rejected_df]).selectExpr(
        "message_id", "source", "struct(*) match"
    )
    return relayed_df.join(match_df, ["message_id", "source"], "left").selectExpr(
        "message_id",
        "queue_name",
        "coalesce(id, match.id) AS url_id",
        f"IF(queue_name = '{MATCH_QUEUE}', NULL, outcome) AS download_outcome",
        "match.outcome AS match_outcome",
        "match.match_meta",
    )


def worker_reuse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the owner or donor whose result each in-progress URL can reuse, by key lookup rather than a full scan."""
    run = create_trial_run(spark, tables_dir)
    ledger = read(spark, tables_dir, URL_LEDGER)
    run.state.keep_guides(URL_LEDGER)
    claimed = ledger.where(AWAITS_DOWNLOAD)
    downloaded = ledger.where(AWAITS_MATCH).select("id", "status", "file_md5")
    with_owner_df = with_owner(claimed, workers.lookup_owners(run, claimed))
    donors_df = workers.lookup_donors(run, downloaded).selectExpr(
        "file_md5", "id AS donor_id", "match_meta"
    )
    download_reuse_df = with_owner_df.selectExpr(
        "id", "status", "owner.id AS owner_id", "owner.file_md5"
    )
    return union_all(
        [download_reuse_df, lookup_join(downloaded, donors_df, "file_md5")]
    )


def stream_matcher_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the plug-in matcher's log and return the latest state of each URL."""
    run = create_trial_run(spark, tables_dir)
    _drain_stream(
        run, monitors.track_match_state(run, stream(spark, tables_dir, MATCHER_RESULTS))
    )
    return run.state.read(URL_MATCH_STATE)


def stream_queue_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the queues and return their hourly message volume and redelivery counts."""
    run = create_trial_run(spark, tables_dir)
    _drain_stream(
        run, monitors.track_queue_volume(run, stream(spark, tables_dir, TASK_MESSAGES))
    )
    return run.state.read(QUEUE_VOLUME)


def stream_handoff_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latency from each download task to its match task, using a stream-stream join of the queues."""
    run = create_trial_run(spark, tables_dir)
    _drain_stream(
        run, monitors.track_handoffs(run, stream(spark, tables_dir, TASK_MESSAGES))
    )
    return run.state.read(HANDOFFS)


def _drain_stream(run: Run, query: StreamingQuery) -> None:
    query.awaitTermination()
    run.state.refresh()
