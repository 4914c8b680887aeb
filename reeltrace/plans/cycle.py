"""Orchestrate jobs in sequence against a shared state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import literal
from reeltrace.plans import backfill, delivery, imports, ingestion, resolution
from reeltrace.plans.reports import URL_REPORT
from reeltrace.plans.run import Run
from reeltrace.runtime import exprs
from reeltrace.schemas import ALERTS, FINGERPRINT_INDEX, URL_LEDGER

STAGES = {
    imports.JOB: imports.daily_input,
    resolution.JOB: resolution.resolve_urls,
    ingestion.JOB: ingestion.ingest_creatives,
    backfill.JOB: backfill.backfill_unmatched,
    delivery.JOB: delivery.daily_return,
}


def daily_cycle(run: Run) -> DataFrame:
    """Run all daily jobs in order and return the result of :func:`summarize_cycle`.

    A rerun with the same run timestamp skips completed stages.
    """
    for name, stage in STAGES.items():
        if not run.has_finished(name):
            stage(run)
    return summarize_cycle(run)


def summarize_cycle(run: Run) -> DataFrame:
    """Summarize the ledger by feed day, including the labels registered and days delivered at this run timestamp."""
    as_of_sql = literal(run.as_of)
    count_exprs = {
        "n_urls": "count(*)",
        "n_new": "count_if(status = 'new')",
        "n_failed": "count_if(status IN ('download_failed', 'query_failed'))",
        "n_labelled": "count(match_meta)",
    }
    label_counts = (
        run.state.read(URL_LEDGER)
        .groupBy("url_date", "match_meta")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
    )
    new_labels = (
        run.state.read(FINGERPRINT_INDEX)
        .where(f"registered_at = {as_of_sql}")
        .selectExpr("label")
        .distinct()
    )
    daily_counts = (
        label_counts.join(new_labels, F.expr("match_meta = label"), "left")
        .groupBy("url_date")
        .agg(
            *exprs(*(f"sum({name}) AS {name}" for name in count_exprs)),
            *exprs("count(match_meta) AS n_labels", "count(label) AS n_new_labels"),
        )
    )
    delivery_alerts = run.state.read(ALERTS).where(
        f"kind = 'results_delivered' AND raised_at = {as_of_sql}"
    )
    delivered_days = delivery_alerts.selectExpr(
        "alert_day AS url_date", "true AS published"
    ).distinct()
    return daily_counts.join(delivered_days, "url_date", "left").fillna(
        {"published": False}
    )


def feed_to_report(run: Run) -> DataFrame:
    """Import pending feeds, resolve their URLs and deliver the results immediately. Returns the published files."""
    import_result = (
        imports.get_last_import(run)
        if run.has_finished(imports.JOB)
        else imports.daily_input(run)
    )
    resolution.resolve_urls(run)
    return URL_REPORT.deliver(import_result.rows(run), run.outbox)
