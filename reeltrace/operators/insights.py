"""Reports on the URL ledger: processing progress, reuse savings and creative reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.statuses import (
    AWAITS_MATCH,
    IS_MATCHED,
    IS_OWNER,
    IS_UNMATCHED,
)
from reeltrace.runtime import exprs, union_all

_PUBLISHER = "coalesce(domain, '') AS domain"


def compute_funnel(ledger: DataFrame) -> DataFrame:
    """Count the rows at each pipeline stage per day and publisher, per day and overall."""
    stages = {
        "n_urls": "true",
        "n_waiting": "status IN ('new', 'downloading')",
        "n_download_failed": "status = 'download_failed'",
        "n_awaiting_match": AWAITS_MATCH,
        "n_query_failed": "status = 'query_failed'",
        "n_unmatched": IS_UNMATCHED,
        "n_matched": IS_MATCHED,
    }
    predicates = stages | {"n_unlabelled": "match_meta IS NULL"}
    base_counts = ledger.groupBy("url_date", F.expr(_PUBLISHER)).agg(
        *exprs(
            *(
                f"count_if({predicate}) AS {name}"
                for name, predicate in predicates.items()
            )
        )
    )
    rollup = base_counts.rollup("url_date", "domain").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in predicates))
    )
    return rollup.selectExpr(
        "CASE WHEN url_date IS NULL THEN 'all' WHEN domain IS NULL THEN 'day' ELSE 'day_domain' END AS grain",
        "url_date",
        "domain",
        *stages,
        "n_unlabelled / n_urls AS fail_share",
    )


def compute_reuse_savings(ledger: DataFrame) -> DataFrame:
    """Compute the daily savings from reuse by name and by digest, and the number of duplicate downloads."""
    owners = ledger.where(IS_OWNER)
    daily_stats = ledger.groupBy("url_date").agg(
        *exprs(
            f"count_if({IS_OWNER}) AS n_fetched",
            f"sum(file_size) FILTER (WHERE {IS_OWNER}) AS bytes_fetched",
            f"count_if({IS_OWNER} AND file_md5 IS NOT NULL) AS n_refetched",
            f"count_if({IS_MATCHED} AND coalesce(query_count, 0) = 0) AS n_digest_reused",
            "sum(query_count) AS n_lookups",
        )
    )
    reuse_counts = (
        ledger.where("brother_id != id")
        .groupBy("url_date", "brother_id")
        .agg(F.expr("count(*) AS n"))
    )
    savings = reuse_counts.join(
        owners.selectExpr("brother_id", "file_size"), "brother_id"
    ).selectExpr("url_date", "n AS n_name_reused", "n * file_size AS bytes_saved")
    first_fetches = (
        owners.where("file_md5 IS NOT NULL")
        .groupBy("file_md5")
        .agg(F.expr("min(url_date) AS url_date"))
        .selectExpr("url_date", "-1L AS n_refetched")
    )
    measures = "n_fetched bytes_fetched n_name_reused bytes_saved n_refetched n_digest_reused n_lookups"
    totals = (f"coalesce(sum({name}), 0) AS {name}" for name in measures.split())
    return (
        union_all([daily_stats, savings, first_fetches])
        .groupBy("url_date")
        .agg(*exprs(*totals))
    )


def compute_reach(
    ledger: DataFrame, creative_ledger: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute the reach counts, date range and source creative for each indexed or observed label."""
    occurrences = (
        ledger.where("match_meta IS NOT NULL")
        .groupBy(F.expr("match_meta AS label"), "file_md5", "domain", "url_date")
        .agg(F.expr("count(*) AS n"))
    )
    counts = {
        "n_urls": "sum(n)",
        "n_files": "count(DISTINCT file_md5)",
        "n_publishers": "count(DISTINCT nullif(domain, ''))",
        "n_days": "count(DISTINCT url_date)",
    }
    label_stats = occurrences.groupBy("label").agg(
        *exprs(*(f"{count} AS {name}" for name, count in counts.items())),
        *exprs("min(url_date) AS first_day", "max(url_date) AS last_day"),
    )
    source_creatives = creative_ledger.groupBy(F.expr("match_meta AS label")).agg(
        F.expr("min_by(filename, id) AS creative_filename")
    )
    labels = label_stats.join(
        index.selectExpr("label", "true AS in_index"), "label", "full"
    )
    return labels.join(source_creatives, "label", "left").fillna(
        dict.fromkeys(counts, 0) | {"in_index": False}
    )


def get_top_creatives(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent labels per publisher and month, with their share of the group's labelled rows."""
    label_counts = (
        ledger.where("match_meta IS NOT NULL AND domain != ''")
        .groupBy(
            "domain",
            *exprs("trunc(url_date, 'month') AS month_start", "match_meta AS label"),
        )
        .agg(F.expr("count(*) AS n_urls"))
    )
    rank = "row_number() OVER (PARTITION BY domain, month_start ORDER BY n_urls DESC, label)"
    # Compute totals outside the window so Spark can apply the per-group limit before the shuffle.
    top_labels = label_counts.selectExpr("*", f"{rank} AS rank_no").where(
        f"rank_no <= {limit}"
    )
    totals = label_counts.groupBy("domain", "month_start").agg(
        F.expr("sum(n_urls) AS n_all")
    )
    return top_labels.join(totals, ["domain", "month_start"]).selectExpr(
        "domain",
        "month_start",
        "rank_no",
        "label",
        "n_urls",
        "n_urls / n_all AS url_share",
    )


def estimate_reach(ledger: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate each publisher's distinct URLs, files and labels per month, and overall by merging monthly HLL sketches.

    The default precision gives a standard error of about 1.2%.
    """
    measures = {"n_urls": "url", "n_files": "file_md5", "n_labels": "match_meta"}
    # Hash the values first because sketches ignore empty strings, which must be counted here.
    sketches = (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {precision_bits}) AS {name}"
        for name, column in measures.items()
    )
    monthly_sketches = ledger.groupBy(
        *exprs(_PUBLISHER, "trunc(url_date, 'month') AS month")
    ).agg(*exprs("count(*) AS n_rows", *sketches))
    periods = monthly_sketches.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in measures
    )
    return periods.groupBy("domain", "period").agg(
        *exprs("sum(n_rows) AS n_rows", *estimates)
    )


def estimate_download_quantiles(ledger: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p90 and p99 of download metrics per publisher, with a relative rank error of ``1 / accuracy``."""
    is_failed = "status = 'download_failed'"
    metrics = ledger.where(f"{IS_OWNER} OR {is_failed}").selectExpr(
        _PUBLISHER,
        f"""stack(4, 'speed', {IS_OWNER}, bigint(download_speed),
                     'size', {IS_OWNER}, file_size,
                     'attempts', {IS_OWNER}, bigint(download_count),
                     'failed_size', {is_failed}, file_size) AS (metric, applies, value)""",
    )
    quantiles = (
        metrics.where("applies AND value IS NOT NULL")
        .groupBy("domain", "metric")
        .agg(
            *exprs(
                "count(*) AS n_values",
                f"approx_percentile(value, array(0.5, 0.9, 0.99), {accuracy}) AS p",
            )
        )
    )
    return quantiles.selectExpr(
        "domain", "metric", "n_values", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
