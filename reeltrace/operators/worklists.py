"""Select the ledger rows that are due for a download or a match retry.

Most rules are SQL predicates, so the same condition selects a row and is rechecked when the row is claimed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import (
    FEED_ROOT,
    RESULT_ROOT,
    asset_folder,
    in_day_folder,
    result_name,
    is_safe_path_segment,
)
from reeltrace.functions.sql import literal, is_in
from reeltrace.functions.statuses import IS_OPEN
from reeltrace.runtime import exprs
from reeltrace.settings import ALL_PUBLISHERS, DispatchLimits, Scope

_IN_FLIGHT = "status = 'downloading' AND download_count > 0"


@dataclass(frozen=True)
class WorkList:
    """A filter that selects a job's candidate rows by status and optional scope. Matched rows are always excluded."""

    statuses: tuple[str, ...]
    scope: Scope | None = None

    @property
    def where(self) -> str:
        return f"({is_in('status', self.statuses)} AND {IS_OPEN} AND {in_scope_sql(self.scope) if self.scope else 'true'})"

    @property
    def publishers(self) -> tuple[str, ...] | None:
        """The publisher allowlist, or None if all publishers are allowed."""
        return (
            self.scope.publishers
            if self.scope and ALL_PUBLISHERS not in self.scope.publishers
            else None
        )

    def covers(self, day: str) -> bool:
        """Return whether a feed day, given as an ISO date string, is within the worklist's date range."""
        return not self.scope or str(self.scope.first_day or day) <= day <= str(
            self.scope.last_day or day
        )


WITHOUT_FILE = WorkList(("new", "downloading", "download_failed"))
TO_DOWNLOAD = WorkList(("downloading",))
FAILED_DOWNLOADS = WorkList(("download_failed",))
TO_MATCH = WorkList(("download_success", "query"))
FAILED_MATCHES = WorkList(("query_failed",))
IN_PROGRESS = WorkList((*TO_DOWNLOAD.statuses, *TO_MATCH.statuses))
UNMATCHED = WorkList(("query_success",))


def new_urls_worklist(scope: Scope) -> WorkList:
    return WorkList(("new",), scope)


def recent_downloads_worklist(scope: Scope, horizon: date | None) -> WorkList:
    """Return the worklist of running and failed downloads in scope, on or after the retry horizon."""
    first_day = max(filter(None, (scope.first_day, horizon)), default=None)
    return WorkList(
        ("downloading", "download_failed"), replace(scope, first_day=first_day)
    )


def in_scope_sql(scope: Scope) -> str:
    return f"(is_valid_url AND {_publisher_allowed_sql(scope)} AND {_in_date_range_sql(scope)})"


def first_download_due_sql(scope: Scope) -> str:
    return f"(status = 'new' AND {in_scope_sql(scope)})"


def download_retry_due_sql(
    scope: Scope, limits: DispatchLimits, horizon: date | None
) -> str:
    """Return a predicate for failed downloads within the scope, retry horizon and size limit. Attempts are uncapped."""
    return f"(status = 'download_failed' AND {in_scope_sql(scope)} AND {_within_horizon_sql(horizon)} AND {_within_size_limit_sql(limits)})"


def match_retry_due_sql(limits: DispatchLimits, as_of: datetime) -> str:
    cutoff = as_of - timedelta(seconds=limits.match_max_age_seconds)
    return f"(status = 'query_failed' AND created_at > {literal(cutoff)})"


def newest_day(ledger: DataFrame) -> date | None:
    return ledger.agg(F.expr("max(url_date)")).first()[0]


def get_retry_horizon(latest_day: date | None, limits: DispatchLimits) -> date | None:
    """Return the earliest feed day eligible for download retries, based on the latest feed day, not the wall clock."""
    if latest_day is None or limits.retry_day_offset > 0:
        return None
    return latest_day + timedelta(limits.retry_day_offset)


def summarize_retries(
    ledger: DataFrame,
    scope: Scope,
    limits: DispatchLimits = DispatchLimits(),
    latest_day: date | None = None,
) -> DataFrame:
    """Return one row with the horizon, the in-flight, retryable and abandoned counts, and whether more retries may start.

    When summarizing a subset of the ledger, pass the ``latest_day`` of the full ledger.
    """
    latest_day = latest_day or newest_day(ledger)
    horizon = get_retry_horizon(latest_day, limits)
    is_recent = _within_horizon_sql(horizon)
    within_size_limit = _within_size_limit_sql(limits)
    is_failed = "status = 'download_failed'"
    counts = ledger.where(
        f"{in_scope_sql(scope)} AND status IN ('downloading', 'download_failed')"
    ).agg(
        *exprs(
            f"count_if({_IN_FLIGHT} AND {is_recent} AND {within_size_limit}) AS n_in_flight",
            f"count_if({is_failed} AND {is_recent} AND {within_size_limit}) AS n_retryable",
            f"count_if({is_failed} AND {is_recent} AND {within_size_limit} IS NOT TRUE) AS n_too_large",
            f"count_if({is_failed} AND NOT {is_recent}) AS n_expired",
        )
    )
    return counts.selectExpr(
        f"date({literal(latest_day)}) AS newest_day",
        f"date({literal(horizon)}) AS horizon_day",
        "*",
        f"n_in_flight <= {limits.retry_max_in_flight} AS may_retry",
    )


def summarize_scope(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Count in-scope and excluded rows per publisher. Excluded rows count under the first reason that applies."""
    is_allowed = _publisher_allowed_sql(scope)
    in_range = _in_date_range_sql(scope)
    return ledger.groupBy(F.expr("coalesce(domain, '') AS domain")).agg(
        *exprs(
            "count(*) AS n_urls",
            "count_if(NOT is_valid_url) AS n_invalid",
            f"count_if(is_valid_url AND {is_allowed} IS NOT TRUE) AS n_not_allowed",
            f"count_if(is_valid_url AND {is_allowed} AND NOT {in_range}) AS n_out_of_range",
            f"count_if({in_scope_sql(scope)}) AS n_in_scope",
        )
    )


def build_storage_paths(df: DataFrame) -> DataFrame:
    """Build each row's download folder, feed path and result path. Feed names that allow path traversal yield nulls."""
    sanitized_df = df.withColumn(
        "csv_file", F.expr(f"IF({is_safe_path_segment('csv_file')}, csv_file, NULL)")
    )
    return sanitized_df.selectExpr(
        "id",
        f"{asset_folder()} AS asset_dir",
        f"{in_day_folder(FEED_ROOT, 'url_date', 'csv_file')} AS feed_path",
        f"{in_day_folder(RESULT_ROOT, 'url_date', result_name('csv_file'))} AS result_path",
    )


def _publisher_allowed_sql(scope: Scope) -> str:
    return (
        "true"
        if ALL_PUBLISHERS in scope.publishers
        else is_in("domain", scope.publishers)
    )


def _in_date_range_sql(scope: Scope) -> str:
    bounds = ((">=", scope.first_day), ("<=", scope.last_day))
    return (
        "("
        + (
            " AND ".join(f"url_date {op} {literal(day)}" for op, day in bounds if day)
            or "true"
        )
        + ")"
    )


def _within_horizon_sql(horizon: date | None) -> str:
    return f"(url_date >= {literal(horizon)})" if horizon else "true"


def _within_size_limit_sql(limits: DispatchLimits) -> str:
    return f"(file_size <= {limits.retry_max_bytes})"
