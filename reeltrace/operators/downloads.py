"""Resolve each download task by reusing the file of an owner with the same name and publisher, or by fetching it.

An *owner* is a row that fetched its own file. The result matches sequential processing: after a failed fetch
the next task can become the owner, and an expired owner is replaced. Per-name processing is pre-aggregated
to at most one row per day, so an ad that makes up a third of the feeds does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import response_path, sanitize_name, task_folder
from reeltrace.functions.sql import evaluate_once
from reeltrace.functions.statuses import IS_OWNER
from reeltrace.functions.urls import fallback_url
from reeltrace.operators.skew import anti_join, lookup_join, filter_by_keys
from reeltrace.runtime import (
    materialize,
    materialize_with_metric,
    exprs,
    spill,
    union_all,
)
from reeltrace.schemas import RESPONSES
from reeltrace.settings import DownloadRule
from reeltrace.sources.contents import locate_blobs
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.media import MediaStore

NAME_COLUMNS = ("file_name", "domain")


def is_reusable(rule: DownloadRule) -> str:
    """Return a SQL predicate that is true if a row's name and publisher are specific enough to identify its content."""
    return f"(octet_length(file_name) > {rule.generic_name_bytes} AND domain != '')"


def ledger_owners(ledger: DataFrame) -> DataFrame:
    """Return the ledger's owners with a null ``message_id``, which streaming owners use to break ties on id."""
    return ledger.where(IS_OWNER).selectExpr(
        "id",
        "bigint(NULL) AS message_id",
        *NAME_COLUMNS,
        "url_date",
        "file_md5",
        "video_path",
    )


def with_owner(
    df: DataFrame, owners: DataFrame, rule: DownloadRule = DownloadRule()
) -> DataFrame:
    """Add ``owner``: the lowest-id unexpired owner with the row's name and publisher, or null.

    Owners dated after the row are also eligible.
    """
    daily_owners = (
        owners.where(is_reusable(rule))
        .groupBy(*NAME_COLUMNS, "url_date")
        .agg(
            F.expr(
                "min(struct(id, message_id, url_date, file_md5, video_path)) AS owner"
            )
        )
    )
    lookup_keys = (
        df.where(is_reusable(rule)).selectExpr(*NAME_COLUMNS, "url_date").distinct()
    )
    # Ordered by expiry date descending, the window frame for a day contains exactly its eligible owners.
    expiries = daily_owners.selectExpr(
        *NAME_COLUMNS, f"date_add(url_date, {rule.reuse_days}) AS url_date", "owner"
    )
    best_owner_sql = (
        "min(owner) OVER (PARTITION BY file_name, domain ORDER BY url_date DESC)"
    )
    owner_lookup = (
        union_all([lookup_keys, expiries])
        .selectExpr("*", f"{best_owner_sql} AS best")
        .where("owner IS NULL")
    )
    return lookup_join(
        df,
        owner_lookup.selectExpr(*NAME_COLUMNS, "url_date", "best AS owner"),
        *NAME_COLUMNS,
        "url_date",
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Derive the outcome of each response. A successful fetch has a zero exit code and a non-empty file."""
    return (
        locate_blobs(responses)
        .selectExpr("*", "(exit_code = 0 AND file_size > 0) IS TRUE AS fetched")
        .selectExpr(
            "url",
            "fetched",
            "exit_code",
            "file_size",
            "IF(fetched, file_md5, NULL) AS file_md5",
            "IF(fetched AND elapsed_ms > 0, (file_size DIV 1024) * 1000 DIV elapsed_ms, 0) AS download_speed",
            "location",
        )
    )


def fetch_distinct_urls(
    df: DataFrame, fetcher: Fetcher, store: MediaStore
) -> DataFrame:
    """Fetch each distinct ``url`` into the store, without reuse or fallback. The result has the ``RESPONSES`` schema."""
    urls = df.selectExpr("url").distinct()
    known = fetcher.known(df.sparkSession)
    responses = filter_by_keys(known, urls, "url")
    path = response_path("url")
    if fetcher.transfer is not None:
        requests = anti_join(urls, known, "url").selectExpr(
            "md5(url) AS lane", "url AS turn", "url", f"{path} AS file_path"
        )
        responses = responses.unionByName(fetcher.fetch(requests, store))
    responses = materialize(
        responses.selectExpr(
            "*", f"IF(exit_code = 0 AND file_size > 0, {path}, NULL) AS file_path"
        )
    )
    store.put(responses.where("file_path IS NOT NULL"))
    return RESPONSES.conform(
        responses.selectExpr("*", f"{store.uri('file_path')} AS file")
    )


def with_response(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Join :func:`response_outcomes` on ``url``. A missing response counts as a zero-byte failure."""
    failure_defaults = {"fetched": False, "file_size": 0, "download_speed": 0}
    return lookup_join(df, response_outcomes(responses).drop("location"), "url").fillna(
        failure_defaults
    )


def try_fallbacks(
    ledger: DataFrame, responses: DataFrame, rule: DownloadRule = DownloadRule()
) -> DataFrame:
    """Return the fallback URL for each repeatedly failed download and whether it would succeed."""
    repeated_failures = ledger.where(
        f"status = 'download_failed' AND download_count >= {rule.fallback_after_attempts}"
    )
    attempts = with_response(
        repeated_failures.selectExpr(
            "id", f"{evaluate_once(fallback_url('url'))} AS url"
        ),
        responses,
    )
    return attempts.selectExpr("id", "url AS fallback_url", "fetched AS recovers")


def download(
    tasks: DataFrame,
    owners: DataFrame,
    fetcher: Fetcher,
    store: MediaStore | None = None,
    rule: DownloadRule = DownloadRule(),
    folder: str = task_folder(),
) -> DataFrame:
    """Resolve tasks (ledger rows with a unique sort key ``turn``) as ``reused``, ``fetched`` or ``failed``.

    For a fetched file, ``video_path`` is its destination under the task's ``folder`` and ``location`` points to its bytes.
    A live transfer writes directly to that destination in the ``store``. The result is materialized.
    """
    task_columns = (
        "id",
        "turn",
        *NAME_COLUMNS,
        "url_date",
        "csv_file",
        "csv_file_number",
    )
    fallback_eligible = (
        f"owner IS NULL AND download_count >= {rule.fallback_after_attempts}"
    )
    requests = with_owner(
        tasks.selectExpr(*task_columns, "url", "download_count"), owners, rule
    ).selectExpr(
        *task_columns,
        "owner",
        "IF(owner IS NULL, url, NULL) AS url",
        f"IF(owner IS NULL, concat({folder}, '/', {sanitize_name('file_name')}), NULL) AS video_path",
        evaluate_once(f"IF({fallback_eligible}, {fallback_url('url')}, NULL)")
        + " AS fallback",
    )
    requests = materialize(requests)
    urls = requests.selectExpr("explode(array(url, fallback)) AS url")
    responses = filter_by_keys(fetcher.known(tasks.sparkSession), urls, "url")
    is_pending = "outcome != 'reused' AND size(untried.urls) > 0"
    while True:
        outcomes, any_pending = materialize_with_metric(
            _resolve_outcomes(requests, responses, rule), f"bool_or({is_pending})"
        )
        if fetcher.transfer is None or not any_pending:
            return outcomes.drop("untried")
        responses = spill(
            responses.unionByName(
                fetcher.fetch(
                    _build_fetch_groups(outcomes.where(is_pending), rule), store
                )
            )
        )


def _within_reuse_window(
    owner: str, rule: DownloadRule, date_column: str = "url_date"
) -> str:
    return f"datediff({date_column}, {owner}.url_date) <= {rule.reuse_days}"


def _resolve_outcomes(
    requests: DataFrame, responses: DataFrame, rule: DownloadRule
) -> DataFrame:
    """Compute task outcomes, treating URLs without a response as failed and listing them in ``untried``."""
    results = response_outcomes(responses).selectExpr("url", "struct(*) AS result")
    joined = lookup_join(requests, results.toDF("url", "direct"), "url")
    joined = lookup_join(joined, results.toDF("fallback", "second"), "fallback")
    needs_fallback = "(fallback IS NOT NULL AND direct.fetched IS NOT TRUE)"
    attempts = joined.selectExpr(
        "* EXCEPT (url, fallback, direct, second)",
        f"IF({needs_fallback}, second, direct) AS result",
        f"""array_compact(array(IF(direct IS NULL, url, NULL),
                                IF({needs_fallback} AND second IS NULL, fallback, NULL))) AS untried""",
    )
    attempts = materialize(attempts)

    prior_owner = f"array_min(filter(heirs, heir -> heir.turn < turn AND {_within_reuse_window('heir', rule)}))"
    candidates = lookup_join(
        attempts, _select_new_owners(attempts, rule), *NAME_COLUMNS
    ).selectExpr("*", f"{prior_owner} AS heir")
    resolved = candidates.selectExpr(
        "*",
        """CASE WHEN heir.id < owner.id OR (owner IS NULL AND heir IS NOT NULL)
                    THEN struct(heir.id, heir.file_md5, heir.video_path)
                WHEN owner IS NOT NULL THEN struct(owner.id, owner.file_md5, owner.video_path)
                WHEN result.fetched THEN struct(id, result.file_md5, video_path) END AS file""",
        """CASE WHEN owner IS NOT NULL OR heir IS NOT NULL THEN 'reused'
                WHEN result.fetched THEN 'fetched' ELSE 'failed' END AS outcome""",
    )
    return resolved.selectExpr(
        "id",
        "turn",
        *NAME_COLUMNS,
        "url_date",
        "csv_file",
        "csv_file_number",
        "outcome",
        "file.id AS brother_id",
        "file.file_md5",
        "file.video_path",
        "IF(outcome = 'reused', NULL, coalesce(result.file_size, 0)) AS file_size",
        "IF(outcome = 'fetched', result.download_speed, NULL) AS download_speed",
        "IF(outcome = 'fetched', result.location, NULL) AS location",
        "struct(untried AS urls, video_path AS file_path) AS untried",
    )


def _select_new_owners(attempts: DataFrame, rule: DownloadRule) -> DataFrame:
    """Select the new owners for each name: successful fetches outside the previous owner's reuse window."""
    first_per_day = (
        attempts.where(f"result.fetched AND {is_reusable(rule)}")
        .groupBy(*NAME_COLUMNS, "url_date")
        .agg(
            F.expr(
                "min(struct(turn, struct(id, turn, url_date, result.file_md5, video_path) AS task)) first"
            )
        )
    )
    tasks_by_name = first_per_day.groupBy(*NAME_COLUMNS).agg(
        F.expr("sort_array(collect_list(first)).task AS tasks")
    )
    can_reuse = _within_reuse_window("element_at(heirs, -1)", rule, "task.url_date")
    merge_sql = f"(heirs, task) -> IF({can_reuse}, heirs, array_append(heirs, task))"
    return tasks_by_name.selectExpr(
        *NAME_COLUMNS, f"aggregate(tasks, array(get(tasks, 0)), {merge_sql}) AS heirs"
    )


def _build_fetch_groups(pending: DataFrame, rule: DownloadRule) -> DataFrame:
    """Assign pending URLs to fetch groups (``lane``), each of which stops at its first success.

    A reusable name maps to one group, so nothing is fetched for a task that can reuse a file. Other tasks share a group
    only if they have the same URLs.
    """
    group_key = f"IF({is_reusable(rule)}, to_json(struct({', '.join(NAME_COLUMNS)})), to_json(untried.urls))"
    urls = pending.selectExpr(
        f"md5({group_key}) AS lane",
        "turn",
        "untried.file_path",
        "posexplode(untried.urls) AS (choice, url)",
    )
    first_request_aggs = exprs(
        "min(struct(turn, choice)) AS turn", "min_by(file_path, turn) AS file_path"
    )
    return urls.groupBy("lane", "url").agg(*first_request_aggs)
