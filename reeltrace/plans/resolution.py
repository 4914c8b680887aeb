"""Resolve URLs to labels in three tiers, cheapest first: same name, same digest, similar fingerprint.

Downloaded files and extracted features are caches and are persisted immediately. The ledger is updated
in one commit at the end of a job, so rerunning an interrupted job never double-counts an attempt.

A job reads only the partitions with pending work, plus the historical file owners and label donors that it looks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.statuses import AWAITS_DOWNLOAD, AWAITS_MATCH
from reeltrace.functions.text import content_id
from reeltrace.operators.downloads import (
    download,
    fetch_distinct_urls,
    is_reusable,
    ledger_owners,
    with_response,
)
from reeltrace.operators.fingerprints import EXTRACTOR_FAILED
from reeltrace.operators.matching import (
    DONOR_COLUMNS,
    classify_runs,
    get_label_donors,
    match,
    to_match_outcomes,
)
from reeltrace.operators.merges import apply_downloads, apply_matches, claim_rows
from reeltrace.operators.similarity import find_best_matches
from reeltrace.operators.skew import lookup_join
from reeltrace.operators.tasks import MATCH_QUEUE, match_body_sql
from reeltrace.operators.worklists import (
    FAILED_MATCHES,
    IN_PROGRESS,
    TO_DOWNLOAD,
    TO_MATCH,
    WITHOUT_FILE,
    download_retry_due_sql,
    first_download_due_sql,
    match_retry_due_sql,
    new_urls_worklist,
    recent_downloads_worklist,
    get_retry_horizon,
)
from reeltrace.plans.digests import compute_incremental_digests
from reeltrace.plans.run import Run
from reeltrace.runtime import concurrently, materialize
from reeltrace.schemas import MERGED_RUNS, RESPONSES, UNKNOWN_RUNS, URL_LEDGER
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.guides import ANY_DONOR_LOOKUP, ANY_OWNER_LOOKUP
from reeltrace.sources.logs import filter_unlogged_rows

JOB = "resolve_urls"


def resolve_urls(run: Run) -> None:
    """Claim, download and match all rows that are due or in progress, in one pass and without queues.

    Failures are retried once per run timestamp, so rerunning a completed pass is a no-op.
    """
    scope = run.settings.scope
    limits = run.settings.dispatch
    worklists = [new_urls_worklist(scope), IN_PROGRESS]
    due_sql = first_download_due_sql(scope)
    if not run.has_finished(JOB):
        horizon = get_retry_horizon(run.ledger.newest_day(), limits)
        worklists += [recent_downloads_worklist(scope, horizon), FAILED_MATCHES]
        due_sql = f"({due_sql} OR {download_retry_due_sql(scope, limits, horizon)} OR {match_retry_due_sql(limits, run.as_of)})"
    active_sql = f"{due_sql} OR {AWAITS_DOWNLOAD} OR {AWAITS_MATCH}"
    claimed = materialize(
        claim_rows(run.ledger.listed(*worklists).where(active_sql), due_sql, run.as_of)
    )
    download_outcomes = _download_claimed(run, claimed)
    updated_rows = apply_downloads(claimed, download_outcomes, run.as_of).unionByName(
        claimed.where(AWAITS_MATCH)
    )
    _, downloaded = concurrently(
        run.spark,
        lambda: _store_fetched(run, download_outcomes),
        lambda: materialize(updated_rows),
    )
    matched = apply_matches(downloaded, _match_downloaded(run, downloaded), run.as_of)
    with run.state.commit() as commit:
        commit.update(
            URL_LEDGER, matched.unionByName(downloaded.where(f"NOT {AWAITS_MATCH}"))
        )
        run.finish(commit, JOB)


def download_claimed_urls(run: Run) -> DataFrame:
    """Download the file for each claimed row and enqueue successful downloads for matching. Return the outcomes."""
    claimed = materialize(run.ledger.listed(TO_DOWNLOAD))
    outcomes = _download_claimed(run, claimed)
    match_tasks = outcomes.where("outcome != 'failed'").selectExpr(
        "turn", f"'{MATCH_QUEUE}' AS queue_name", f"{match_body_sql()} AS body"
    )
    with run.state.commit() as commit:
        commit.require(lambda: store_files(run, outcomes))
        commit.update(URL_LEDGER, apply_downloads(claimed, outcomes, run.as_of))
        commit.send(match_tasks, ["turn"], run.now(), run.settings.dispatch.match_batch)
    return outcomes


def match_downloaded_urls(run: Run) -> DataFrame:
    """Label every downloaded row that has no match result yet. Return the outcomes."""
    downloaded = materialize(run.ledger.listed(TO_MATCH))
    outcomes = materialize(_match_downloaded(run, downloaded))
    with run.state.commit() as commit:
        commit.update(URL_LEDGER, apply_matches(downloaded, outcomes, run.as_of))
    return outcomes


def prefetch(run: Run) -> DataFrame:
    """Fetch each distinct pending URL into the media store. Return the outcome for every pending row.

    The ledger is not modified. Later jobs can pass the stored ``RESPONSES`` to ``Fetcher(landed=...)``.
    """
    pending = run.ledger.listed(WITHOUT_FILE).selectExpr("id", "url")
    with run.state.commit() as commit:
        commit.replace(RESPONSES, fetch_distinct_urls(pending, run.fetcher, run.media))
    return with_response(
        pending, Fetcher(run.state.read(RESPONSES)).known(run.spark)
    ).drop("url")


def extract_features(run: Run) -> DataFrame:
    """Extract missing features for unindexed stored content. Return the features or failure reason per digest.

    Files unchanged since the last call are not opened.
    """
    labelled = _get_readable_files(run).selectExpr(
        "*", f"{content_id('file_md5')} AS label"
    )
    unindexed = materialize(
        lookup_join(labelled, run.index.entries().select("label"), "label", how="anti")
    )
    features = (
        unindexed.select("file_md5")
        .distinct()
        .join(run.fingerprints(unindexed), "file_md5", "left")
    )
    return features.fillna({"outcome": EXTRACTOR_FAILED})


def label_stored_files(run: Run) -> DataFrame:
    """Return the best index match, if any, for each stored file with a fingerprint. Cached features are reused."""
    files = _get_readable_files(run)
    match_rule = run.settings.match
    fingerprints = run.fingerprints(files)
    best_matches = find_best_matches(
        fingerprints, run.index.near(fingerprints, match_rule), match_rule
    )
    return lookup_join(files, best_matches, "file_md5", how="inner").drop(
        "file_md5", "location"
    )


def merge_matcher_runs(run: Run, matcher_results: DataFrame) -> None:
    """Merge a plug-in matcher's log into the ledger, once per run. Runs with unknown URL ids go to ``UNKNOWN_RUNS``."""
    classified_runs = classify_runs(matcher_results).where("outcome != 'extracted'")
    new_runs = materialize(
        filter_unlogged_rows(
            run.state, classified_runs, ["run_id"], MERGED_RUNS, UNKNOWN_RUNS
        )
    )
    ledger_rows = materialize(run.ledger.with_ids(to_match_outcomes(new_runs)))
    flagged_runs = lookup_join(
        new_runs, ledger_rows.selectExpr("id AS url_id", "true AS known"), "url_id"
    )
    with run.state.commit() as commit:
        commit.update(
            URL_LEDGER,
            apply_matches(ledger_rows, to_match_outcomes(new_runs), run.as_of),
        )
        commit.append(MERGED_RUNS, flagged_runs.where("known"))
        commit.append(UNKNOWN_RUNS, flagged_runs.where("known IS NULL"))


def store_files(run: Run, outcomes: DataFrame) -> None:
    """Ensure that each successful download is readable at its ``video_path``, as plug-in matchers require."""
    reused = outcomes.where("outcome = 'reused'")
    _store_fetched(run, outcomes)
    # Unpack last, so that a stale packed file can't take precedence over a newly fetched one.
    run.media.unpack(reused)


def process_match_tasks(
    run: Run, tasks: DataFrame, label_donors: DataFrame
) -> DataFrame:
    """Process match tasks against the current media store and index."""
    return match(
        tasks,
        label_donors,
        run.media,
        run.index.near,
        run.settings.match,
        run.fingerprints,
    )


def _get_readable_files(run: Run) -> DataFrame:
    file_digests = compute_incremental_digests(run.state, run.media)
    return file_digests.where("file_md5 IS NOT NULL").select(
        "file_path", "file_md5", "location"
    )


def _store_fetched(run: Run, outcomes: DataFrame) -> None:
    run.media.put(
        outcomes.where("outcome = 'fetched'").selectExpr(
            "video_path AS file_path", "location"
        )
    )


def _download_claimed(run: Run, ledger_rows: DataFrame) -> DataFrame:
    tasks = ledger_rows.where(AWAITS_DOWNLOAD).selectExpr(
        "*", "struct(url_date, id) AS turn"
    )
    file_owners = run.ledger.find(
        ANY_OWNER_LOOKUP, tasks.where(is_reusable(run.settings.download))
    )
    return download(
        tasks, ledger_owners(file_owners), run.fetcher, run.media, run.settings.download
    )


def _match_downloaded(run: Run, ledger_rows: DataFrame) -> DataFrame:
    tasks = ledger_rows.where(AWAITS_MATCH).selectExpr("*", "id AS turn")
    return process_match_tasks(
        run,
        tasks,
        get_label_donors(run.ledger.find_first(ANY_DONOR_LOOKUP, tasks, DONOR_COLUMNS)),
    )
