"""Standalone index API that needs no ledgers or server: create the index, look up files and register files.

Calls are independent, so any process with access to the state folder can make the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.layout import CREATIVE_ROOT, DOWNLOAD_ROOT
from reeltrace.functions.sql import literal
from reeltrace.functions.text import content_id
from reeltrace.operators.catalogue import (
    match_in_turn,
    match_or_register,
    build_index_entries,
)
from reeltrace.operators.matching import label_files
from reeltrace.operators.similarity import FEATURE_KEYS
from reeltrace.operators.skew import lookup_join
from reeltrace.plans.digests import compute_incremental_digests
from reeltrace.plans.run import Run, retried
from reeltrace.runtime import materialize, materialize_with_metric, exprs, union_all
from reeltrace.schemas import FINGERPRINT_INDEX, INDEX_ANSWERS
from reeltrace.sources.index import IndexUnavailableError, with_registered_at

CREATIVE, DOWNLOAD = "creative", "download"

_INDEX_CREATED_MARKER = "index created"


@retried
def create_index(run: Run, entries: DataFrame) -> None:
    """Create the index and its postings from ``(label, hashes)`` rows. An existing index keeps its entries."""
    # Enable the guide (postings) first, as enabling it later would copy the entries just written.
    run.state.keep_guides(FINGERPRINT_INDEX)
    if not _index_exists(run):
        hashes_sql = "array_distinct(flatten(collect_list(hashes))) AS hashes"
        with run.state.commit() as commit:
            commit.append(
                FINGERPRINT_INDEX,
                with_registered_at(
                    entries.groupBy("label").agg(*exprs(hashes_sql)), run.as_of
                ),
            )
            commit.mark(_INDEX_CREATED_MARKER, True)


@retried
def look_up(run: Run, files: DataFrame) -> DataFrame:
    """Return the ``finding``, best ``label`` and ``n_shared`` per file metadata row, without modifying the index."""
    _require_index(run)
    readable = files.where("file_md5 IS NOT NULL")
    labelled = label_files(
        readable, run.index.near, run.settings.match, run.fingerprints
    )
    unreadable = files.where("file_md5 IS NULL").selectExpr(
        "file_path", "'invalid' AS finding"
    )
    return union_all(
        [
            labelled.selectExpr(
                "video_path AS file_path", "finding", "label", "n_shared"
            ),
            unreadable,
        ]
    )


@retried
def serve(run: Run, requests: DataFrame) -> DataFrame:
    """Process file requests as if sequentially, by ``modified_at`` and path, each against the index at that point.

    An unmatched file whose ``kind`` is creative is ``registered`` under its content id, while a download stays
    ``unmatched``. Files without a fingerprint and creatives whose name doesn't start with their digest are ``invalid``.
    New index entries and the returned ``INDEX_ANSWERS`` rows are committed atomically, and each file version is
    answered at most once. Files on which the extractor fails are deferred to a later call.
    """
    _require_index(run)
    answered = run.state.find(INDEX_ANSWERS, requests).select(
        "file_path", "modified_at"
    )
    valid_name_sql = f"kind != '{CREATIVE}' OR file_md5 = left(substring_index(file_path, '/', -1), 32)"
    pending, pending_count = materialize_with_metric(
        requests.join(answered, answered.columns, "anti").selectExpr(
            "kind",
            "location",
            f"IF({valid_name_sql}, file_md5, NULL) AS file_md5",
            "struct(modified_at, file_path) AS turn",
        ),
        "count(*)",
    )
    if not pending_count:
        return INDEX_ANSWERS.empty(run.spark)
    fingerprints = run.fingerprints(pending)
    match_rule = run.settings.match
    # Materialize the keys: each use of fingerprints re-queries the feature store, and only new entries need full rows.
    extracted = materialize(
        fingerprints.selectExpr(
            "file_md5", "outcome = 'ok' AS usable", f"{FEATURE_KEYS} AS features"
        )
    )
    samples = extracted.where("size(features) > 0")
    candidates = run.index.near(samples, match_rule).select("label", "hashes")
    creative_requests = pending.where(f"kind = '{CREATIVE}'").selectExpr(
        "*", f"{content_id('file_md5')} AS own_label"
    )
    creatives = materialize(
        match_or_register(creative_requests, samples, candidates, match_rule)
    )
    new_entries = materialize(
        build_index_entries(creatives, fingerprints, "turn AS since")
    )
    downloads = match_in_turn(
        pending.where(f"kind != '{CREATIVE}'"),
        samples,
        union_all([new_entries, candidates]),
        match_rule,
    )

    results = lookup_join(
        union_all([creatives, downloads]), extracted.drop("features"), "file_md5"
    )
    answers = results.where("file_md5 IS NULL OR usable IS NOT NULL").selectExpr(
        "turn.*",
        "kind",
        """CASE WHEN registered THEN 'registered' WHEN label IS NOT NULL THEN 'matched'
                WHEN usable THEN 'unmatched' ELSE 'invalid' END AS outcome""",
        "label",
        "n_shared",
        f"{literal(run.as_of)} AS answered_at",
    )
    answers = materialize(INDEX_ANSWERS.conform(answers))
    with run.state.commit() as commit:
        run.index.register(commit, new_entries, run.as_of)
        commit.append(INDEX_ANSWERS, answers)
    return answers


def serve_media_store(run: Run) -> DataFrame:
    """Register the creatives and label the downloads added to the media store since the last call."""
    return serve(run, as_requests(compute_incremental_digests(run.state, run.media)))


def as_requests(files: DataFrame) -> DataFrame:
    """Filter ``files`` to source creatives and downloads, adding a ``kind`` column derived from the path."""
    kind_sql = f"""CASE WHEN startswith(file_path, '{CREATIVE_ROOT}/') THEN '{CREATIVE}'
                    WHEN startswith(file_path, '{DOWNLOAD_ROOT}/') THEN '{DOWNLOAD}' END AS kind"""
    return files.selectExpr("*", kind_sql).where("kind IS NOT NULL")


def _index_exists(run: Run) -> bool:
    return bool(
        run.state.mark(_INDEX_CREATED_MARKER) or run.state.folders(FINGERPRINT_INDEX)
    )


def _require_index(run: Run) -> None:
    if not _index_exists(run):
        raise IndexUnavailableError(f"{run.state.root} holds no index")
