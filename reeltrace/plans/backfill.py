"""Backfill URL labels from unmatched files or from the customer's creatives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.functions.text import content_id
from reeltrace.operators.catalogue import match_or_register, build_index_entries
from reeltrace.operators.creatives import labels_by_digest
from reeltrace.operators.matching import find_unmatched_digests
from reeltrace.operators.merges import apply_labels
from reeltrace.operators.skew import lookup_join
from reeltrace.operators.worklists import UNMATCHED
from reeltrace.plans.bookkeeping import record_problems
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize
from reeltrace.schemas import CREATIVE_LEDGER, URL_LEDGER
from reeltrace.sources.guides import DIGEST_LOOKUP

JOB = "backfill_unmatched"


def backfill_unmatched(run: Run) -> DataFrame:
    """Match or register each unmatched file, oldest first, and label all rows with the same digest.

    Returns each attempted ``file_md5`` with its ``label`` and ``outcome``: matched, registered or error.
    """
    unmatched_df = materialize(
        find_unmatched_digests(run.ledger.listed(UNMATCHED), run.today).selectExpr(
            "file_md5 AS ledger_md5",
            "video_path",
            "struct(url_date, id) AS turn",
            f"{content_id('file_md5')} AS own_label",
        )
    )
    files = run.media.named(unmatched_df)
    fingerprints = run.fingerprints(files)
    candidates = lookup_join(
        unmatched_df,
        files.selectExpr("file_path AS video_path", "file_md5"),
        "video_path",
    )
    index = run.index.near(fingerprints, run.settings.match)
    labelled_df = materialize(
        match_or_register(candidates, fingerprints, index, run.settings.match)
    )
    outcomes = labelled_df.selectExpr(
        "ledger_md5 AS file_md5",
        "label",
        "CASE WHEN registered THEN 'registered' WHEN NOT registered THEN 'matched' ELSE 'error' END AS outcome",
    )
    with run.state.commit() as commit:
        run.index.register(
            commit, build_index_entries(labelled_df, fingerprints), run.as_of
        )
        commit.update(
            URL_LEDGER, _relabel_ledger_rows(run, outcomes.where("label IS NOT NULL"))
        )
        errors = labelled_df.where("label IS NULL")
        record_problems(
            commit,
            run,
            JOB,
            errors.selectExpr("turn.url_date", "ledger_md5", "turn.id", "'unreadable'"),
        )
        run.finish(commit, JOB)
    return outcomes


def propagate_creative_labels(run: Run) -> None:
    """Apply each creative's label to every URL whose file has the same digest."""
    labels = labels_by_digest(run.state.read(CREATIVE_LEDGER))
    with run.state.commit() as commit:
        commit.update(URL_LEDGER, _relabel_ledger_rows(run, labels))


def _relabel_ledger_rows(run: Run, labels: DataFrame) -> DataFrame:
    return apply_labels(run.ledger.find(DIGEST_LOOKUP, labels), labels, run.as_of)
