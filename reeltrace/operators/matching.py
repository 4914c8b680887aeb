"""Label downloaded files by reusing an identical file's label or by looking up the fingerprint in the index."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import task_folder
from reeltrace.functions.sql import literal
from reeltrace.functions.statuses import IS_MATCHED, IS_UNMATCHED
from reeltrace.operators.fingerprints import (
    EXTRACTOR_FAILED,
    Extractor,
    extract_file_fingerprints,
    signature_text,
)
from reeltrace.operators.similarity import find_best_matches
from reeltrace.operators.skew import lookup_join, add_row_numbers
from reeltrace.runtime import materialize, exprs
from reeltrace.settings import MatchRule
from reeltrace.sources.media import MediaStore

# Maps located files to materialized extractor output, with one row per digest.
Fingerprinter = Callable[[DataFrame], DataFrame]
# Either the full index or a function that returns the candidate entries for given fingerprints and a rule.
Index = DataFrame | Callable[[DataFrame, MatchRule], DataFrame]

# Plug-in matcher protocol: its exit codes and the text that precedes a label in its output.
INDEX_UNAVAILABLE = 201
LOOKUP_DONE = (0, 202)
LABEL_KEYWORD = "video_name"
LABEL_PREFIX = "video_name = "

# Ledger columns required by ``get_label_donors``.
DONOR_COLUMNS = ("id", "status", "file_md5", "match_meta", "feature_dir")


def get_label_donors(ledger: DataFrame) -> DataFrame:
    """Return the donors: rows whose label can be reused for an identical file. Unmatched results are never reused.

    Streaming donors have a ``message_id`` and rank after ledger donors.
    """
    labelled = ledger.where(f"{IS_MATCHED} AND file_md5 IS NOT NULL")
    return labelled.selectExpr(
        "bigint(NULL) AS message_id", "id", "file_md5", "match_meta", "feature_dir"
    )


def describe_donors(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each row's first donor and the number of distinct labels among its donors."""
    per_label = (
        get_label_donors(ledger)
        .groupBy("file_md5", "match_meta")
        .agg(F.expr("min(struct(id AS donor_id, match_meta, feature_dir)) AS donor"))
    )
    per_digest = per_label.groupBy("file_md5").agg(
        *exprs("min(donor) AS donor", "count(*) AS n_labels")
    )
    with_donors = lookup_join(df.selectExpr("id", "file_md5"), per_digest, "file_md5")
    return with_donors.selectExpr("id", "donor.*", "coalesce(n_labels, 0) AS n_labels")


def extracted_anew(
    files: DataFrame, extractor: Extractor = signature_text
) -> DataFrame:
    """Extract and materialize fingerprints without using a feature store."""
    return materialize(extract_file_fingerprints(files, extractor))


def label_files(
    files: DataFrame,
    index: Index,
    rule: MatchRule = MatchRule(),
    fingerprinter: Fingerprinter = extracted_anew,
) -> DataFrame:
    """Look up media store files once per digest, returning the best match and a ``finding`` for each ``video_path``.

    The finding is ``matched``, ``unmatched``, ``invalid`` for content without a fingerprint, or ``failed`` for an
    extractor error.
    """
    fingerprints = fingerprinter(files)
    extracted = fingerprints.where(f"outcome != '{EXTRACTOR_FAILED}'").selectExpr(
        "file_md5", "true AS settled"
    )
    entries = index if isinstance(index, DataFrame) else index(fingerprints, rule)
    best_matches = extracted.join(
        find_best_matches(fingerprints, entries, rule), "file_md5", "left"
    )
    finding = """CASE WHEN label IS NOT NULL THEN 'matched' WHEN sample_size > 0 THEN 'unmatched'
                      WHEN settled THEN 'invalid' ELSE 'failed' END AS finding"""
    return lookup_join(files, best_matches, "file_md5").selectExpr(
        "file_path AS video_path",
        finding,
        "label",
        "n_shared",
        "sample_size",
        "entry_size",
    )


def match(
    tasks: DataFrame,
    donors: DataFrame,
    store: MediaStore,
    index: Index,
    rule: MatchRule = MatchRule(),
    fingerprinter: Fingerprinter = extracted_anew,
) -> DataFrame:
    """Match tasks as if processed sequentially. Tasks have the ledger schema plus a unique, sortable ``turn``.

    The outcome is ``reused`` or a finding of :func:`label_files`; a missing file is ``invalid``. For each digest, the
    first task that matches becomes the donor for later tasks. No file is read for a digest that already has a donor.
    """
    first_donors = donors.groupBy("file_md5").agg(
        F.expr(
            "min(struct(message_id, id, struct(match_meta, feature_dir) AS gift)).gift AS gift"
        )
    )
    feature_dir = f"coalesce(nullif(feature_dir, ''), {task_folder()}) AS feature_dir"
    task_files = tasks.selectExpr(
        "id", "turn", "url_date", "file_md5", "video_path", feature_dir
    )
    with_donors = materialize(lookup_join(task_files, first_donors, "file_md5"))

    needs_lookup = with_donors.where("gift IS NULL").drop("gift")
    labels = label_files(store.named(needs_lookup), index, rule, fingerprinter).select(
        "video_path", "finding", "label"
    )
    lookup_results = materialize(lookup_join(needs_lookup, labels, "video_path"))
    first_matches = (
        lookup_results.where("label IS NOT NULL")
        .groupBy("file_md5")
        .agg(
            F.expr(
                "min(struct(turn, struct(label AS match_meta, feature_dir) AS gift)) AS hit"
            )
        )
    )
    propagated = lookup_join(lookup_results, first_matches, "file_md5").selectExpr(
        "* EXCEPT (hit)", "IF(hit.turn < turn, hit.gift, NULL) AS gift"
    )
    return propagated.unionByName(
        with_donors.where("gift IS NOT NULL"), allowMissingColumns=True
    ).selectExpr(
        "id",
        "turn",
        "url_date",
        "file_md5",
        "IF(gift IS NULL, coalesce(finding, 'invalid'), 'reused') AS outcome",
        "coalesce(gift.match_meta, label) AS match_meta",
        "IF(gift IS NULL, feature_dir, gift.feature_dir) AS feature_dir",
    )


def rematch(
    ledger: DataFrame,
    store: MediaStore,
    index: DataFrame,
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Compare each finished row's stored label with the label from the current index."""
    finished = ledger.where("status = 'query_success'").selectExpr(
        "id", "video_path", "match_meta"
    )
    return lookup_join(
        finished, label_files(store.named(finished), index, rule), "video_path"
    ).selectExpr(
        "id",
        "match_meta AS old_label",
        "label AS new_label",
        """CASE WHEN sample_size IS NULL THEN 'no_fingerprint'
                WHEN match_meta <=> label THEN 'same'
                WHEN match_meta IS NULL THEN 'gained'
                WHEN label IS NULL THEN 'lost'
                ELSE 'moved' END AS verdict""",
    )


def find_unmatched_digests(ledger: DataFrame, until: date) -> DataFrame:
    """Return each unmatched digest with its oldest unmatched row and its unmatched row count."""
    unmatched = ledger.where(
        f"{IS_UNMATCHED} AND file_md5 IS NOT NULL AND url_date <= {literal(until)}"
    )
    per_digest = unmatched.groupBy("file_md5").agg(
        *exprs(
            "min(struct(url_date, id, video_path)) AS oldest", "count(*) AS n_unmatched"
        )
    )
    return per_digest.selectExpr(
        "file_md5", "oldest.id", "oldest.url_date", "oldest.video_path", "n_unmatched"
    )


def build_backfill_queue(ledger: DataFrame, until: date) -> DataFrame:
    """Number the results of :func:`find_unmatched_digests` oldest first and add each digest's ledger row count."""
    queue, _ = add_row_numbers(
        find_unmatched_digests(ledger, until), ["url_date", "id"], "queue_no"
    )
    row_counts = ledger.groupBy("file_md5").agg(F.expr("count(*) AS n_rows"))
    return queue.join(row_counts, "file_md5").selectExpr(
        "file_md5", "queue_no", "* EXCEPT (file_md5, queue_no)"
    )


def classify_runs(matcher_results: DataFrame) -> DataFrame:
    """Parse a plug-in matcher's exit code and raw output into an ``outcome`` and, for a match, a ``label``."""
    outcome = f"""CASE WHEN step = 'create_dna' THEN IF(exit_code = 0, 'extracted', 'invalid_file')
                       WHEN exit_code = {INDEX_UNAVAILABLE} THEN 'unavailable'
                       WHEN (exit_code IN {LOOKUP_DONE}) IS NOT TRUE THEN 'error'
                       WHEN contains(output_text, '{LABEL_PREFIX}') THEN 'matched'
                       WHEN contains(output_text, '{LABEL_KEYWORD}') THEN 'error'
                       ELSE 'no_match' END"""
    label = rf"IF(outcome = 'matched', regexp_extract(output_text, r'{LABEL_PREFIX}([^\n]*)', 1), NULL)"
    return matcher_results.selectExpr("*", f"{outcome} AS outcome").selectExpr(
        "run_id", "url_id", "finished_at", "outcome", f"{label} AS label"
    )


def to_match_outcomes(runs: DataFrame) -> DataFrame:
    """Convert classified runs to :func:`match` outcomes, mapping lookup errors to ``failed``."""
    return runs.where("outcome != 'extracted'").selectExpr(
        "url_id AS id",
        "struct(finished_at, run_id) AS turn",
        """CASE outcome WHEN 'matched' THEN 'matched' WHEN 'no_match' THEN 'unmatched'
                        WHEN 'invalid_file' THEN 'invalid' ELSE 'failed' END AS outcome""",
        "label AS match_meta",
        "string(NULL) AS feature_dir",
    )
