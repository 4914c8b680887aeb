"""Digest, fingerprint and similarity queries over the entire media store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.sql import literal, literals
from reeltrace.operators.blobs import copies
from reeltrace.operators.families import cluster_families
from reeltrace.operators.fingerprints import (
    extract_content_fingerprints,
    signature_text,
)
from reeltrace.operators.similarity import find_similar_pairs, sweep_thresholds
from reeltrace.operators.sketches import (
    find_frequent_features,
    find_approx_duplicates,
    find_approx_matches,
)
from reeltrace.plans import index_service, ingestion, resolution
from reeltrace.plans.digests import compute_incremental_digests
from reeltrace.queries.snapshot import SNAPSHOT_TIME, read, create_trial_run
from reeltrace.runtime import materialize
from reeltrace.schemas import FINGERPRINT_INDEX, INDEX_ANSWERS, MEDIA_FILES
from reeltrace.settings import MatchRule, Settings
from reeltrace.sources.contents import locate_blobs
from reeltrace.sources.media import MediaStore
from reeltrace.sources.state import State

# Timestamps of the incremental media store job runs that preceded the snapshot.
EARLIER_RUNS = (datetime(2024, 4, 23, tzinfo=UTC), datetime(2024, 4, 30, tzinfo=UTC))


def blob_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size, digest, content ID and number of exact copies of each stored file."""
    return copies(read(spark, tables, MEDIA_FILES))


def incremental_blob_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute digests over two incremental runs and return each file's digest and whether the second run opened it."""
    run = create_trial_run(spark, tables)
    initial_files = read(spark, tables, MEDIA_FILES).where(
        f"modified_at < {literal(EARLIER_RUNS[-1])}"
    )
    compute_incremental_digests(run.state, MediaStore.of(initial_files))
    return compute_incremental_digests(run.state, run.media).select(
        "file_path", "file_size", "file_md5", "opened"
    )


def fingerprint_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract and store the features of each distinct unindexed blob, or the reason extraction failed."""
    return resolution.extract_features(create_trial_run(spark, tables)).selectExpr(
        "file_md5",
        "outcome",
        "n_frames",
        "coalesce(array_size(hashes), 0) AS n_hashes",
        "array_join(sort_array(hashes), ',') AS hashes",
    )


def fingerprint_match(
    spark: SparkSession, tables: str, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best matching index entry, if any, for each stored file that has a fingerprint."""
    return resolution.label_stored_files(
        replace(create_trial_run(spark, tables), settings=Settings(match=rule))
    )


def threshold_sweep(
    spark: SparkSession, tables: str, percents: Sequence[int] = (22, 33, 50, 80)
) -> DataFrame:
    """Count matched and ambiguous blobs for each combination of the two match thresholds."""
    return sweep_thresholds(
        _fingerprints(spark, tables), read(spark, tables, FINGERPRINT_INDEX), percents
    )


def match_or_register(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the index from scratch and return the label assigned to each distinct blob."""
    return ingestion.rebuild_index(create_trial_run(spark, tables))


def serve_stored_index(spark: SparkSession, tables: str) -> DataFrame:
    """Persist the index once, look up the files available in each of three separate runs, and return all results."""
    run = create_trial_run(spark, tables, adopted=[MEDIA_FILES])
    run_times = (*EARLIER_RUNS, SNAPSHOT_TIME)
    index_service.create_index(run, read(spark, tables, FINGERPRINT_INDEX))
    requests = materialize(index_service.as_requests(run.media.below()))
    for as_of in run_times:
        run = replace(run, state=State(spark, run.state.root), as_of=as_of)
        index_service.serve(
            run,
            requests.where(
                f"{as_of == SNAPSHOT_TIME} OR modified_at < {literal(as_of)}"
            ),
        )
    run_no_sql = (
        f"int(array_position(array({literals(run_times)}), answered_at)) AS run_no"
    )
    return run.state.read(INDEX_ANSWERS).selectExpr(
        "file_path", "kind", run_no_sql, "outcome", "label", "n_shared"
    )


def near_duplicate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find all pairs of distinct blobs that show the same creative."""
    return find_similar_pairs(_fingerprints(spark, tables, storable=False))


def creative_families(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster distinct blobs into families of near-duplicate edits for review."""
    return cluster_families(_fingerprints(spark, tables, storable=False))


def approx_fingerprint_match(spark: SparkSession, tables: str) -> DataFrame:
    """Find index matches using compact signatures. Returns no false positives, but may miss some matches."""
    return find_approx_matches(
        _fingerprints(spark, tables), read(spark, tables, FINGERPRINT_INDEX)
    )


def approx_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find blobs with high feature overlap and estimate their similarity using compact signatures."""
    return find_approx_duplicates(_fingerprints(spark, tables, storable=False))


def frequent_features(spark: SparkSession, tables: str) -> DataFrame:
    """Find features shared by many blobs, such as black leaders and end cards."""
    return find_frequent_features(_fingerprints(spark, tables))


def _fingerprints(spark: SparkSession, tables: str, storable: bool = True) -> DataFrame:
    return extract_content_fingerprints(
        locate_blobs(read(spark, tables, MEDIA_FILES)),
        partial(signature_text, storable=storable),
    )
