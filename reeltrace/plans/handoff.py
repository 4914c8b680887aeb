"""Hand off downloads to a matcher outside Spark as regular files, each with a sidecar feature file."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from reeltrace.functions.layout import sanitize_path
from reeltrace.operators.fingerprints import EXTRACTOR_FAILED, FRAMES_PER_FEATURE
from reeltrace.operators.merges import update
from reeltrace.operators.skew import lookup_join
from reeltrace.operators.tasks import MATCH_QUEUE, parse_match_tasks
from reeltrace.operators.worklists import TO_MATCH
from reeltrace.plans.bookkeeping import record_problems
from reeltrace.plans.resolution import download_claimed_urls
from reeltrace.plans.run import Run
from reeltrace.runtime import materialize
from reeltrace.schemas import URL_LEDGER
from reeltrace.sources import files
from reeltrace.sources.batches import Record
from reeltrace.sources.contents import (
    Opener,
    compute_digest,
    file_location_sql,
    map_contents,
)
from reeltrace.sources.queues import read_queues

JOB = "hand_off_media"

# Takes a media file path and an output path, and writes one feature per line to the output.
PathExtractor = Callable[[str, str], None]

_INSPECTION_SCHEMA = (
    "video_path STRING, file_md5 STRING, file_size BIGINT, n_hashes INT, problem STRING"
)


def write_signature_features(media_path: str, feature_path: str) -> None:
    """Write the features of a text file of frame signatures (the default extractor). Other files yield no features."""
    try:
        frames = re.findall(r"[^ \t\r\n]+", files.read_bytes(media_path).decode())
    except UnicodeDecodeError:
        frames = []
    shingles = zip(*(frames[start:] for start in range(FRAMES_PER_FEATURE)))
    features = {
        hashlib.md5(" ".join(shingle).encode()).hexdigest() for shingle in shingles
    }
    files.write_bytes(feature_path, "\n".join(sorted(features)).encode())


def hand_off_media(
    run: Run, store_root: str, extractor: PathExtractor = write_signature_features
) -> DataFrame:
    """Download the claimed URLs to ``store_root`` and extract features there for every pending match task.

    Returns the rows from :func:`extract_for_tasks` with this run's download ``outcome``, null for earlier runs' tasks.
    """
    run = replace(run, media_root=store_root)
    outcomes = download_claimed_urls(run).select("id", "outcome")
    return extract_for_tasks(run, extractor).join(outcomes, "id", "left")


def extract_for_tasks(
    run: Run, extractor: PathExtractor = write_signature_features
) -> DataFrame:
    """Write a ``DIGEST.features`` sidecar file for each queued match task whose ledger row is still pending a match.

    Existing feature files are reused. Missing media files and extractor failures are recorded as problems and
    retried on the next run. Returns each task with the digest and size of the file at its path, and ``n_hashes``.
    """

    def extract_file_features(row: Record, open_content: Opener) -> Iterator[Record]:
        result = row | compute_digest(open_content)
        media_path = row["location"]["file"]
        if result["file_md5"] is None:
            yield row | {"problem": "lost_file"}
            return
        folder = media_path.rpartition("/")[0]
        try:
            if not files.exists(
                feature_path := f"{folder}/{result['file_md5']}.features"
            ):
                extractor(
                    media_path, temp_path := f"{folder}/.{uuid.uuid4().hex}.draft"
                )
                files.move(temp_path, feature_path)
            result["n_hashes"] = len(set(files.read_bytes(feature_path).split()))
        except Exception:
            result["problem"] = EXTRACTOR_FAILED
        yield result

    pending_df = run.ledger.listed(TO_MATCH)
    queued_tasks = parse_match_tasks(
        read_queues(run.spark, run.state.queue_root, MATCH_QUEUE)
    )
    ledger_files = pending_df.selectExpr(
        "id", "url_date", "file_md5", "video_path AS row_path"
    )
    task_keys = queued_tasks.select("id", "video_path").distinct()
    tasks = materialize(
        lookup_join(
            task_keys, ledger_files, "id", how="inner", where="video_path <=> row_path"
        ).drop("row_path")
    )

    paths = tasks.selectExpr(
        "video_path", f"{file_location_sql(run.media.uri('video_path'))} AS location"
    )
    extracted_df = map_contents(
        paths.where("video_path IS NOT NULL").distinct(),
        extract_file_features,
        _INSPECTION_SCHEMA,
    )
    renamed_df = extracted_df.withColumnsRenamed(
        {"file_md5": "opened_md5", "file_size": "opened_size"}
    )
    results = materialize(lookup_join(tasks, renamed_df, "video_path"))

    folder_sql = (
        rf"regexp_extract({sanitize_path('video_path')}, r'(?s)(.*)/', 1) AS folder"
    )
    feature_dirs = results.where("n_hashes IS NOT NULL").selectExpr("id", folder_sql)
    ledger_updates = update(
        pending_df,
        feature_dirs,
        {"feature_dir": "new.folder"},
        run.as_of,
        "NOT feature_dir <=> new.folder",
    )
    failures = results.where("problem IS NOT NULL").select(
        "url_date", "video_path", "id", "problem"
    )
    with run.state.commit() as commit:
        commit.update(URL_LEDGER, ledger_updates)
        record_problems(commit, run, JOB, failures)
    return results.drop("url_date", "problem").fillna({"n_hashes": 0})
