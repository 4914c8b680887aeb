"""Extract fingerprints from media content. A fingerprint is the set of hashes of all five-frame sliding windows.

An *extractor* takes rows with a ``content`` column and replaces that column with ``outcome``, ``n_frames``
and ``hashes``. ``hashes`` is null unless the outcome is ``ok``. The outcomes ``too_short`` and ``not_decodable``
are permanent for that content; ``extractor_failed`` is transient and can be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.sql import evaluate_once
from reeltrace.functions.text import words
from reeltrace.operators.blobs import deduplicate_by_content
from reeltrace.runtime import exprs
from reeltrace.sources.batches import Record, flat_map
from reeltrace.sources.contents import with_content

Extractor = Callable[[DataFrame], DataFrame]

FRAMES_PER_FEATURE = 5
EXTRACTOR_FAILED = "extractor_failed"


def signature_text(contents: DataFrame, storable: bool = True) -> DataFrame:
    """Extract fingerprints from UTF-8 text that contains whitespace-separated frame signatures.

    If the features are only compared with each other, ``storable=False`` uses much cheaper numeric hashes instead of MD5.
    """
    frames = words("try_validate_utf8(CAST(content AS STRING))")
    return _frames_to_features(
        contents.selectExpr("* EXCEPT (content)", f"{evaluate_once(frames)} AS frames"),
        storable,
    )


def make_extractor(decode: Callable[[bytes], Sequence[str] | None]) -> Extractor:
    """Build an extractor from a function that returns a file's frame signatures, or None if it is not a video.

    An exception fails only that file, and only for this run.
    """

    def decode_row(row: Record) -> Iterator[Record]:
        try:
            frames = decode(row.pop("content"))
            row |= {"frames": None if frames is None else list(frames), "failed": False}
        except Exception:
            row |= {"failed": True}
        yield row

    def extract(contents: DataFrame) -> DataFrame:
        template = contents.selectExpr(
            "* EXCEPT (content)",
            "CAST(NULL AS ARRAY<STRING>) AS frames",
            "false AS failed",
        )
        outcome = F.expr(f"IF(failed, '{EXTRACTOR_FAILED}', outcome)")
        return (
            _frames_to_features(flat_map(contents, decode_row, template.schema))
            .withColumn("outcome", outcome)
            .drop("failed")
        )

    return extract


def extract_content_fingerprints(
    files: DataFrame, extractor: Extractor = signature_text
) -> DataFrame:
    """Deduplicate the located files of an entire store by content and extract one fingerprint for each."""
    return extractor(with_content(deduplicate_by_content(files))).drop(
        "outcome", "n_frames"
    )


def extract_file_fingerprints(
    files: DataFrame, extractor: Extractor = signature_text
) -> DataFrame:
    """Fingerprint one file per digest from ``(file_md5, location)`` rows, in the same task that reads the file."""
    unique_files = (
        files.where("file_md5 IS NOT NULL")
        .groupBy("file_md5")
        .agg(*exprs("min(location) AS location"))
    )
    return extractor(
        with_content(unique_files.select("location")).selectExpr(
            "md5(content) AS file_md5", "content"
        )
    )


def _frames_to_features(df: DataFrame, storable: bool = True) -> DataFrame:
    # Inside a lambda, slice() copies the whole array on each call, so index the frames individually.
    window_frames = ", ".join(
        f"frames[start + {offset}]" for offset in range(FRAMES_PER_FEATURE)
    )
    feature = (
        f"md5(array_join(array({window_frames}), ' '))"
        if storable
        else f"xxhash64({window_frames})"
    )
    window_starts = f"sequence(0, array_size(frames) - {FRAMES_PER_FEATURE})"
    has_min_frames = f"array_size(frames) >= {FRAMES_PER_FEATURE}"
    hashes = f"IF({has_min_frames}, array_distinct(transform({window_starts}, start -> {feature})), NULL)"
    return df.selectExpr(
        "* EXCEPT (frames)",
        f"CASE WHEN {has_min_frames} THEN 'ok' WHEN frames IS NULL THEN 'not_decodable' ELSE 'too_short' END outcome",
        "array_size(frames) AS n_frames",
        f"{evaluate_once(hashes)} AS hashes",
    )
