"""Frame signatures for video files, for use as ``make_extractor(video_signatures)``.

A signature is an average hash: it records which cells of a 4x4 grid are brighter than the frame's mean. It is robust
to scaling, compression noise and brightness or contrast changes. Consecutive duplicates are dropped, making the
result independent of frame rate. YUV4MPEG2 is read directly; other formats need ``ffmpeg`` on the executors.
"""

from __future__ import annotations

import io
import subprocess
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from reeltrace.functions.statuses import HAS_FILE
from reeltrace.operators.fingerprints import make_extractor
from reeltrace.operators.matching import extracted_anew, label_files
from reeltrace.operators.skew import lookup_join
from reeltrace.settings import MatchRule
from reeltrace.sources.media import MediaStore

_Y4M_MAGIC = b"YUV4MPEG2"
_GRID_SIZE = 4
_DECODE_TIMEOUT_SECONDS = 900
_FFMPEG_COMMAND = "ffmpeg -v error -i cache:pipe:0 -an -vf scale=64:64 -pix_fmt gray -f yuv4mpegpipe pipe:1"
_INVALID_VIDEO_ERROR = b"Invalid data found when processing input"

# Horizontal and vertical subsampling factors of the two chroma planes, by chroma format.
_SUBSAMPLING = {b"420": (2, 2), b"422": (2, 1), b"444": (1, 1)}


def video_signatures(content: bytes) -> list[str] | None:
    """Return frame signatures in order without consecutive duplicates, or None if ``ffmpeg`` finds no video."""
    if not content.startswith(_Y4M_MAGIC):
        result = subprocess.run(
            _FFMPEG_COMMAND.split(),
            input=content,
            capture_output=True,
            timeout=_DECODE_TIMEOUT_SECONDS,
        )
        if _INVALID_VIDEO_ERROR in result.stderr and not result.stdout:
            return None
        result.check_returncode()
        content = result.stdout
    return [
        signature
        for signature, _ in groupby(map(_average_hash, _read_luma_planes(content)))
    ]


def label_videos(
    ledger: DataFrame,
    videos: DataFrame,
    creatives: DataFrame,
    rule: MatchRule = MatchRule(),
    decode: Callable[[bytes], Sequence[str] | None] = video_signatures,
) -> DataFrame:
    """Match the video of each downloaded row against ``(label, content)`` creatives, decoding both sides.

    Nothing is stored, so this can be used to dry-run a decoder before rebuilding an index with it.
    """
    extractor = make_extractor(decode)
    downloaded_df = ledger.where(HAS_FILE).selectExpr("id", "video_path")
    files = MediaStore.of(videos).named(downloaded_df)
    fingerprinter = partial(extracted_anew, extractor=extractor)
    return lookup_join(
        downloaded_df,
        label_files(files, extractor(creatives), rule, fingerprinter),
        "video_path",
    ).selectExpr(
        "id",
        "coalesce(finding, 'invalid') AS outcome",
        "label",
        "n_shared",
        "sample_size",
    )


def _read_luma_planes(content: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(content)
    header = {field[:1]: field[1:] for field in stream.readline().split()[1:]}
    width = int(header[b"W"])
    height = int(header[b"H"])
    chroma_format = header.get(b"C", b"420")
    chroma_bytes = 0
    if chroma_format != b"mono":
        x_factor, y_factor = _SUBSAMPLING[chroma_format[:3]]
        chroma_bytes = 2 * -(-width // x_factor) * -(-height // y_factor)
    while (
        stream.readline().startswith(b"FRAME")
        and len(plane := stream.read(width * height)) == width * height
    ):
        yield np.frombuffer(plane, np.uint8).reshape(height, width)
        stream.seek(chroma_bytes, io.SEEK_CUR)


def _average_hash(plane: np.ndarray) -> str:
    cell_height, cell_width = (size // _GRID_SIZE for size in plane.shape)
    cell_means = (
        plane[: cell_height * _GRID_SIZE, : cell_width * _GRID_SIZE]
        .reshape(_GRID_SIZE, cell_height, _GRID_SIZE, cell_width)
        .mean(axis=(1, 3))
    )
    return np.packbits(cell_means > cell_means.mean()).tobytes().hex()
