"""Tests that downloads stream to disk and resume from the last offset. All hosts are scripted fakes."""

import hashlib
import tracemalloc
from dataclasses import replace

import pytest
from pyspark import TaskContext

from reeltrace.operators import downloads
from reeltrace.plans.resumption import resume_partial_downloads
from reeltrace.schemas import URL_LEDGER
from reeltrace.sources import fetching
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.transfers import (
    EXIT_TRANSFER_CRASHED,
    as_transfer,
    download_to_file,
)
from tests.model import md5
from tests.snapshots import media, response
from tests.test_plug_ins import FakeHttpHost, make_response


def make_video_path(number):
    return f"video/20240429/feed.csv.gz/0/{number}/creative_{number}.mp4"


def test_large_download_is_written_and_hashed_with_bounded_memory(tmp_path):
    def transfer(url, offset):
        yield from (
            (chunk_index * 2**20, bytes([chunk_index]) * 2**20)
            for chunk_index in range(96)
        )

    tracemalloc.start()
    result = download_to_file(
        as_transfer(transfer)("cdn.example/large", 0), str(tmp_path / "large")
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    with open(tmp_path / "large", "rb") as file:
        assert (result["file_size"], result["file_md5"]) == (
            96 * 2**20,
            hashlib.file_digest(file, "md5").hexdigest(),
        )
    assert peak < 4 * 2**20


def test_new_download_restarts_when_host_resets_offset_and_fails_on_gap(tmp_path):
    def gap_transfer(url, offset):
        yield from ((0, b"ab"), (3, b"d"))

    host = FakeHttpHost(
        script=[make_response(b"abcd", announced=9), make_response(b"xyz")]
    )
    assert download_to_file(as_transfer(host)("cdn.example/a", 0), str(tmp_path / "a"))[
        "file_md5"
    ] == md5(b"xyz")
    assert download_to_file(as_transfer(gap_transfer)("", 0), str(tmp_path / "b")) == {
        "exit_code": EXIT_TRANSFER_CRASHED,
        "file_size": 2,
    }
    assert (tmp_path / "a").read_bytes() == b"xyz" and not (tmp_path / "b").exists()


@pytest.mark.parametrize(
    "few_lanes", [0, 256], ids=["host by host", "in one last pass"]
)
def test_per_host_connection_limit_applies_to_fallback_attempts(
    spark, start, tmp_path, monkeypatch, few_lanes
):
    monkeypatch.setattr(fetching, "FEW_LANES", few_lanes)
    hosts_sql = "array(concat('down', id), 'down', 'mirror', 'unneeded')"
    attempts_df = spark.range(40).selectExpr(
        "string(id) AS lane", f"posexplode({hosts_sql}) AS (turn, host)"
    )
    attempts_df = attempts_df.selectExpr(
        "lane", "turn", "concat(host, '.example/', lane) AS url", "lane AS file_path"
    )

    def transfer(url):
        host, lane = url.split(".example/")
        (tmp_path / f"{host} {lane}").touch(exist_ok=False)
        return (
            (0, b"task %d" % TaskContext.get().taskAttemptId())
            if host == "mirror"
            else (4, b"")
        )

    responses = (
        Fetcher(transfer=transfer, per_host=2)
        .fetch(attempts_df, start().media)
        .collect()
    )
    assert sorted(row.exit_code for row in responses) == [0] * 40 + [
        4
    ] * 80 and not list(tmp_path.glob("unneeded *"))
    assert len({row.file_md5 for row in responses if row.exit_code == 0}) <= 2
