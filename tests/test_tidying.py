"""Tests that compaction limits a stream's folder count without losing rows or blocking other writers."""

import pytest

from reeltrace.plans import tidying
from reeltrace.schemas import MERGED_RUNS, TASK_MESSAGES
from reeltrace.sources.partitions import TableStorage
from tests.snapshots import message, write_table


@pytest.fixture
def log(frame, monkeypatch):
    """Set the compaction threshold to three writes and return a helper that commits one write per run ID."""
    monkeypatch.setattr(tidying, "FAN_IN", 3)

    def append_run_ids(run, *run_ids):
        for run_id in run_ids:
            with run.state.commit() as commit:
                commit.append(MERGED_RUNS, frame(MERGED_RUNS, [{"run_id": run_id}]))
        return run

    return append_run_ids


@pytest.fixture
def during_next_write(monkeypatch):
    def register_callback(callback):
        original_write = TableStorage.write
        pending_callbacks = [callback]

        def patched_write(storage, df):
            while pending_callbacks:
                pending_callbacks.pop()()
            return original_write(storage, df)

        monkeypatch.setattr(TableStorage, "write", patched_write)

    return register_callback


def test_compaction_groups_similar_sized_writes_and_skips_large_writes():
    def make_folders(n_writes, n_buckets):
        write_dirs = (
            f"/state/tables/log-{n_buckets:016x}{number:016x}"
            for number in range(n_writes)
        )
        return [
            f"{write_dir}/part=h{bucket:b}"
            for write_dir in write_dirs
            for bucket in range(n_buckets)
        ]

    small = make_folders(8, 2)
    medium = make_folders(7, 16)
    large = make_folders(8, 256)
    assert tidying.find_compaction_groups(MERGED_RUNS, large + medium + small) == [
        small
    ]
    assert (
        tidying.find_compaction_groups(MERGED_RUNS, large + medium)
        == tidying.find_compaction_groups(MERGED_RUNS, [])
        == []
    )
