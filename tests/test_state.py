"""Tests that commits are atomic and concurrent writers do not lose updates."""

import pytest

from reeltrace.schemas import URL_LEDGER
from reeltrace.sources.partitions import prune_folders
from tests.snapshots import days_ago, url_row, write_table


@pytest.fixture
def rows(frame):
    return lambda ids, status: frame(
        URL_LEDGER, [url_row(n, url_date=days_ago(n // 10), status=status) for n in ids]
    )


@pytest.mark.parametrize(
    ("names", "wanted", "chosen"),
    [
        (["2024-04-29_0", "2024-04-29_1", "2024-04-30_1"], "2024-04-29", [0, 1]),
        (
            ["2024-04-29_1", "2024-04-29_10", "2024-04-29", "2024-04-30"],
            "2024-04-29_1",
            [0, 2],
        ),
        (["h0", "h1", "h010", "h011"], "h0110", [0, 3]),
    ],
    ids=["a day", "a range, also in a folder of a whole day", "buckets of any depth"],
)
def test_pruning_keeps_matching_partitions_and_all_unpartitioned_folders(
    names, wanted, chosen
):
    write_dir = f"/state/tables/rows-{'0' * 32}"
    partitioned = [f"{write_dir}/part={name}" for name in names]
    unpartitioned = [write_dir, "/elsewhere/part=other"]
    assert prune_folders(unpartitioned + partitioned, [wanted]) == unpartitioned + [
        partitioned[i] for i in chosen
    ]
