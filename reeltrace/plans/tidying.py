"""Size-tiered compaction of the small folders that a stream appends with every micro-batch.

A lookup opens one folder per write, so without compaction each batch would be slower than the last. Writes of
similar size are merged once there are ``FAN_IN`` of them. Each row is therefore rewritten only a few times, and the
write count grows logarithmically with data size. Large writes are left to full compaction to keep batch latency low.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from contextlib import suppress

from reeltrace.schemas import (
    FINGERPRINT_INDEX,
    GROWING_TABLES,
    POSTINGS,
    URL_KEYS,
    Table,
)
from reeltrace.sources import files
from reeltrace.sources.partitions import name_of
from reeltrace.sources.state import Conflict, State

FAN_IN = 8
# Maximum write size in bytes for each size class.
SIZE_CLASSES = tuple(1024 * 1024 * FAN_IN**power for power in range(4))
# Marker set by a full compaction so that its input folders are not rewritten while it runs.
COMPACTING = "compacting"

# Exclude the ledgers and the index: jobs replace their folders and would have to restart after a concurrent merge.
_APPEND_TABLES = [
    table
    for table in (*GROWING_TABLES, URL_KEYS, POSTINGS)
    if not table.part and table != FINGERPRINT_INDEX
]


def compact_small_writes(state: State) -> None:
    """Merge eligible writes in one commit without changing rows. Skip during a full compaction or on a write conflict."""
    state.refresh()
    if state.mark(COMPACTING):
        return
    if groups := [
        (table, folders)
        for table in _APPEND_TABLES
        for folders in find_compaction_groups(table, state.folders(table))
    ]:
        with suppress(Conflict), state.commit() as commit:
            commit.mark(COMPACTING, None)
            for table, folders in groups:
                commit.rewrite(table, folders)


def find_compaction_groups(table: Table, folders: list[str]) -> list[list[str]]:
    """Return the folders of each size class with at least ``FAN_IN`` writes.

    Buckets are assumed to be full, which avoids listing their files.
    """
    folders_by_write = defaultdict(list)
    writes_by_class = defaultdict(list)
    for folder in folders:
        folders_by_write[
            folder.rpartition("/")[0] if name_of(folder) else folder
        ].append(folder)
    if len(folders_by_write) < FAN_IN:
        return []
    for write in folders_by_write.values():
        size = (
            len(write) * table.bucket_bytes
            if name_of(write[0])
            else files.size(write[0])
        )
        if size <= SIZE_CLASSES[-1]:
            writes_by_class[bisect_left(SIZE_CLASSES, size)].append(write)
    return [
        [folder for write in writes for folder in write]
        for writes in writes_by_class.values()
        if len(writes) >= FAN_IN
    ]
