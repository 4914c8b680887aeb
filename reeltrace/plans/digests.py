"""Compute media file digests incrementally to avoid rereading unchanged files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.runtime import materialize, union_all
from reeltrace.schemas import DIGESTS
from reeltrace.sources.contents import with_size_and_md5
from reeltrace.sources.media import MediaStore
from reeltrace.sources.state import State

_LISTING_COLUMNS = ("file_path", "modified_at", "location")


def compute_incremental_digests(state: State, store: MediaStore) -> DataFrame:
    """Return all files in the :meth:`MediaStore.below` schema, plus an ``opened`` flag for those that had to be read.

    The listing is compared with the state's ``DIGESTS`` cache. A file is read only if its path is new, its modification
    time or size has changed, or the previous read failed. Corruption that changes neither time nor size goes
    undetected, so audits and verification read the contents instead. Packed files are compared by modification time
    only, because their size is unknown until they are read.
    """
    with state.commit() as commit:
        if state.folders(DIGESTS):
            cached_digests = state.read(DIGESTS).selectExpr(
                "file_path", "struct(*) AS known"
            )
            is_unchanged = "(modified_at = known.modified_at AND coalesce(listed_size = known.file_size, true)) IS TRUE AS same"
            joined_df = materialize(
                store.listing()
                .join(cached_digests, "file_path", "left")
                .selectExpr("*", is_unchanged)
            )
            unchanged_dfs = [
                joined_df.where("same").selectExpr(
                    *_LISTING_COLUMNS,
                    "known.file_size",
                    "known.file_md5",
                    "false AS opened",
                )
            ]
            new_digests = materialize(
                with_size_and_md5(joined_df.where("NOT same").select(*_LISTING_COLUMNS))
            )
            commit.remove(DIGESTS, joined_df.where("NOT same AND known IS NOT NULL"))
        else:
            unchanged_dfs, new_digests = [], materialize(store.below())
        commit.append(DIGESTS, new_digests.where("file_md5 IS NOT NULL"))
    return union_all([new_digests.selectExpr("*", "true AS opened"), *unchanged_dfs])
