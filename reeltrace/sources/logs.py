"""Filter out already processed input, at a cost that scales with the input rather than the size of the logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reeltrace.operators.narrowing import LookupKeys
from reeltrace.runtime import union_all
from reeltrace.schemas import Table
from reeltrace.sources.state import State


def filter_unlogged_rows(
    state: State, df: DataFrame, key_columns: Sequence[str], *logs: Table
) -> DataFrame:
    """Return the distinct rows of ``df`` whose key is in none of the ``logs``. Reads only the buckets for their ids."""
    if not (nonempty_logs := [log for log in logs if state.folders(log)]):
        return df.distinct()
    keys_by_layout = {
        layout: LookupKeys.of(df, *layout)
        for layout in {(log.bucketed_by, log.stride) for log in nonempty_logs}
    }
    logged_keys = union_all(
        state.find(log, keys_by_layout[log.bucketed_by, log.stride]).select(
            *key_columns
        )
        for log in nonempty_logs
    )
    return df.distinct().join(logged_keys, list(key_columns), "anti")
