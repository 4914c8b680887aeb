"""Start streaming queries whose micro-batches commit to a state folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeltrace.plans.run import Run
from reeltrace.plans.tidying import compact_small_writes
from reeltrace.runtime import scratch_scope
from reeltrace.sources.state import State

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    run: Run,
    checkpoint_name: str,
    stream_df: DataFrame,
    handler: Callable[[Run, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. It is retried after a restart or a conflict, so it must be idempotent.

    Each batch gets its own snapshot of the latest commit, so streams and jobs don't block each other; ``run.state``
    shows their changes after a refresh. Streaming state may hold every id ever seen, so it is kept in RocksDB rather
    than on the heap, unless the session configures a state store provider. Temporary tables are dropped after each
    batch and small writes are compacted, so a stream can run indefinitely.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state = State(run.spark, run.state.root)
        with scratch_scope(run.spark):
            state.retrying(
                lambda: handler(replace(run, state=state, as_of=run.now()), batch_df)
            )
        compact_small_writes(state)

    conf = stream_df.sparkSession.conf
    conf.set(
        _STATE_STORE_PROVIDER_KEY,
        conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{run.state.root}/streams/{checkpoint_name}"
    )
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()
