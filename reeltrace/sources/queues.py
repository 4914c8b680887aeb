"""Task queues stored as JSON Lines files, one folder per queue.

Each line is an envelope with the task as ``body``. Every producer has its own ``message_id`` sequence, so a message is
identified by the composite key of ``source``, queue and id. External messages may omit the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.sql import literal
from reeltrace.operators.skew import add_row_numbers
from reeltrace.runtime import union_all
from reeltrace.schemas import TASK_MESSAGES, Table
from reeltrace.sources import files

ENVELOPE = Table("envelope", f"{TASK_MESSAGES.ddl}, source STRING, batch_no BIGINT")
MESSAGE_KEY = ("message_id", "source", "queue_name")
# Workers forward results with this source and the original message id, which preserves message order.
RELAYED_SOURCE = "concat(source, '>', queue_name)"

_LEDGER_SOURCE = "ledger"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the ``TASK_MESSAGES`` columns plus ``source``, which defaults to an empty string for external messages."""
    source_sql = "coalesce(source, '')" if "source" in messages.columns else "''"
    return messages.selectExpr(*TASK_MESSAGES.types, f"{source_sql} AS source")


def build_envelopes(
    tasks: DataFrame,
    order_by: Sequence[str],
    last_id: int,
    sent_at: datetime,
    batch_size: int,
) -> tuple[DataFrame, int]:
    """Wrap tasks in envelopes with sequential ids after ``last_id``. Return the envelopes and their count."""
    ranked, count = add_row_numbers(
        tasks.select("queue_name", "body", *order_by), order_by, "position"
    )
    envelopes = ranked.selectExpr(
        f"position + {last_id} AS message_id",
        "queue_name",
        f"{literal(sent_at)} AS sent_at",
        "body",
        f"'{_LEDGER_SOURCE}' AS source",
        f"(position - 1) DIV {batch_size} + 1 AS batch_no",
    )
    return envelopes, count


def stage_messages(envelopes: DataFrame, staging_folder: str) -> None:
    """Write messages to a staging folder that is not visible to consumers."""
    writer = envelopes.selectExpr("*", "queue_name AS queue").write.partitionBy("queue")
    writer.json(staging_folder, timestampFormat=_TIME_FORMAT)


def publish_staged_messages(
    staging_folder: str, queue_root: str, folder_name: str
) -> None:
    """Move staged messages into their queues, with one rename per queue. Any process can safely retry or resume this."""
    for path, _ in files.list_folder(staging_folder):
        if path.startswith("queue="):
            try:
                files.move(
                    f"{staging_folder}/{path}",
                    f"{queue_root}/{path.removeprefix('queue=')}/{folder_name}",
                )
            except OSError:
                if files.exists(f"{staging_folder}/{path}"):
                    raise


def read_queues(spark: SparkSession, queue_root: str, *names: str) -> DataFrame:
    """Read all envelopes from the named queues."""
    folders = [
        folder for name in names if files.exists(folder := f"{queue_root}/{name}")
    ]
    if not folders:
        return ENVELOPE.empty(spark)
    return spark.read.schema(ENVELOPE.ddl).json(
        folders, recursiveFileLookup=True, pathGlobFilter="*.json"
    )


def stream_queues(
    spark: SparkSession, queue_root: str, *names: str, max_files: int | None = None
) -> DataFrame:
    """Read the named queues as one stream of envelopes, with at most ``max_files`` per queue in each micro-batch."""
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    reader = spark.readStream.schema(ENVELOPE.ddl).options(
        recursiveFileLookup=True, pathGlobFilter="*.json", **rate_limit_options
    )
    return union_all(reader.json(f"{queue_root}/{{{name}}}") for name in names)
