"""Read tables from a snapshot directory or use them as the initial state of a trial run."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.layout import FEED_ROOT, LIST_NAME, in_day_folder
from reeltrace.functions.sql import literal
from reeltrace.plans.run import Run
from reeltrace.runtime import new_scratch_path
from reeltrace.schemas import (
    CORE_TABLES,
    FEED_FILES,
    FETCH_RESPONSES,
    LIST_LINES,
    MEDIA_FILES,
    Table,
)
from reeltrace.settings import Scope, Settings
from reeltrace.sources.exports import FileLayout, render_lines
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.folders import write_files
from reeltrace.sources.inbox import Inbox
from reeltrace.sources.state import State

# The snapshot timestamp and the publishers in scope for the deployment it was taken from.
SNAPSHOT_TIME = datetime(2024, 4, 30, 12, tzinfo=UTC)
SCOPE = Scope(
    publishers=(
        "pub0.example",
        "pub1.example",
        "pub2.example",
        "pub3.example",
        "pub4.example",
    )
)

DELIVERY_TABLES = (LIST_LINES, FEED_FILES, MEDIA_FILES)


def table_path(tables: str, table: Table) -> str:
    return f"{tables}/{table.name}.parquet"


def read(spark: SparkSession, tables: str, table: Table) -> DataFrame:
    return table.read(spark, table_path(tables, table))


def stream(spark: SparkSession, tables: str, table: Table) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob, so the source can also be a single file."""
    return spark.readStream.schema(table.ddl).parquet(
        f"{tables}/{{{table.name}.parquet}}"
    )


def create_trial_run(
    spark: SparkSession,
    tables: str,
    in_folders: Collection[Table] = (),
    adopted: Collection[Table] = CORE_TABLES,
) -> Run:
    """Create a run in a new scratch directory, seeded from the snapshot's ``adopted`` tables without copying them.

    Delivery tables are read from the snapshot, except those in ``in_folders``, which are read from the inbox.
    """
    scratch_dir = new_scratch_path(spark, "trial")
    state = State(spark, f"{scratch_dir}/state")
    with state.commit() as commit:
        for table in adopted:
            commit.adopt(table, table_path(tables, table))
    snapshot_paths = {
        table: table_path(tables, table)
        for table in DELIVERY_TABLES
        if table not in in_folders
    }
    return Run(
        state=state,
        as_of=SNAPSHOT_TIME,
        inbox=Inbox(spark, f"{scratch_dir}/inbox", snapshot_paths),
        outbox=f"{scratch_dir}/outbox",
        fetcher=Fetcher(landed=read(spark, tables, FETCH_RESPONSES)),
        settings=Settings(scope=SCOPE),
    )


def restore_lists(list_lines: DataFrame, root_dir: str, inbox: Inbox) -> None:
    """Restore a snapshot's manifests or creative lists to their day folders, unchanged."""
    path = in_day_folder(root_dir, "folder_day", literal(LIST_NAME))
    layout = FileLayout(["folder_day"], ["line_no"], f"struct({path} AS path)")
    with render_lines(
        list_lines.where(f"root_dir = '{root_dir}'"), layout, r"concat(line_text, '\n')"
    ) as export:
        export.publish(inbox.root)


def restore_feeds(feed_files: DataFrame, inbox: Inbox) -> None:
    """Restore a snapshot's feed files to their day folders, unchanged."""
    path = in_day_folder(FEED_ROOT, "folder_day", "csv_file")
    write_files(feed_files.selectExpr(f"{path} AS file_path", "content"), inbox.root)
