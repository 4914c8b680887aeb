"""Spark session setup, shared scratch space and lineage truncation that survives executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Thread-local Spark property that holds the folder of the innermost scratch scope.
_SCRATCH_SCOPE_KEY = "reeltrace.scratch.scope"


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("reeltrace").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Per-session class loaders would make every generated class compile slowly and more than once.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against Spark's default file system so that tasks use the same file system."""
    path = str(path).rstrip("/")
    if urlsplit(path).scheme:
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reeltrace-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{qualify_path(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every :func:`create_temp_folder` folder made by the block or its :func:`concurrently` actions.

    Other threads' folders are unaffected. DataFrames that read a deleted folder must not be used afterwards.
    """
    folder = new_scratch_path(spark, "scope")
    sc = spark.sparkContext
    filesystem, path = _create_folder_with_exit_cleanup(spark, folder)
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted when the enclosing :func:`scratch_scope`, or else the application, ends."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return f"{scope_folder}/{prefix}-{uuid.uuid4().hex}"
    _create_folder_with_exit_cleanup(spark, folder := new_scratch_path(spark, prefix))
    return f"{folder}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute one small aggregate in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr(f"{agg_expr} AS value"))),
        observation.get["value"],
    )


def spill(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` as Parquet to a :func:`create_temp_folder` path and reading it back.

    Use this for DataFrames carried between loop iterations: a checkpoint inherits its plan's size estimate,
    and those estimates multiply with each iteration.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "spill")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan from Spark's file listing, without triggering a job."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that don't accept strings."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def _create_folder_with_exit_cleanup(
    spark: SparkSession, folder: str
) -> tuple[Any, Any]:
    """Create a folder, mark it for deletion on application exit, and return its Hadoop file system and path."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(sc._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem, path
