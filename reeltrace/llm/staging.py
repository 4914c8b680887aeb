"""Intermediate tables in the shared folder. They truncate lineage and survive executor loss."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reeltrace.runtime import new_scratch_path, create_temp_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ShuffleCleanupState(dict[SparkSession, tuple[int, str]]):
    """Maps each session to its count of active :func:`releasing_shuffles` contexts and the setting to restore."""

    def __init__(self) -> None:
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple[type, tuple]:
        """Pickle as an empty instance: modules are sent to tasks by value, and locks and sessions aren't picklable."""
        return type(self), ()


_cleanup_state = _ShuffleCleanupState()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in this context finishes, instead of waiting for garbage collection.

    The setting is session-wide, so it stays enabled until the last overlapping context exits. A concurrent job that
    needs to keep its shuffle files should run in a ``newSession()``.
    """
    with _cleanup_state.lock:
        n_active, original_setting = _cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup_state[spark] = n_active + 1, original_setting
    try:
        yield
    finally:
        with _cleanup_state.lock:
            if n_remaining := _cleanup_state.pop(spark)[0] - 1:
                _cleanup_state[spark] = n_remaining, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default a temporary one in the shared folder, and read it back."""
    spark = df.sparkSession
    folder = folder or create_temp_folder(spark, "table")
    with releasing_shuffles(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stored` that writes its tables to a new scratch folder, deleted on exit."""
    folder = new_scratch_path(spark, "work")
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{folder}/{next(table_ids)}")
    finally:
        sc = spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
