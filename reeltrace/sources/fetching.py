"""Fetch URL content from a table of landed responses or from the remote hosts.

A *response* has a ``url``, an ``exit_code``, ``elapsed_ms``, and the size, digest and location of the content.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.skew import top_n_per_key, lookup_join, get_task_count
from reeltrace.runtime import materialize, materialize_with_metric, spill, union_all
from reeltrace.schemas import RESPONSES
from reeltrace.sources import files
from reeltrace.sources.batches import Record, flat_map, map_partitions
from reeltrace.sources.contents import (
    BLOCK_BYTES,
    UNREADABLE_FILE_ERRORS,
    Opener,
    compute_digest,
    file_location_sql,
    locate_blobs,
    map_contents,
)
from reeltrace.sources.media import MediaStore
from reeltrace.sources.transfers import (
    EXIT_OK,
    EXIT_TRANSFER_CRASHED,
    Blocks,
    as_transfer,
    resume_download,
    download_to_file,
    prepare_resume,
)

# Attempts per lane selected by a distributed top-N. The rest are shuffled to the lane's task only if all of these fail.
LANE_HEAD = 1_000
# If at most this many lanes switch hosts, they share one host's connection limit and finish in a single extra pass.
FEW_LANES = 256

_HOST_SQL = (
    r"lower(regexp_extract(url, r'\A(?:[\w+.-]+://)?(?:[^/?#]*@)?([^/?#]*)', 1))"
)


@dataclass(frozen=True)
class Fetcher:
    """Resolve URLs from ``landed`` (a table like ``FETCH_RESPONSES`` or ``RESPONSES``), falling back to ``transfer``.

    ``transfer`` runs on executors and can be anything that :func:`~reeltrace.sources.transfers.as_transfer` accepts.
    Without one, a URL missing from ``landed`` is treated as unreachable. A job runs at most ``per_host`` concurrent
    transfers per host, even when a lane's URLs span several hosts.
    """

    landed: DataFrame | None = None
    transfer: Any = None
    per_host: int = 8

    def known(self, spark: SparkSession) -> DataFrame:
        landed_df = RESPONSES.empty(spark) if self.landed is None else self.landed
        return (
            locate_blobs(landed_df)
            if "content" in landed_df.columns
            else _to_responses(landed_df)
        )

    def fetch(self, attempts_df: DataFrame, store: MediaStore) -> DataFrame:
        """Try each ``lane``'s URLs in ``turn`` order until one succeeds. Return one response per attempted ``url``.

        The task that fetches a file also writes it to the attempt's ``file_path`` in the store.
        """
        attempts_df = attempts_df.selectExpr(
            "lane",
            "turn",
            "url",
            f"{_HOST_SQL} AS host",
            f"{store.uri('file_path')} AS target",
        )
        top_attempts_df = materialize(
            top_n_per_key(attempts_df, ["lane"], "turn", LANE_HEAD)
        )
        results_df = self._follow(top_attempts_df)
        exhausted_df = results_df.where(f"place = {LANE_HEAD} AND file IS NULL")
        if not exhausted_df.isEmpty():
            last_attempts_df = top_attempts_df.join(
                exhausted_df, ["lane", "place"], "semi"
            ).selectExpr("lane", "turn AS last")
            remaining_df = lookup_join(
                attempts_df, last_attempts_df, "lane", how="inner", where="turn > last"
            )
            row_number_sql = (
                "row_number() OVER (PARTITION BY lane ORDER BY turn) AS place"
            )
            results_df = results_df.unionByName(
                self._follow(remaining_df.selectExpr("*", row_number_sql))
            )
        best_response = F.expr(
            f"max_by(struct({', '.join(RESPONSES.types)}), struct(file IS NOT NULL, file_size, file)) best"
        )
        return _to_responses(
            results_df.groupBy("url").agg(best_response).select("best.*")
        )

    def resume(self, downloads_df: DataFrame, store: MediaStore) -> DataFrame:
        """Resume each download by appending the remaining bytes of its ``url`` to the file at ``video_path``.

        Adds the start offset ``resumed_from``, ``exit_code``, ``elapsed_ms``, the new ``file_size`` and, if the file is
        complete, ``file_md5``. A retried Spark task continues from the file's current size and reports the same result.
        """
        spark = downloads_df.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "two speculative attempts would append to the same file; turn spark.speculation off"
            )
        default_columns = (
            "0L AS resumed_from",
            "0L AS file_size",
            "string(NULL) AS file_md5",
        )
        targets_df = downloads_df.selectExpr(
            "*", f"{store.uri('video_path')} AS target", *default_columns
        ).repartition(get_task_count(spark))
        responses_df = self.known(spark).select(
            "url", "exit_code", "elapsed_ms", "location"
        )
        prepared_df = materialize(
            lookup_join(
                flat_map(targets_df, _measure_partial_download, targets_df.schema),
                responses_df,
                "url",
            )
        )
        is_landed = "location.file IS NOT NULL"
        is_live = f"(location IS NULL AND {self.transfer is not None})"
        result_dfs = [prepared_df.where(f"NOT ({is_landed} OR {is_live})")]
        result_dfs.append(
            map_contents(
                prepared_df.where(is_landed), _resume_landed, prepared_df.schema
            )
        )
        if self.transfer is not None:
            live_df = self._by_host(prepared_df.where(is_live), _HOST_SQL, "target")
            result_dfs.append(
                flat_map(
                    live_df, partial(_resume_live, self.transfer), prepared_df.schema
                )
            )
        return materialize(union_all(result_dfs).drop("target", "location"))

    def _follow(self, attempts_df: DataFrame) -> DataFrame:
        """Process lanes in passes. A lane that switches hosts continues in the next pass, with that host's lanes."""
        attempts_df = attempts_df.select("lane", "place", "url", "host", "target")
        result_dfs = []
        while True:
            pass_df, n_deferred = materialize_with_metric(
                self._walk(attempts_df), "count(next_place)"
            )
            result_dfs.append(pass_df.where("next_place IS NULL"))
            if not n_deferred:
                return union_all(result_dfs)
            deferred_df = pass_df.where("next_place IS NOT NULL").select(
                "lane", "next_place"
            )
            remaining_df = lookup_join(
                attempts_df,
                deferred_df,
                "lane",
                how="inner",
                where="place >= next_place",
            ).drop("next_place")
            attempts_df = (
                spill(remaining_df)
                if n_deferred > FEW_LANES
                else remaining_df.withColumn("host", F.lit(""))
            )

    def _walk(self, attempts_df: DataFrame) -> DataFrame:
        """Stream each lane's attempts in order until the first success or a host change, reported as ``next_place``."""
        transfer = self.transfer

        def fetch_partition(rows: Iterator[Record]) -> Iterator[Record]:
            for _, lane_attempts in groupby(rows, itemgetter("lane")):
                for attempt in lane_attempts:
                    if attempt["host"] != attempt["first_host"]:
                        yield {"lane": attempt["lane"], "next_place": attempt["place"]}
                        break
                    start_time = time.monotonic()
                    response = download_to_file(
                        as_transfer(transfer)(attempt["url"], 0), attempt["target"]
                    )
                    yield attempt | response | {"elapsed_ms": _elapsed_ms(start_time)}
                    if "file" in response:
                        break

        with_first_host_df = attempts_df.selectExpr(
            "*", "first(host) OVER (PARTITION BY lane ORDER BY place) AS first_host"
        )
        partitioned_df = self._by_host(
            with_first_host_df, "first_host", "lane"
        ).sortWithinPartitions("lane", "place")
        return map_partitions(
            partitioned_df,
            fetch_partition,
            f"{RESPONSES.ddl}, lane STRING, place INT, next_place INT",
        )

    def _by_host(self, df: DataFrame, host: str, key: str) -> DataFrame:
        """Cap connections by giving each host at most ``per_host`` partitions, as a task runs one transfer at a time."""
        salt = F.expr(f"pmod(xxhash64({key}), {self.per_host})")
        return df.repartition(get_task_count(df.sparkSession), F.expr(host), salt)


def _measure_partial_download(row: Record) -> Iterator[Record]:
    with suppress(OSError):
        row["resumed_from"] = row["file_size"] = prepare_resume(row["target"])
    yield row


def _resume_landed(row: Record, open_content: Opener) -> Iterator[Record]:
    def read_blocks_from(offset: int) -> Blocks:
        with suppress(*UNREADABLE_FILE_ERRORS), open_content() as source:
            for position in range(offset, source.size(), BLOCK_BYTES):
                yield position, source.read_at(
                    min(BLOCK_BYTES, source.size() - position), position
                )

    yield _append_remaining_bytes(row, read_blocks_from, row["exit_code"])


def _resume_live(transfer: Any, row: Record) -> Iterator[Record]:
    start_time = time.monotonic()
    result = _append_remaining_bytes(row, partial(as_transfer(transfer), row["url"]))
    yield result | {"elapsed_ms": _elapsed_ms(start_time)}


def _append_remaining_bytes(
    row: Record,
    read_blocks_from: Callable[[int], Blocks],
    source_exit_code: int | None = EXIT_OK,
) -> Record:
    try:
        exit_code = resume_download(read_blocks_from, row["target"])
    except OSError:
        exit_code = EXIT_TRANSFER_CRASHED
    row = row | {
        "exit_code": source_exit_code if exit_code == EXIT_OK else exit_code,
        "file_size": files.get_file_size(row["target"]),
    }
    is_complete = row["exit_code"] == EXIT_OK and row["file_size"] > 0
    return (
        row | compute_digest(partial(files.open_file, row["target"]))
        if is_complete
        else row
    )


def _elapsed_ms(start_time: float) -> int:
    return int(1000 * (time.monotonic() - start_time)) + 1


def _to_responses(stored_df: DataFrame) -> DataFrame:
    return stored_df.selectExpr(
        "* EXCEPT (file)", f"{file_location_sql('file')} AS location"
    )
