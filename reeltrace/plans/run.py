"""Job execution context: run timestamp, persisted state, folders, plug-ins and settings."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from reeltrace.operators.fingerprints import (
    EXTRACTOR_FAILED,
    Extractor,
    extract_file_fingerprints,
    signature_text,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import qualify_path
from reeltrace.schemas import FEATURES, MEDIA_FILES
from reeltrace.settings import Settings
from reeltrace.sources.fetching import Fetcher
from reeltrace.sources.inbox import Inbox
from reeltrace.sources.index import StoredIndex
from reeltrace.sources.ledger import Ledger
from reeltrace.sources.media import MediaStore
from reeltrace.sources.state import Commit, State


@dataclass(frozen=True)
class Run:
    """Context for one invocation. Decisions depend on ``as_of``, never the wall clock, so runs are reproducible."""

    state: State
    as_of: datetime
    inbox: Inbox
    outbox: str
    fetcher: Fetcher = Fetcher()
    extractor: Extractor = signature_text
    settings: Settings = Settings()
    media_root: str | None = None
    _started: float = field(
        default_factory=time.monotonic, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("the run time needs a time zone")
        object.__setattr__(self, "as_of", self.as_of.astimezone(UTC))

    @property
    def spark(self) -> SparkSession:
        return self.state.spark

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def media(self) -> MediaStore:
        """The media store at ``media_root`` (in the state folder by default), plus any packed ``MEDIA_FILES``."""
        packed_files = (
            self.state.read(MEDIA_FILES) if self.state.folders(MEDIA_FILES) else None
        )
        return MediaStore(
            self.spark,
            qualify_path(self.spark, self.media_root or f"{self.state.root}/media"),
            packed_files,
        )

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.state)

    @property
    def index(self) -> StoredIndex:
        return StoredIndex(self.state)

    def now(self) -> datetime:
        """Return ``as_of`` plus the run's elapsed time, for recording stage durations."""
        return self.as_of + timedelta(seconds=time.monotonic() - self._started)

    def epoch_now(self) -> int:
        return int(self.now().timestamp())

    def has_finished(self, job: str) -> bool:
        """Return whether ``job`` has already completed for this run timestamp."""
        return self.state.mark(job) == self.as_of.isoformat()

    def finish(self, commit: Commit, job: str) -> None:
        commit.mark(job, self.as_of.isoformat())

    def fingerprints(self, files: DataFrame) -> DataFrame:
        """Return the features for ``(file_md5, location)`` rows, extracting and caching any that are missing.

        Digests on which the extractor fails are neither cached nor returned, so the next run retries them.
        """
        cached_features = self.state.find(FEATURES, files)
        uncached_files = lookup_join(
            files, cached_features.select("file_md5"), "file_md5", how="anti"
        )
        extracted = extract_file_fingerprints(uncached_files, self.extractor)
        with self.state.commit() as commit:
            commit.append(FEATURES, extracted.where(f"outcome != '{EXTRACTOR_FAILED}'"))
        return cached_features.unionByName(commit.written(FEATURES))


def retried[**Options, Result](
    job: Callable[Concatenate[Run, Options], Result],
) -> Callable[Concatenate[Run, Options], Result]:
    """Decorate a job to start from the latest commit and retry on conflicts with concurrent workers."""

    @wraps(job)
    def wrapper(run: Run, *args: Options.args, **kwargs: Options.kwargs) -> Result:
        return run.state.retrying(lambda: job(run, *args, **kwargs))

    return wrapper
