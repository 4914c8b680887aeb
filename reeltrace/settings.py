"""The business rules and limits of the jobs, with their production defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, time
from typing import Any

ALL_PUBLISHERS = "*"


@dataclass(frozen=True)
class Scope:
    """Filters that select the URLs to process. Publishers match on the whole value; the date range is inclusive."""

    publishers: tuple[str, ...] = (ALL_PUBLISHERS,)
    first_day: date | None = None
    last_day: date | None = None


@dataclass(frozen=True)
class DownloadRule:
    """Rules for reusing an earlier download and for trying a fallback URL.

    File names of up to ``generic_name_bytes``, such as ``ad.mp4``, are too generic to identify the content.
    """

    generic_name_bytes: int = 10
    reuse_days: int = 60
    fallback_after_attempts: int = 5


@dataclass(frozen=True)
class DispatchLimits:
    """Batch sizes and retry limits for task dispatch.

    ``retry_day_offset`` is relative to the latest feed day; a positive offset disables the retry cutoff.
    """

    download_batch: int = 1_000
    retry_batch: int = 1_000
    retry_max_bytes: int = 50 * 1024 * 1024
    retry_day_offset: int = -10
    retry_max_in_flight: int = 10_000
    match_batch: int = 100
    match_max_age_seconds: int = 60 * 24 * 3600


@dataclass(frozen=True)
class MatchRule:
    """Minimum feature overlap for a match, as a percentage of each side's features."""

    sample_percent: int = 22
    entry_percent: int = 22


@dataclass(frozen=True)
class FailureThreshold:
    """A creative day is put on hold if it has more than ``small_day`` files and over ``max_percent`` percent fail."""

    small_day: int = 200
    max_percent: int = 2


@dataclass(frozen=True)
class Schedule:
    """Lookback windows (in days) and cutoff times (UTC) for the daily jobs."""

    input_days: int = 7
    return_days: int = 7
    return_lag_days: int = 48
    creative_days: int = 4
    return_after: time = time(8)
    manifest_deadline: time = time(11)


@dataclass(frozen=True)
class FieldLimits:
    """Field lengths, in bytes, above which a feed record triggers a warning."""

    name_bytes: int = 256
    url_bytes: int = 2_048


@dataclass(frozen=True)
class Settings:
    """All settings for one deployment."""

    scope: Scope = Scope()
    download: DownloadRule = DownloadRule()
    dispatch: DispatchLimits = DispatchLimits()
    match: MatchRule = MatchRule()
    gate: FailureThreshold = FailureThreshold()
    calendar: Schedule = Schedule()
    fields: FieldLimits = FieldLimits()

    @classmethod
    def from_mapping(cls, sections: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Apply per-section overrides, such as those in a TOML file, to the defaults. Unknown names raise an error."""
        return cls(
            **{
                name: replace(getattr(cls, name), **overrides)
                for name, overrides in sections.items()
            }
        )
