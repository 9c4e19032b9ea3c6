"""Configuration and clock for an acquisition run."""

from __future__ import annotations

import time as wall
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    TileFilter,
    parse_tile_filter,
)

DEFAULT_BUCKET = "scene-store"
DAYS_GAP = 3
LOOKBACK_DAYS = 15
CUTOFF = time(23, 30)
PAGE_SIZE = 30
IN_FLIGHT_LIMIT = 30
COMMIT_BATCH_SIZE = 20_000

# Default platform and processing level to acquire, as named in the catalogue.
PLATFORM = "S2"
LEVEL = "Level-1C"


class Collection(NamedTuple):
    """A product collection, identified by platform and processing level."""

    platform: str = PLATFORM
    level: str = LEVEL

    @property
    def title_start(self) -> str:
        """The title prefix, where "?" matches any single character. Only optical platform titles include the level."""
        level_code = (
            f"MSIL{self.level.removeprefix('Level-')}"
            if self.platform == PLATFORM
            else ""
        )
        return f"{self.platform}?_{level_code}"


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single run.

    ``today`` and ``start_time`` define when the run begins; the system date is never used. ``budget`` is the maximum
    number of granules that one day's job may download (``None``: no limit). ``allow_repeat`` re-downloads stored
    granules, and ``main_only`` skips the backfill of earlier days. The ledger is committed after at most
    ``save_every`` files, which limits how many must be re-downloaded after a crash.
    """

    today: date
    days_gap: int = DAYS_GAP
    bucket: str = DEFAULT_BUCKET
    budget: int | None = None
    allow_repeat: bool = False
    main_only: bool = False
    tile_filter: TileFilter = DEFAULT_TILE_FILTER
    collections: tuple[Collection, ...] = (Collection(),)
    sweep_days: int = LOOKBACK_DAYS
    start_time: time = time(0, 0)
    cutoff: time = CUTOFF
    save_every: int = COMMIT_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.budget is not None and self.budget < 0:
            raise ValueError(f"the budget cannot be negative: {self.budget}")
        if self.save_every < 1:
            raise ValueError(f"the books cannot be saved every {self.save_every} files")
        if not self.bucket or "/" in self.bucket:
            raise ValueError(f"not a bucket name: {self.bucket!r}")
        parse_tile_filter(self.tile_filter)

    @property
    def request(self) -> str:
        """The settings fingerprint, ignoring start time, cutoff and commit interval. It must match to resume a run."""
        return repr(replace(self, start_time=time.min, cutoff=time.min, save_every=1))

    @property
    def default_day(self) -> date:
        """The ingestion day of the main job."""
        return self.today - timedelta(days=self.days_gap)

    @property
    def days(self) -> list[date]:
        """The ingestion days in run order: the default day, then the backfill days from oldest to newest."""
        day_offsets = [] if self.main_only else range(self.sweep_days, 0, -1)
        return [
            self.default_day - timedelta(days=offset) for offset in (0, *day_offsets)
        ]


class RunClock:
    """A clock that is initialised to ``start`` and then advances in real time."""

    def __init__(self, start: datetime):
        self.offset_seconds = start.replace(tzinfo=UTC).timestamp() - wall.time()

    def now(self) -> datetime:
        return datetime.fromtimestamp(wall.time() + self.offset_seconds, UTC).replace(
            tzinfo=None
        )

    def unix_time_at(self, clock_time: datetime) -> float:
        """Return the system Unix time at which this clock reaches ``clock_time``."""
        return clock_time.replace(tzinfo=UTC).timestamp() - self.offset_seconds
