"""Run context: the clock and identity of one pipeline run.

Every operator that would read the wall clock takes ``as_of`` from here
instead, so a run is reproducible and can be replayed for a past date.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

PARITY = "parity"
CORRECTED = "corrected"

# Name of the landed sync time and soft-delete flag columns written by the loader.
SYNCED = "_FIVETRAN_SYNCED"
DELETED = "_FIVETRAN_DELETED"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def as_utc(value: datetime) -> datetime:
    """Interpret naive datetimes as UTC and convert aware ones to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Clock and settings of one run.

    as_of          the run's clock (UTC); replaces CURRENT_TIMESTAMP
    run_id         identifier stamped on every row the run writes
    env            'prod' or a development environment name
    mode           'parity' keeps the documented filter-then-dedup order;
                   'corrected' deduplicates first and deletes excluded keys
    roles          roles of the reader, for masking
    lookback_days  incremental lookback window
    dev_window_days  order-date window applied outside prod
    min_date       high-water mark of a target that holds no rows
    """

    as_of: datetime
    run_id: str = "run-1"
    env: str = "prod"
    mode: str = PARITY
    roles: tuple[str, ...] = field(default_factory=tuple)
    lookback_days: int = 3
    dev_window_days: int = 90
    min_date: datetime = field(default_factory=lambda: utc(2000, 1, 1))

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        object.__setattr__(self, "min_date", as_utc(self.min_date))
        if self.mode not in (PARITY, CORRECTED):
            raise ValueError(f"unknown mode {self.mode!r}")

    @property
    def is_prod(self) -> bool:
        return self.env.lower() == "prod"

    @property
    def run_date(self) -> date:
        """The UTC calendar date of the run (CURRENT_DATE)."""
        return self.as_of.date()

    @property
    def lookback_start(self) -> datetime:
        return self.as_of - timedelta(days=self.lookback_days)

    def with_(self, **changes) -> "RunContext":
        return replace(self, **changes)
