"""Run settings and their validation."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


class BadSettingError(ValueError):
    """Raised when a job setting is invalid."""


class MissingSettingError(BadSettingError):
    """Raised when a required job setting is missing."""


def require(**settings: object) -> None:
    """Raise ``MissingSettingError`` if any of the given settings is ``None`` or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingError(f"missing settings: {', '.join(missing)}")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single run. Operators never read the system clock, so runs are reproducible.

    Attributes:
        as_of: The logical run time. Naive datetimes are treated as UTC.
        lookback_months: The lookback window for finding missing days.
        calls_per_run: The maximum number of weather API calls per run; unlimited by default.
    """

    as_of: datetime
    lookback_months: int = 6
    calls_per_run: int | None = None

    def __post_init__(self) -> None:
        require(as_of=self.as_of, lookback_months=self.lookback_months)
        if self.lookback_months < 0 or (
            self.calls_per_run is not None and self.calls_per_run < 1
        ):
            raise BadSettingError(
                "lookback_months must be at least 0 and calls_per_run at least 1"
            )
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def first_date(self) -> date:
        """The first date that starts at or after ``as_of`` minus the lookback window."""
        year, month_index = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - self.lookback_months, 12
        )
        month = month_index + 1
        start = date(
            year, month, min(self.as_of.day, calendar.monthrange(year, month)[1])
        )
        return start if self.as_of.time() == time.min else start + timedelta(days=1)

    @property
    def last_date(self) -> date:
        """Two days before ``as_of``: the latest date guaranteed to have ended in every time zone."""
        return self.as_of.date() - timedelta(days=2)

    @property
    def marker(self) -> int:
        """The run time in epoch seconds, the format used by change markers."""
        return calendar.timegm(self.as_of.timetuple())
