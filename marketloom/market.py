"""Market time zone helpers and the nightly job schedule."""

from __future__ import annotations

from collections.abc import Container
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

EXCHANGES = ("NASDAQ", "NYSE")
MARKET_ZONE = "America/New_York"
NIGHTLY_RUN_TIME = time(1, 30, tzinfo=UTC)
EVERY_DAY = range(7)
TUESDAY_TO_SATURDAY = range(1, 6)
TREND_DAYS = 60


class TrendWindow(NamedTuple):
    """The timestamp and inclusive trade date range of one trend model run."""

    model_date: datetime
    first_day: date
    last_day: date


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def market_date(moment: datetime) -> date:
    """Return the date of `moment` in the market time zone."""
    return in_utc(moment).astimezone(ZoneInfo(MARKET_ZONE)).date()


def run_time_on(day: date) -> datetime:
    """Return the start time of the nightly run on the given UTC date."""
    return datetime.combine(day, NIGHTLY_RUN_TIME)


def run_times(
    start_date: date, end_date: date, weekdays: Container[int] = EVERY_DAY
) -> list[datetime]:
    """Return the nightly run times in the inclusive date range that fall on `weekdays` (Monday is 0)."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [run_time_on(day) for day in days if day.weekday() in weekdays]


def previous_run_date(day: date) -> date:
    """Return the trend model's last scheduled run date before `day`."""
    return run_times(
        day - timedelta(days=7), day - timedelta(days=1), TUESDAY_TO_SATURDAY
    )[-1].date()


def trend_window(
    as_of: date, run_time: datetime | None = None, days: int = TREND_DAYS
) -> TrendWindow:
    """Return the window ending on `as_of`. `run_time` defaults to that date's nightly run time."""
    return TrendWindow(
        in_utc(run_time or run_time_on(as_of)), as_of - timedelta(days=days), as_of
    )


def past_trend_windows(
    start_date: date, end_date: date, days: int = TREND_DAYS
) -> list[TrendWindow]:
    """Return the window of each scheduled run from `start_date` to `end_date`, inclusive.

    Each window ends the day before its run: the market had not opened yet, so the run date's bars were unavailable.
    """
    return [
        TrendWindow(
            run_time,
            run_time.date() - timedelta(days=days),
            run_time.date() - timedelta(days=1),
        )
        for run_time in run_times(start_date, end_date, TUESDAY_TO_SATURDAY)
    ]
