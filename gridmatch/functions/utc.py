"""UTC date and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from gridmatch.functions.formula import Formula


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def _floor_micros_sql(time: str, interval: timedelta) -> str:
    return f"(unix_micros({time}) - pmod(unix_micros({time}), {micros(interval)}))"


@Formula
def midnight(day: date) -> str:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'"


@Formula
def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"unix_micros({end}) - unix_micros({start})"


@Formula
def hour_start(time: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros_sql(time, timedelta(hours=1))})"


@Formula
def date_of(time: str) -> str:
    """Return the UTC date of a timestamp."""
    one_day = timedelta(days=1)
    return f"date_from_unix_date(int({_floor_micros_sql(time, one_day)} DIV {micros(one_day)}))"
