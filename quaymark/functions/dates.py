"""Date keys (YYYYMMDD), calendar names, and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quaymark.functions.conditions import case_when, map_column_values, sql_in
from quaymark.model.period import Period

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Meteorological seasons in the northern hemisphere, mapped to month numbers.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def is_calendar_day(period: Period) -> str:
    """Build a SQL predicate for a valid ``date_key`` within ``period``. It needs no join and can be pushed down."""
    year = "int(date_key div 10000)"
    month = "int(date_key div 100 % 100)"
    day = "date_key % 100"
    return f"""(
        date_key >= {period.first_year}0101 AND date_key <= {period.last_year}1231 AND
        CASE WHEN {month} < 1 OR {month} > 12 OR {day} < 1 THEN false
             ELSE {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))) END
    )"""


def is_booked_in(period: Period) -> str:
    """Build a SQL predicate checking that a call's ``year`` and ``month`` form a valid month within ``period``."""
    return f"year BETWEEN {period.first_year} AND {period.last_year} AND month BETWEEN 1 AND 12"


def date_key_periods() -> dict[str, Column]:
    """Derive the ``year``, ``quarter`` and ``month`` columns from ``date_key``."""
    return {
        "year": expr("int(date_key div 10000)"),
        "quarter": quarter_of("date_key div 100 % 100"),
        "month": expr("int(date_key div 100 % 100)"),
    }


def quarter_of(month: str) -> Column:
    """Return the calendar quarter for a month number, or null if the month is not between 1 and 12."""
    return expr(f"if({month} BETWEEN 1 AND 12, int(({month} + 2) div 3), NULL)")


def month_name(month: str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return map_column_values(month, dict(enumerate(MONTH_NAMES, start=1)))


def season_name(month: str) -> Column:
    """Return the season for a month number."""
    return case_when(
        {season: sql_in(month, months) for season, months in SEASONS.items()}
    )


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp expression for ``dt``. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)})"


def utc_date(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the hour in UTC."""
    return f"timestamp_micros({floor_div(f'unix_micros({timestamp})', MICROS_PER_HOUR)} * {MICROS_PER_HOUR})"


def wall_clock_micros(timestamp_ntz: str) -> str:
    """Return SQL that converts a ``TIMESTAMP_NTZ`` to epoch microseconds, treating every day as 24 hours."""
    seconds = (
        f"cast({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18,6))"
    )
    return f"bigint({seconds} * {MICROS_PER_SECOND})"


def hours_between(start: str, end: str) -> Column:
    """Return the elapsed hours from ``start`` to ``end``, without rounding."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR}")


def rounded_hours(micros: str) -> str:
    """Return SQL that converts microseconds to decimal hours, truncated to three places and then rounded to two."""
    return f"round((({micros}) div {MICROS_PER_HOUR // 1000}) * 0.001, 2)"


def floor_div(value: str, divisor: int | str) -> str:
    """Return SQL for floor division. Negative values, such as pre-epoch timestamps, also round down."""
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"
