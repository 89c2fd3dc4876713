"""Arithmetic on `timestamp_ntz` columns with microsecond precision.

`timestampdiff` and `date_trunc` convert through the session time zone, so their results shift around
daylight saving time transitions. These functions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    to_date,
    trunc,
)

from orderflow.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)
MICROSECOND = "INTERVAL '0.000001' SECOND"
# Month length used to convert fractional months to a duration.
NOMINAL_MONTH = timedelta(days=30)


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    start, end = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return integer_divide(end - start, expr(MICROSECOND))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / to_micros(timedelta(hours=1))


def as_interval(microseconds: Column) -> Column:
    """Convert integer microseconds to a day-time interval."""
    return expr(MICROSECOND) * microseconds


def jitter(start: Column, duration: timedelta, fraction: Column) -> Column:
    """Offset `start` by `fraction` of `duration`."""
    return start + as_interval(floor(fraction * to_micros(duration)))


def interpolate_timestamp(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between `start` and `end` by `fraction`."""
    return start + as_interval(floor(fraction * micros_between(start, end)))


def months_before(end: Column, months: Column) -> Column:
    """Subtract `months` from `end`, using calendar months for the integer part and `NOMINAL_MONTH` for the rest."""
    whole_months = floor(months)
    remainder_interval = as_interval(
        floor((months - whole_months) * to_micros(NOMINAL_MONTH))
    )
    return end - make_ym_interval(months=whole_months.cast("int")) - remainder_interval


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the first day of the week (Monday) as a date."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")
