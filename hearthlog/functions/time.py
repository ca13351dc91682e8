"""Time arithmetic in integer microseconds. Days and hours are UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Timestamp range in seconds on either side of the epoch: 292,000 years, minus a one-week margin for rounding.
_MAX_EPOCH_SECONDS = (2**63 - WEEK) // SECOND


def to_micros(seconds: float) -> int:
    """Convert a duration from seconds to microseconds."""
    return round(seconds * SECOND)


def timestamp_literal(epoch_micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros))


def epoch_seconds_to_timestamp(epoch_seconds: str) -> Column:
    """Convert a column of epoch seconds to a timestamp, rounding the exact value half-to-even to the microsecond.

    The result is part of the event key, so it must not depend on floating-point error. Only the fractional part is
    scaled. If that product itself rounds to exactly half a microsecond, the sign of its rounding error breaks the tie.
    Values outside the timestamp range return null.
    """
    integer_part = f"CAST({epoch_seconds} AS bigint)"
    fraction = f"({epoch_seconds} - {integer_part})"
    leading_bits = f"(CAST({fraction} * {2**36}d AS bigint) / {2**36}d)"
    scaled = f"({fraction} * 1e6d)"
    rounding_error = (
        f"({leading_bits} * 1e6d - {scaled} + ({fraction} - {leading_bits}) * 1e6d)"
    )
    tie_breaker = (
        f"IF(abs({scaled} - rint({scaled})) = 0.5d, signum({rounding_error}) / 4, 0d)"
    )
    micros = (
        f"{integer_part} * {SECOND} + CAST(rint({scaled} + {tie_breaker}) AS bigint)"
    )
    return F.expr(
        f"IF(abs({epoch_seconds}) < {_MAX_EPOCH_SECONDS}, timestamp_micros({micros}), NULL)"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period that contains ``ts``."""
    micros = F.unix_micros(ts)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Round ``ts`` down to a multiple of ``period_micros``."""
    return F.timestamp_micros(period_index(ts, period_micros) * period_micros)


def overlapping_periods(
    start: Column | str, end: Column | str, period_micros: int
) -> Column:
    """Return an array of the period indices from ``start`` to ``end``, inclusive."""
    return F.sequence(
        period_index(start, period_micros), period_index(end, period_micros)
    )


def micros_in_period(
    start: Column | str, end: Column | str, period: Column, period_micros: int
) -> Column:
    """Return the overlap in microseconds of the interval from ``start`` to ``end`` with a period it intersects."""
    return F.least(F.unix_micros(end), (period + 1) * period_micros) - F.greatest(
        F.unix_micros(start), period * period_micros
    )


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return epoch_day_to_date(period_index(ts, DAY))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")
