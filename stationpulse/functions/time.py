"""Event-time parsing and zone-independent calendar helpers.

All helpers work on instants (``TIMESTAMP``) and give the same answer whatever
the session time zone is: days and hours are cut on the UTC epoch grid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, an optional fraction and an optional zone.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text to an instant; NULL for anything else.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and an optional
    ``Z`` or ``±HH:mm`` offset.  Text without an offset is read as UTC, so the
    result never depends on the session zone.  Calendar-invalid values such as
    February 30 or hour 24 give NULL; nothing raises under ANSI mode.
    """
    # Once the pattern matched, a zone is a final 'Z' or a sign six characters
    # from the end (fraction digits are never signs), so no second regex is needed.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def plus_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved by an exact number of seconds (no calendar or zone rules)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * MICROS_PER_SECOND))


def floor_instant(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` that holds ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def hour_start(ts: Column) -> Column:
    return floor_instant(ts, MICROS_PER_HOUR)


def minute_start(ts: Column) -> Column:
    return floor_instant(ts, MICROS_PER_MINUTE)


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch (floor), as a long."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def local_wall_clock(ts: Column, tz: str) -> Column:
    """Wall-clock date-time of an instant in zone ``tz``, as ``TIMESTAMP_NTZ``.

    Uses the zone's rules at each instant (daylight saving included), whatever
    the session's zone is: the instant is first written as UTC clock time.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
