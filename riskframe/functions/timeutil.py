"""Time arithmetic on instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored, exact to the microsecond.

    23:00 to 01:00 the next day is 0 (not 1, as a calendar-date difference
    would say); a negative span floors down (-1 for two hours backwards).
    Integer arithmetic on instants only: no rounding at any range, and a day with
    a clock change in the session's time zone counts like any other.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


# ISO-8601 date-time with seconds, optional fraction, and a Z or numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def parse_instant(text: Column) -> Column:
    """The UTC instant ``text`` names, or null when it is not such an ISO-8601 instant.

    The shape is checked by pattern; the calendar (no 30 February, no hour 25)
    by Spark's own timestamp parser.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))
