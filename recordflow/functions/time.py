"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86400000
# The calendar repeats every 400 years.
_CYCLE_MS = 146097 * _DAY_MS
# Epoch milliseconds of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62135596800000, 253402300799999


def epoch_millis_utc_text(ms: Column, pattern: str = "yyyyMMddHHmmss", zone: str = "UTC") -> Column:
    """Format epoch milliseconds as wall-clock text in ``zone``, whatever the session zone.

    The day and the time of day are computed arithmetically and assembled as a
    zone-free ``timestamp_ntz`` (UTC wall clock), converted to ``zone`` when it
    is not UTC.  Years beyond 9999 are formatted 400-year cycles earlier and
    written with all their digits; years before 1 count back from year 1.
    """
    def wall_clock(value: Column) -> Column:
        day = F.date_from_unix_date(F.floor(value / F.lit(_DAY_MS)).cast("int"))
        in_day = F.pmod(value, F.lit(_DAY_MS))
        ntz = F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day), (in_day / 3600000).cast("int"),
            (F.pmod(in_day, F.lit(3600000)) / 60000).cast("int"),
            (F.pmod(in_day, F.lit(60000)) / F.lit(1000)).cast("decimal(8,3)"))
        return ntz if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz)

    near = wall_clock(F.pmod(ms, F.lit(_CYCLE_MS)))
    cycles = F.floor(ms.cast("decimal(20,0)") / F.lit(_CYCLE_MS)).cast("bigint")
    year = F.year(near) + 400 * cycles
    year = F.when(year > 0, year).otherwise(1 - year).cast("string")
    far = F.concat(F.lpad(year, F.greatest(F.length(year), F.lit(4)), F.lit("0")), F.date_format(near, pattern.removeprefix("yyyy")))
    return F.when(ms.between(_FIRST_MS, _LAST_MS), F.date_format(wall_clock(ms), pattern)).when(ms.isNotNull(), far)


def millis_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole milliseconds (negative when end is earlier)."""
    return F.timestamp_diff("MILLISECOND", start, end)


def utc_micros(wall_clock: Column) -> Column:
    """Epoch microseconds of a zone-free timestamp read as UTC, whatever the session zone."""
    seconds = F.extract(F.lit("SECOND"), wall_clock) + F.minute(wall_clock) * 60 + F.hour(wall_clock) * 3600
    return (F.unix_date(F.to_date(wall_clock)).cast("bigint") * (_DAY_MS * 1000)
            + (seconds.cast("decimal(11,6)") * 1000000).cast("bigint"))
