"""Time expressions, all independent of the session time zone.

Instants are Spark ``timestamp`` values.  Local days use a fixed UTC offset
(the network keeps no daylight saving), and cube times are epoch seconds
rounded half to even, computed on exact integer microseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivergrid.settings import DEFAULT_OFFSET

_US_PER_SECOND = 1_000_000
_US_PER_DAY = 86_400 * _US_PER_SECOND
_OFFSET_TEXT = re.compile(r"^([+-])?(\d{1,2}):(\d{2})$")
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO-8601 date-time that carries a UTC offset (Z, +hh:mm or -hhmm).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"

# ISO-8601 duration PnYnMnWnDTnHnMnS; matched upper-cased.
ISO_DURATION = (r"^P(?=\d|T\d)(?:(\d+)Y)?(?:(\d+)M)?(?:(\d+)W)?(?:(\d+)D)?"
                r"(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$")


def offset_minutes(offset: str = DEFAULT_OFFSET) -> int:
    """Signed minutes of a ``[-]HH:MM`` offset; the sign applies to both parts."""
    m = _OFFSET_TEXT.match(offset.strip())
    if not m:
        raise ValueError(f"offset must look like [-]HH:MM, got {offset!r}")
    minutes = int(m.group(2)) * 60 + int(m.group(3))
    return -minutes if m.group(1) == "-" else minutes


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def local_day(ts: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    shifted = F.unix_micros(ts) + F.lit(offset_minutes(offset) * 60 * _US_PER_SECOND)
    return F.date_from_unix_date(_floor_div(shifted, _US_PER_DAY).cast("int"))


def day_start(day: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """The instant of local midnight that starts a day at a fixed offset."""
    us = F.unix_date(day).cast("long") * F.lit(_US_PER_DAY) - F.lit(
        offset_minutes(offset) * 60 * _US_PER_SECOND)
    return F.timestamp_micros(us)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of an instant, rounded to the nearest second, halves to even."""
    us = F.unix_micros(ts)
    secs = _floor_div(us, _US_PER_SECOND)
    rem = us - secs * F.lit(_US_PER_SECOND)
    half = _US_PER_SECOND // 2
    up = (rem > half) | ((rem == half) & (F.pmod(secs, F.lit(2)) == 1))
    return F.when(us.isNotNull(), secs + F.when(up, 1).otherwise(0))


def wall_clock(ts: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Local clock time (``timestamp_ntz``) of an instant at a fixed offset."""
    us = F.unix_micros(ts) + F.lit(offset_minutes(offset) * 60 * _US_PER_SECOND)
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH_NTZ))


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SS+0000``."""
    ntz = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))
    return F.concat(F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with an offset to a timestamp; anything else gives null."""
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def iso_to_epoch(text: Column) -> Column:
    """ISO-8601 text with an offset to epoch seconds, rounded half to even."""
    return epoch_seconds(parse_iso_instant(text))


def minus_duration(ts: Column, period: Column) -> Column:
    """``ts`` minus an ISO-8601 duration, computed in UTC.

    Years and months move the calendar date (a missing day clamps to the end
    of the month); weeks, days, hours, minutes and seconds are fixed lengths.
    A period not of the form ``PnYnMnWnDTnHnMnS`` with at least one part gives
    null.
    """
    p = F.upper(period)
    ok = p.rlike(ISO_DURATION)

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(p, ISO_DURATION, i).try_cast("long"), F.lit(0))

    months = part(1) * 12 + part(2)
    fixed_s = ((part(3) * 7 + part(4)) * 86_400) + part(5) * 3_600 + part(6) * 60 + part(7)
    us = F.unix_micros(ts)
    day_n = _floor_div(us, _US_PER_DAY)
    tod = us - day_n * F.lit(_US_PER_DAY)
    utc_date = F.date_from_unix_date(day_n.cast("int"))
    shifted_date = F.add_months(utc_date, (-months).cast("int"))
    out = F.unix_date(shifted_date).cast("long") * F.lit(_US_PER_DAY) + tod - fixed_s * F.lit(_US_PER_SECOND)
    return F.when(ok & ts.isNotNull(), F.timestamp_micros(out))


def url_param(url: Column, name: str) -> Column:
    """Value of one query parameter of a URL, null when absent."""
    pat = rf"[?&]{re.escape(name)}=([^&#]*)"
    return F.when(url.rlike(pat), F.regexp_extract(url, pat, 1))
