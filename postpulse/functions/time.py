"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long slot holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * _MICROS)))


def slot_end(ts, seconds: int) -> Column:
    """End of the epoch-aligned slot holding ``ts``: the smallest multiple of
    ``seconds`` strictly above it, so a time exactly on a boundary opens the next slot."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * _MICROS)) + F.lit(seconds * _MICROS))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS))


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant, as a TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def iso_instant(ts) -> Column:
    """``2026-03-02T12:00:01Z``: the instant in UTC, fractions of a second dropped."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def archive_date(ts) -> Column:
    """``Mon Mar 02 06:00:21 CST 2026``: the instant shown in US Central time.

    The abbreviation follows the offset in force at that instant (UTC-5 is
    daylight time), so the repeated autumn hour prints CDT, then CST.
    """
    utc = utc_wall_clock(ts)
    local = F.convert_timezone(F.lit("UTC"), F.lit("America/Chicago"), utc)
    offset_us = F.timestamp_diff("MICROSECOND", utc, local)
    abbrev = F.when(offset_us == F.lit(-5 * 3600 * _MICROS), F.lit("CDT")).otherwise(F.lit("CST"))
    return F.concat(F.date_format(local, "EEE MMM dd HH:mm:ss"), F.lit(" "), abbrev,
                    F.lit(" "), F.date_format(local, "yyyy"))
