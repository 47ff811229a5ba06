"""Time arithmetic on zoneless (timestamp_ntz) columns.

Differences are taken by plain subtraction, which never consults the
session time zone, so a duration is exact even across a daylight-saving
change in the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(lo: Column | str, hi: Column | str) -> Column:
    """Fractional seconds from lo to hi (microsecond precision); null if either is null."""
    return (_col(hi) - _col(lo)).cast("decimal(24,6)").cast("double")


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from ISO text or a naive datetime.

    Datetimes go through ISO text: a datetime literal would be converted
    through the Python process's local zone, text is read as written.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def zoneless_instant(ts: Column | str) -> Column:
    """The instant whose UTC wall-clock time equals a zoneless timestamp.

    Computed from the microseconds since 1970-01-01 00:00, so it does not
    depend on the session time zone.
    """
    micros = ((_col(ts) - ntz_literal("1970-01-01 00:00:00")).cast("decimal(24,6)") * 1000000).cast("bigint")
    return F.timestamp_micros(micros)


def period_start(ts: Column | str, minutes: int) -> Column:
    """Start of the half-open N-minute period holding ts, aligned to 1970-01-01 00:00."""
    if minutes <= 0:
        raise ValueError("period length must be positive")
    return F.window(_col(ts), f"{int(minutes)} minutes").start


def day_start(ts: Column | str) -> Column:
    """Midnight that starts the day of ts, as timestamp_ntz."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.hour(_col(ts)), F.minute(_col(ts)), F.date_part(F.lit("SECOND"), _col(ts)))


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of ts, as timestamp_ntz."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(_col(ts)), F.date_part(F.lit("SECOND"), _col(ts)))
