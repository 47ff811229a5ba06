"""Time windows over detections.

A run reads one closed interval: both bounds are included, so two adjacent
windows sharing a bound both read a row that lies exactly on it, and a null
timestamp matches no window.  Bounds are literals, so the predicate reaches
the Parquet scan (row groups outside the window are skipped) or the
database's WHERE clause.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.timecols import ntz_literal

# Window used when a caller names none: one day of detections.
DEFAULT_START = "2025-03-10 00:00:00"
DEFAULT_END = "2025-03-11 00:00:00"
DEFAULT_AS_OF = "2025-03-10 12:00:00"


class NullRssiError(ValueError):
    """A detection in the window has no signal strength, so the run cannot proceed."""


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def _ntz(value: str | dt.datetime):
    return ntz_literal(as_datetime(value))


def time_range(rows: DataFrame, start_ts, end_ts, column: str = S.TS) -> DataFrame:
    """Rows with start_ts <= column <= end_ts."""
    return rows.where(F.col(column).between(_ntz(start_ts), _ntz(end_ts)))


def trailing_bounds(frequency_minutes: int = 60, as_of=None) -> tuple[dt.datetime, dt.datetime]:
    """[as_of - N minutes, as_of]; the local clock is read once when as_of is absent."""
    if not frequency_minutes or frequency_minutes <= 0:
        raise ValueError("frequency_minutes must be positive")
    end = dt.datetime.now().replace(tzinfo=None) if as_of is None else as_datetime(as_of)
    return end - dt.timedelta(minutes=int(frequency_minutes)), end


def trailing_window(rows: DataFrame, frequency_minutes: int = 60, as_of=None,
                    column: str = S.TS) -> DataFrame:
    """Rows of the last N minutes before as_of, both ends included."""
    start, end = trailing_bounds(frequency_minutes, as_of)
    return time_range(rows, start, end, column)


def resolve_window(start_ts=None, end_ts=None, frequency_minutes=None, as_of=None):
    """Turn job settings into window bounds.

    Give both bounds or a frequency, not both and not neither; zero and empty
    values count as absent.
    """
    has_bounds = bool(start_ts) or bool(end_ts)
    has_freq = bool(frequency_minutes)
    if has_bounds and has_freq:
        raise ValueError("give either start_ts and end_ts or frequency_minutes, not both")
    if has_freq:
        return trailing_bounds(frequency_minutes, as_of)
    if not (start_ts and end_ts):
        raise ValueError("give both start_ts and end_ts, or frequency_minutes")
    return as_datetime(start_ts), as_datetime(end_ts)


def require_rssi(window_rows: DataFrame) -> None:
    """Fail before anything is written if a window row has a null rssi.

    ``rssi IS NULL`` is pushed to the scan, where Parquet null counts let
    row groups without nulls be skipped, so the check is mostly metadata.
    """
    hit = window_rows.where(F.col(S.RSSI).isNull()).select(S.TS, S.RECEIVER).limit(1).collect()
    if hit:
        raise NullRssiError(
            f"a detection at {hit[0][0]} from receiver {hit[0][1]} has no rssi; the run is stopped"
        )
