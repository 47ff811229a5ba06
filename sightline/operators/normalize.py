"""Bringing a detections source of any column types to the detections schema.

Databases and files disagree on types: ids may be numbers, rssi may be a
double or text, and timestamps may be display text.  ``normalize_detections``
types every column the way the job expects:

* ids become text exactly as written (no trimming or case folding);
* rssi becomes a 64-bit integer, cutting toward zero (-60.9 gives -60);
  text must be an integer;
* timestamps pass through when typed; text must have the display form
  ``Mon D, YYYY @ H:M:S.F``.

In strict mode a value that cannot be typed fails the job when it is
computed; otherwise it becomes null.  Rows are
never dropped here; ingest with a quarantine lives in ``plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.functions.text import missing_text, parse_display_timestamp, parse_integer


def _strict(value: Column, bad: Column, message: str, strict: bool) -> Column:
    if not strict:
        return value
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def _rssi(rows: DataFrame, strict: bool) -> Column:
    dtype = rows.schema[S.RSSI].dataType
    c = F.col(S.RSSI)
    if isinstance(dtype, T.StringType):
        parsed = parse_integer(c, "bigint")
        return _strict(parsed, ~missing_text(c) & parsed.isNull(), "rssi text is not an integer", strict)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        bad = F.isnan(c)
        # Casting a double to bigint cuts toward zero.
        return _strict(F.when(~bad, c.cast("bigint")), bad, "rssi is NaN", strict)
    return c.cast("bigint")


def _timestamp(rows: DataFrame, strict: bool) -> Column:
    dtype = rows.schema[S.TS].dataType
    c = F.col(S.TS)
    if isinstance(dtype, T.StringType):
        parsed = parse_display_timestamp(c)
        return _strict(parsed, ~missing_text(c) & parsed.isNull(), "timestamp text is not 'Mon D, YYYY @ H:M:S.F'",
                       strict)
    return c.cast("timestamp_ntz")


def normalize_detections(rows: DataFrame, strict: bool = True) -> DataFrame:
    """The five detection columns typed (rssi as bigint); other columns are carried unchanged."""
    typed = {
        S.TRANSMITTER: F.col(S.TRANSMITTER).cast("string"),
        S.DECODINGS: F.col(S.DECODINGS).cast("int"),
        S.RECEIVER: F.col(S.RECEIVER).cast("string"),
        S.RSSI: _rssi(rows, strict),
        S.TS: _timestamp(rows, strict),
    }
    return rows.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in rows.columns])


def typed_source(rows: DataFrame) -> DataFrame:
    """A job's source with its detection columns typed; columns of the right type stay untouched.

    So a time window still reaches the scan of a typed source. An rssi that is
    no number becomes null, on which a run stops before it writes; timestamp
    text of another form fails.
    """
    right = {S.TRANSMITTER: ("string",), S.DECODINGS: ("int",), S.RECEIVER: ("string",), S.RSSI: ("int", "bigint"),
             S.TS: ("timestamp_ntz",)}
    typed = {S.RSSI: _rssi(rows, strict=False), S.TS: _timestamp(rows, strict=True)}
    return rows.withColumns({c: typed.get(c, F.col(c).cast(types[0])) for c, types in right.items()
                             if rows.schema[c].dataType.simpleString() not in types})


def stamp_run_id(rows: DataFrame, run_id: int | None) -> DataFrame:
    """Add or replace watchdog_id on every row; a missing id is an error."""
    if run_id is None:
        raise ValueError("a run id is required to load rows")
    return rows.withColumn(S.RUN_ID, F.lit(int(run_id)).cast("bigint"))
