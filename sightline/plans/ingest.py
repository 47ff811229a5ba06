"""Typing the text export into detections, with a quarantine for bad rows.

Every value is validated; a row that cannot be typed is not guessed at but
set aside unchanged with the reason.  Accepted plus rejected rows always
equal the input.  Empty text means a missing value and is accepted as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.text import missing_text, parse_display_timestamp, parse_integer
from sightline.sources.history import DayTable

# The export's header line, which can reappear inside the data.
EXPORT_HEADER = ["transmitterId", "numberOfDecodings", "receiverId", "rssi", "timestamp"]

REASON = "reason"


def _text_or_null(c: str) -> Column:
    return F.when(~missing_text(c), F.col(c))


def is_header(columns=S.DETECTION_COLUMNS) -> Column:
    cond = F.lit(True)
    for c, name in zip(columns, EXPORT_HEADER):
        cond = cond & F.coalesce(F.lower(F.col(c)) == F.lit(name.lower()), F.lit(False))
    return cond


def typed_columns() -> list[Column]:
    """The five detection columns typed from their text."""
    return [
        _text_or_null(S.TRANSMITTER).alias(S.TRANSMITTER),
        parse_integer(S.DECODINGS, "int").alias(S.DECODINGS),
        _text_or_null(S.RECEIVER).alias(S.RECEIVER),
        parse_integer(S.RSSI, "int").alias(S.RSSI),
        parse_display_timestamp(S.TS).alias(S.TS),
    ]


TYPED = "__typed_"


def validate_export(text_rows: DataFrame, needs_rssi: bool = False) -> DataFrame:
    """Text rows with their typed values (``__typed_*``) and a reason (null for clean rows).

    Each value is parsed once; the reason is read off the parsed values.  With
    ``needs_rssi`` rows whose rssi is missing have a reason as well.
    """
    parsed = text_rows.select(*S.DETECTION_COLUMNS,
                              *[c.alias(TYPED + n) for c, n in zip(typed_columns(), S.DETECTION_COLUMNS)])

    def bad(name: str) -> Column:
        return ~missing_text(name) & F.col(TYPED + name).isNull()

    reason = (F.when(is_header(), F.lit("header"))
              .when(bad(S.DECODINGS), F.lit("bad_numberofdecodings"))
              .when(bad(S.RSSI), F.lit("bad_rssi"))
              .when(bad(S.TS), F.lit("bad_timestamp")))
    if needs_rssi:
        reason = reason.when(missing_text(S.RSSI), F.lit("missing_rssi"))
    return parsed.withColumn(REASON, reason)


def accepted_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNull()).select(
        *[F.col(TYPED + n).alias(n) for n in S.DETECTION_COLUMNS])


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REASON).isNotNull()).select(*S.DETECTION_COLUMNS, REASON)


def typed_export(text_rows: DataFrame) -> DataFrame:
    """Accepted rows typed as detections (lazy; no quarantine written)."""
    return accepted_rows(validate_export(text_rows))


@dataclass
class IngestResult:
    table: DayTable
    quarantine_path: str
    accepted: int
    rejected: int


def ingest_export(spark: SparkSession, text_rows: DataFrame, accepted_path: str,
                  quarantine_path: str, mode: str = "append", needs_rssi: bool = False) -> IngestResult:
    """Write typed rows by day to accepted_path and rejected rows, with reasons, to quarantine_path."""
    validated = validate_export(text_rows, needs_rssi)
    table = DayTable(spark, accepted_path)
    accepted, rejected = Observation(), Observation()
    table.write(accepted_rows(validated).observe(accepted, F.count(F.lit(1)).alias("rows")), mode)
    (rejected_rows(validated).observe(rejected, F.count(F.lit(1)).alias("rows"))
     .write.mode(mode).parquet(quarantine_path))
    return IngestResult(table, quarantine_path, int(accepted.get["rows"]), int(rejected.get["rows"]))
