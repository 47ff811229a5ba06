"""Detections stored by calendar day.

Each day has a folder of its own, and detections without a time have one as
well.  A window read from the table opens only the folders of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.functions.timecols import ntz_literal
from sightline.operators.window import as_datetime, time_range

DAY = "day"


class DayTable:
    """A detections table with one folder per day; ``schema`` names its columns without the day."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = S.DETECTIONS):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, rows: DataFrame, mode: str = "append", by_day: bool = False) -> None:
        """Add rows, or put them in place of all former ones with mode ``overwrite``.

        Rows are dealt out by day, so a task writes files for a few days only;
        adaptive execution shares a day with many rows among tasks.  Rows that lie
        together by day already (``by_day``) are written as they are.
        """
        dated = rows.select(*self.schema.names, F.to_date(S.TS).alias(DAY))
        ((dated if by_day else dated.hint("rebalance", DAY)).write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy(DAY).parquet(self.path))

    def _dated(self) -> DataFrame:
        return self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField(DAY, T.DateType())])).parquet(self.path)

    def read(self) -> DataFrame:
        """All rows, those without a time included."""
        return self._dated().drop(DAY)

    def window(self, start_ts, end_ts) -> DataFrame:
        """The rows from start_ts to end_ts, both included, read from the folders of their days."""
        first, last = (F.to_date(ntz_literal(as_datetime(t))) for t in (start_ts, end_ts))
        return time_range(self._dated().where(F.col(DAY).between(first, last)), start_ts, end_ts).drop(DAY)
