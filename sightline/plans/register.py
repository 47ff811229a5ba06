"""A register of all transmitters, kept up to date from new deliveries alone.

The register is stored as one row per transmitter, receiver and day, from which
every figure can be told, distinct days and receivers included, and to which
later deliveries can be added.  Each update writes a new state beside the former
one and only then names it in the list of versions, so an update that stops
part way leaves the register as it was, and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.timecols import ntz_literal
from sightline.operators.window import as_datetime
from sightline.sources.tables import nothing_stored

_KEYS = [S.TRANSMITTER, S.RECEIVER, "day"]


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_KEYS).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("detections").alias("detections"),
        F.sum(S.NB_COUNTS).alias(S.NB_COUNTS), F.max(S.MAX_RSSI).alias(S.MAX_RSSI))


def _parts(feed: DataFrame) -> DataFrame:
    """Each row of the feed as a part of the register; rssi is cut toward zero, null if it is no number."""
    return feed.where(F.col(S.TRANSMITTER).isNotNull() & F.col(S.TS).isNotNull()).select(
        S.TRANSMITTER, S.RECEIVER, F.to_date(S.TS).alias("day"), F.col(S.TS).alias("first_seen"), F.col(S.TS).alias("last_seen"),
        F.lit(1).cast("bigint").alias("detections"), F.coalesce(F.col(S.DECODINGS).cast("bigint"), F.lit(0)).alias(S.NB_COUNTS),
        F.col(S.RSSI).try_cast("bigint").alias(S.MAX_RSSI))


class TransmitterRegister:
    """The register stored below ``path``; for one writer at a time.

    Former states stay where they are, as a reader may still use them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> tuple[dt.datetime, str] | None:
        try:
            versions = self.spark.read.schema("loaded_at timestamp_ntz, state string").parquet(f"{self.path}/versions")
            return versions.agg(F.max(F.struct("loaded_at", "state"))).first()[0]
        except AnalysisException as error:
            if nothing_stored(error):
                return None
            raise

    def loaded_at(self) -> dt.datetime | None:
        """The time up to which deliveries are in the register, None if there is no register yet."""
        latest = self._latest()
        return latest and latest[0]

    def update(self, feed: DataFrame, as_of, delivered: str = "delivered_at") -> None:
        """Add the deliveries that came after the last update, up to and including as_of.

        Only those are read from the feed.  Nothing changes if as_of is not later
        than the last update, so no delivery is ever counted twice.
        """
        latest, until = self._latest(), as_datetime(as_of)
        if latest and until <= latest[0]:
            return
        new = feed.where(F.col(delivered) <= ntz_literal(until))
        if latest:
            new = new.where(F.col(delivered) > ntz_literal(latest[0]))
        parts = _totals(_parts(new))
        if latest:
            parts = _totals(self.spark.read.schema(parts.schema).parquet(f"{self.path}/{latest[1]}").unionByName(parts))
        state = f"state-{uuid.uuid4().hex[:12]}"
        parts.write.parquet(f"{self.path}/{state}")
        version = self.spark.range(1).select(ntz_literal(until).alias("loaded_at"), F.lit(state).alias("state"))
        version.write.mode("append").parquet(f"{self.path}/versions")

    def read(self) -> DataFrame:
        """One row per transmitter.

        Columns: transmitterid, first_seen, last_seen, days, detections, nb_counts,
        max_rssi, receivers and main_receiver, the receiver with most of its
        detections (the smallest id on a tie).
        """
        latest = self._latest()
        if latest is None:
            raise ValueError(f"no register at {self.path}: update it first")
        by_receiver = F.sum("detections").over(Window.partitionBy(S.TRANSMITTER, S.RECEIVER))
        main = F.when(F.col(S.RECEIVER).isNotNull(), F.struct((-by_receiver).alias("order"), S.RECEIVER))
        return (self.spark.read.parquet(f"{self.path}/{latest[1]}").withColumn("main", main).groupBy(S.TRANSMITTER)
                .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                     F.count_distinct("day").alias("days"), F.sum("detections").alias("detections"),
                     F.sum(S.NB_COUNTS).alias(S.NB_COUNTS), F.max(S.MAX_RSSI).alias(S.MAX_RSSI),
                     F.count_distinct(S.RECEIVER).alias("receivers"),
                     F.min("main")[S.RECEIVER].cast("string").alias("main_receiver")))
