"""One history from the detections table, the text export and the newer feed.

The same sighting can stand in several sources, or twice in one.  The history
has each once, with the number of input rows it stands for and the sources that
hold it, stored by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.functions.address import plain_id
from sightline.plans.ingest import REASON, accepted_rows, rejected_rows, validate_export
from sightline.sources.history import DayTable

HISTORY = T.StructType([*S.DETECTIONS.fields, T.StructField("copies", T.LongType()),
                        T.StructField("sources", T.ArrayType(T.StringType()))])
#: Hexadecimal digits of a receiver's address, at least.
ADDRESS_DIGITS = 12
#: Parts that a day's detections are shared out in.
DAY_PARTS = 16


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a reason, which is null for those that can be detections."""
    no_whole_rssi = F.col(S.RSSI).isNotNull() & F.col(S.RSSI).try_cast("int").isNull()
    return feed.withColumn(REASON, F.when(F.col(S.RECEIVER) < 0, "negative_receiverid").when(no_whole_rssi, "bad_rssi"))


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows as detections: rssi cut toward zero, the receiver's number as a hexadecimal address."""
    digits = F.lower(F.hex(S.RECEIVER))
    padded = F.lpad(digits, F.greatest(F.char_length(digits), F.lit(ADDRESS_DIGITS)), F.lit("0"))
    return feed.select(S.TRANSMITTER, S.DECODINGS, padded.alias(S.RECEIVER), F.col(S.RSSI).try_cast("int").alias(S.RSSI), S.TS)


@dataclass
class History:
    """The table of all detections, and the folder with a table of set-aside rows for each source."""

    table: DayTable
    set_aside: str


def each_once(sources: dict[str, DataFrame]) -> DataFrame:
    """Each detection of the named sources once, with its copies and the names of the sources that hold it.

    A task has the rows of a few days only.
    """
    rows = None
    for place, found in enumerate(sources.values()):
        own = found.select(*S.DETECTION_COLUMNS).withColumns({c: plain_id(c) for c in (S.TRANSMITTER, S.RECEIVER)})
        own = own.withColumn("source", F.lit(1 << place))
        rows = own if rows is None else rows.unionByName(own)
    # One bit per source: a number is held and shuffled more cheaply than a set of names.
    held = F.array_compact(F.array(*[F.when(F.col("held").bitwiseAND(1 << place) != 0, name)
                                     for place, name in enumerate(sources)]))
    # Dealt out once for both counting and storing by day.
    rows = rows.withColumns({"day": F.to_date(S.TS), "part": F.pmod(F.xxhash64(*S.DETECTION_COLUMNS), F.lit(DAY_PARTS))})
    return (rows.repartition("day", "part").groupBy("day", "part", *S.DETECTION_COLUMNS).agg(
                F.count("*").alias("copies"), F.bit_or("source").alias("held"))
            .select(*S.DETECTION_COLUMNS, "copies", F.array_sort(held).alias("sources")))


def consolidate(spark: SparkSession, detections: DataFrame, export: DataFrame, feed: DataFrame, folder: str) -> History:
    """Write the history of the three sources below folder; a repeated run leaves the same tables."""
    validated, checked = validate_export(export), validate_feed(feed)
    sources = {"detections": detections, "detection_export": accepted_rows(validated),
               "gateway_feed": typed_feed(checked.where(F.col(REASON).isNull()))}
    once = each_once(sources)
    history = DayTable(spark, f"{folder}/history", HISTORY)
    history.write(once, "overwrite", by_day=True)
    for name, left_out in (("detection_export", rejected_rows(validated)),
                           ("gateway_feed", checked.where(F.col(REASON).isNotNull()))):
        left_out.withColumn("source", F.lit(name)).write.mode("overwrite").parquet(f"{folder}/set_aside/{name}")
    return History(history, f"{folder}/set_aside")
