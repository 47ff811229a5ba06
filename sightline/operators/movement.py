"""When transmitters are near, and how they move between receivers.

Both jobs first bring each transmitter's detections down to one row per short
slot of time, with partial aggregation, so the ordered step that follows sees
at most one row per slot (and receiver) even for a beacon that is heard all the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.address import address_digit
from sightline.functions.timecols import period_start, seconds_between
from sightline.operators.profile import RSSI_NOT_AVAILABLE
from sightline.operators.rules import STANDARD_RULES, apply_rules


def transmitter_visits(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Detections of each transmitter split wherever it is silent for more than gap_minutes.

    Detections in one slot of gap_minutes are never that far apart, so they share
    a visit.  Output: transmitterid, visit_start, visit_end, seconds, rows,
    nb_counts, max_rssi, receivers.  Rows without an id or a time are left out.
    """
    slots = (rows.where(F.col(S.TRANSMITTER).isNotNull() & F.col(S.TS).isNotNull())
             .groupBy(S.TRANSMITTER, period_start(S.TS, gap_minutes).alias("slot"), S.RECEIVER)
             .agg(F.min(S.TS).alias("first"), F.max(S.TS).alias("last"), F.count("*").alias("rows"),
                  F.sum(S.DECODINGS).alias(S.NB_COUNTS), F.max(S.RSSI).alias(S.MAX_RSSI)))
    by_time = Window.partitionBy(S.TRANSMITTER).orderBy("first", "last", S.RECEIVER)
    heard_until = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(seconds_between(heard_until, "first") > 60 * gap_minutes, F.lit(True))
    visit = F.sum(F.col("starts").cast("bigint")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return (slots.withColumn("starts", starts).withColumn("visit", visit).groupBy(S.TRANSMITTER, "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                 F.sum("rows").alias("rows"), F.coalesce(F.sum(S.NB_COUNTS), F.lit(0)).alias(S.NB_COUNTS),
                 F.max(S.MAX_RSSI).cast("bigint").alias(S.MAX_RSSI), F.count_distinct(S.RECEIVER).alias("receivers"))
            .select(S.TRANSMITTER, "visit_start", "visit_end", seconds_between("visit_start", "visit_end").alias("seconds"),
                    "rows", S.NB_COUNTS, S.MAX_RSSI, "receivers"))


def receiver_handovers(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often transmitters moved from one receiver to another: from, to, moves, transmitters.

    A transmitter's place in a minute is the receiver that hears it best, the
    smallest id on a tie.  Two minutes with different places, one after the
    other and at most gap_minutes apart, are a move.  Rows with a null, or with an
    rssi that stands for "not available", are left out.
    """
    known = rows.dropna(subset=[S.TRANSMITTER, S.RECEIVER, S.RSSI, S.TS]).where(F.col(S.RSSI) != RSSI_NOT_AVAILABLE)
    places = (known.groupBy(S.TRANSMITTER, period_start(S.TS, 1).alias("minute"))
              .agg(F.min(F.struct((-F.col(S.RSSI)).alias("weakness"), S.RECEIVER))[S.RECEIVER].alias("to_receiver")))
    by_time = Window.partitionBy(S.TRANSMITTER).orderBy("minute")
    steps = places.withColumns({"from_receiver": F.lag("to_receiver").over(by_time),
                                "apart": seconds_between(F.lag("minute").over(by_time), "minute")})
    return (steps.where((F.col("from_receiver") != F.col("to_receiver")) & (F.col("apart") <= 60 * gap_minutes))
            .groupBy("from_receiver", "to_receiver", S.TRANSMITTER).agg(F.count("*").alias("moves"))
            .groupBy("from_receiver", "to_receiver")
            .agg(F.sum("moves").alias("moves"), F.count("*").alias("transmitters")))


def peak_occupancy_by_day(rows: DataFrame, gap_minutes: int = 30, rules=STANDARD_RULES) -> DataFrame:
    """Per day, how many transmitters were present at the same time, at most and on average.

    Visits count if they pass the rules; a transmitter is present from a visit's
    start to its end, both included, on every day that the visit touches.  Output:
    day, transmitters, peak, peak_at (the first moment with that many) and
    mean_present.  Days on which nobody is present have no row.

    Arrivals and departures are added up per moment, then in order within each
    minute, and only the minutes' totals in order over a day, so no task gets a whole day.
    """
    visits = apply_rules(transmitter_visits(rows, gap_minutes).withColumn(S.DIGIT_2, address_digit(S.TRANSMITTER)), rules)
    left_on = F.lag(F.to_date("visit_end")).over(Window.partitionBy(S.TRANSMITTER).orderBy("visit_start"))
    present = (visits.withColumn("left_on", left_on)
               .withColumn("day", F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))))
               .withColumns({"begins": F.col("day").cast("timestamp_ntz"), "ends": F.date_add("day", 1).cast("timestamp_ntz")})
               .withColumns({"arrives": F.greatest("visit_start", "begins"), "leaves": F.least("visit_end", "ends")}))
    # The first visit of the transmitter on this day.
    new = F.coalesce(F.col("left_on") < F.col("day"), F.lit(True)) | (F.to_date("visit_start") < F.col("day"))
    stay, instant = F.col("leaves") - F.col("arrives"), F.expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND")
    arrival = F.struct(F.col("arrives").alias("moment"), F.lit(1).alias("change"), new.cast("int").alias("new"), stay.alias("stay"))
    departure = F.struct((F.col("leaves") + instant).alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("new"),
                         (stay - stay).alias("stay"))
    moments = (present.select("day", "ends", F.inline(F.array(arrival, departure))).where(F.col("moment") < F.col("ends"))
               .groupBy("day", F.date_trunc("minute", "moment").alias("minute"), "moment")
               .agg(*[F.sum(c).alias(c) for c in ("change", "new", "stay")]))
    so_far = Window.partitionBy("day", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (moments.withColumn("level", F.sum("change").over(so_far)).groupBy("day", "minute")
               .agg(F.min(F.struct((-F.col("level")).alias("below"), "moment")).alias("top"),
                    *[F.sum(c).alias(c) for c in ("change", "new", "stay")]))
    before = F.sum("change").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    top = F.struct((F.col("top.below") - F.coalesce(before, F.lit(0))).alias("below"), F.col("top.moment").alias("moment"))
    return (minutes.withColumn("top", top).groupBy("day")
            .agg(F.sum("new").alias("transmitters"), F.min("top").alias("top"), F.sum("stay").alias("stay"))
            .select("day", "transmitters", (-F.col("top.below")).alias("peak"), F.col("top.moment").alias("peak_at"),
                    (F.col("stay").cast("decimal(24,6)").cast("double") / 86400).alias("mean_present")))
