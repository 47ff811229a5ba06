"""What runs would lose if one receiver were missing.

Running the job again without each receiver in turn would read the history
once per receiver.  Here every (period, transmitter) is brought down to one
row per receiver that heard it, and each of these rows works out what is left
without it: the other receivers' decodings and their strongest signal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.address import address_digit
from sightline.functions.timecols import period_start
from sightline.operators.normalize import typed_source
from sightline.operators.rules import STANDARD_RULES, conjunction, rule_conditions


def _number(condition: Column, value: Column | str = "one") -> Column:
    return F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(F.lit(0).cast("bigint"))


def _heard(rows: DataFrame, period_minutes: int) -> DataFrame:
    """Per period, transmitter and receiver: rows, decodings and strongest signal.

    ``blocked`` marks periods that hold a null rssi; ``only_blocker`` is the
    receiver that all their null values came from, if it is one known receiver.
    """
    tagged = typed_source(rows).where(F.col(S.TS).isNotNull()).withColumn(S.PERIOD_START, period_start(S.TS, period_minutes))
    blockers = (tagged.where(F.col(S.RSSI).isNull()).groupBy(S.PERIOD_START)
                .agg(F.min(S.RECEIVER).alias("lo"), F.max(S.RECEIVER).alias("hi"),
                     F.count_if(F.col(S.RECEIVER).isNull()).alias("unknown"))
                .select(S.PERIOD_START, F.lit(True).alias("blocked"),
                        F.when((F.col("unknown") == 0) & (F.col("lo") == F.col("hi")), F.col("lo")).alias("only_blocker")))
    heard = (tagged.groupBy(S.PERIOD_START, S.TRANSMITTER, S.RECEIVER)
             .agg(F.count("*").alias("rows"), F.coalesce(F.sum(S.DECODINGS), F.lit(0)).alias("counts"),
                  F.max(S.RSSI).alias("peak")))
    return heard.join(blockers, S.PERIOD_START, "left").fillna(False, ["blocked"])


def receiver_outage_impact(rows: DataFrame, period_minutes: int = 60) -> DataFrame:
    """Per receiver, what runs per period with the standard rules would lose without it.

    Output: receiverid, own_rows (kept rows that it delivered), lost_rows (kept
    rows of other receivers that no longer pass), gained_rows (rows that only pass
    without it, as its missing rssi stopped their period) and lost_transmitters (kept
    transmitters of which nothing is left).  Receivers without any kept row are
    listed too; rows without a receiver count as others' rows.
    """
    group = Window.partitionBy(S.PERIOD_START, S.TRANSMITTER)
    strongest = group.orderBy(F.col("peak").desc_nulls_last(), S.RECEIVER)
    is_blocker = F.coalesce(F.col(S.RECEIVER) == F.col("only_blocker"), F.lit(False))
    heard = _heard(rows, period_minutes).withColumns({
        S.DIGIT_2: address_digit(S.TRANSMITTER), "one": F.lit(1).cast("bigint"), "place": F.row_number().over(strongest),
        "all_rows": F.sum("rows").over(group), S.NB_COUNTS: F.sum("counts").over(group), S.MAX_RSSI: F.max("peak").over(group),
        "next_peak": F.lead("peak").over(strongest), "blocker_heard": F.max(is_blocker).over(group)})
    passes = conjunction(rule_conditions(STANDARD_RULES, heard.schema))
    whole = heard.withColumns({"passes": passes, "other_rows": F.col("all_rows") - F.col("rows")})
    without = whole.withColumns({
        S.NB_COUNTS: F.col(S.NB_COUNTS) - F.col("counts"),
        S.MAX_RSSI: F.when(F.col("place") == 1, F.col("next_peak")).otherwise(F.col(S.MAX_RSSI))})
    kept = F.col("passes") & ~F.col("blocked")
    stays = passes & (F.col("other_rows") > 0) & (~F.col("blocked") | is_blocker)
    first = F.col("place") == 1
    own = F.struct(
        F.col(S.RECEIVER), _number(kept, "rows").alias("own_rows"), _number(kept & ~stays, "other_rows").alias("lost_rows"),
        _number(~kept & stays, "other_rows").alias("gained_rows"), _number(kept & first).alias("kept_periods"),
        (_number(~kept & stays) - _number(kept & ~stays)).alias("change"))
    # A receiver that alone stops a period also holds back transmitters that it did not hear then.
    none = F.lit(0).cast("bigint")
    held_back = F.when(first & F.col("passes") & F.col("only_blocker").isNotNull() & ~F.col("blocker_heard"), F.struct(
        F.col("only_blocker").alias(S.RECEIVER), none.alias("own_rows"), none.alias("lost_rows"),
        F.col("all_rows").alias("gained_rows"), none.alias("kept_periods"), F.lit(1).cast("bigint").alias("change")))
    figures = ["own_rows", "lost_rows", "gained_rows"]
    pairs = (without.select(S.TRANSMITTER, F.inline(F.array_compact(F.array(own, held_back))))
             .groupBy(S.TRANSMITTER, S.RECEIVER).agg(*[F.sum(c).alias(c) for c in (*figures, "kept_periods", "change")])
             .withColumn("kept_periods", F.sum("kept_periods").over(Window.partitionBy(S.TRANSMITTER))))
    gone = (F.col("kept_periods") > 0) & (F.col("kept_periods") + F.col("change") == 0)
    impact = pairs.groupBy(S.RECEIVER).agg(*[F.sum(c).alias(c) for c in figures], F.count_if(gone).alias("lost_transmitters"))
    receivers = typed_source(rows).select(S.RECEIVER).where(F.col(S.RECEIVER).isNotNull()).distinct()
    return receivers.join(impact, S.RECEIVER, "left").fillna(0)
