"""Per-transmitter metrics and their attachment to every detection.

Metrics are taken over a window's rows before any rule: total decodings
(summed, not counted; 0 when all are null), first and last sighting, the
time between them and the strongest signal.  Null ids form one group and
ids compare exactly, so case and space variants stay apart.

Attaching the metrics back to each detection is the one shuffle-heavy step.
The metrics are aggregated first, which leaves one row per transmitter and map
task to shuffle, and joined back on the transmitter, nulls included. Each task
holds its transmitters' metrics and lets the detections pass by unsorted, so a
beacon with very many rows needs no more memory than any other transmitter.
Within groups, such as periods, a beacon has fewer rows, and the planner
chooses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.address import address_digit
from sightline.functions.timecols import seconds_between

ROWS = "rows"
MIN_TIME = "min_time"
MAX_TIME = "max_time"
NULL_RSSI = "null_rssi_rows"


def metric_aggregates(rows_alias: str | None = ROWS) -> list[Column]:
    """The metric aggregate expressions, in output order."""
    aggs = []
    if rows_alias:
        aggs.append(F.count(F.lit(1)).alias(rows_alias))
    aggs += [
        F.coalesce(F.sum(S.DECODINGS), F.lit(0)).cast("bigint").alias(S.NB_COUNTS),
        F.min(S.TS).alias(MIN_TIME),
        F.max(S.TS).alias(MAX_TIME),
        F.max(S.RSSI).cast("bigint").alias(S.MAX_RSSI),
    ]
    return aggs


def transmitter_metrics(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key: rows, nb_counts, min_time, max_time, max_rssi, null_rssi_rows, time_window."""
    keys = keys or [S.TRANSMITTER]
    return (rows.groupBy(*keys).agg(*metric_aggregates(), F.count_if(F.col(S.RSSI).isNull()).alias(NULL_RSSI))
            .withColumn(S.TIME_WINDOW, seconds_between(MIN_TIME, MAX_TIME)))


def key_level(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Metrics per key plus digit_2: everything a transmitter-level rule can test."""
    keys = keys or [S.TRANSMITTER]
    return transmitter_metrics(rows, keys).withColumn(S.DIGIT_2, address_digit(S.TRANSMITTER))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[prefix + k])
        cond = c if cond is None else cond & c
    return cond


def without_null_rssi(metrics: DataFrame, group_keys: list[str]) -> DataFrame:
    """Metrics of the groups all of whose rows have an rssi.

    The missing values were counted along with the metrics, so this reads no rows again.
    """
    missing = F.sum(NULL_RSSI).over(Window.partitionBy(*group_keys))
    return metrics.withColumn("__missing", missing).where("__missing = 0").drop("__missing")


def attach_metrics(rows: DataFrame, keys: list[str] | None = None, whole_groups: list[str] | None = None,
                   metrics_from: DataFrame | None = None) -> DataFrame:
    """Every input row with its key's time_window, max_rssi and nb_counts appended.

    ``whole_groups`` are some of the keys: groups by them that hold a null rssi
    leave. They are taken from the metrics, so the rows themselves are not
    shuffled by group.  ``metrics_from`` has the rows that the metrics are taken
    over, by default the input rows.
    """
    keys = keys or [S.TRANSMITTER]
    metrics = transmitter_metrics(rows if metrics_from is None else metrics_from, keys)
    if whole_groups:
        metrics = without_null_rssi(metrics, whole_groups)
    metrics = metrics.select(
        *[F.col(k).alias("__m_" + k) for k in keys], *[F.col(c).alias("__m_" + c) for c in S.METRIC_COLUMNS])
    if keys == [S.TRANSMITTER]:
        metrics = metrics.hint("shuffle_hash")
    joined = rows.join(metrics, _null_safe_on(rows, metrics, keys, "__m_"),
                       "inner" if whole_groups else "left")
    return joined.select(*[rows[c] for c in rows.columns],
                         *[F.col("__m_" + c).alias(c) for c in S.METRIC_COLUMNS])


def attach_metrics_window(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The same columns from a whole-partition window: one shuffle, no split of hot keys.

    Reads the input once but sorts every row by key; suited to inputs known
    to be small or free of dominant keys.
    """
    keys = keys or [S.TRANSMITTER]
    w = Window.partitionBy(*keys)
    return rows.select(
        *rows.columns,
        seconds_between(F.min(S.TS).over(w), F.max(S.TS).over(w)).alias(S.TIME_WINDOW),
        F.max(S.RSSI).over(w).cast("bigint").alias(S.MAX_RSSI),
        F.coalesce(F.sum(S.DECODINGS).over(w), F.lit(0)).cast("bigint").alias(S.NB_COUNTS),
    )


def enrich(rows: DataFrame, group_keys: list[str] | None = None, whole_groups: bool = False,
           metrics_from: DataFrame | None = None) -> DataFrame:
    """Detections with rssi widened, metrics per transmitter (within group_keys) and digit_2.

    Output columns: the source columns in their order (rssi as bigint; any
    extra column is carried unchanged), then time_window, max_rssi,
    nb_counts, digit_2, then the group_keys (such as a period or run id).
    With ``whole_groups`` a group that holds a null rssi has no output rows.
    """
    group_keys = list(group_keys or [])
    source = [c for c in rows.columns if c not in group_keys]
    base = rows.select(*[F.col(c).cast("bigint").alias(c) if c == S.RSSI else F.col(c) for c in source],
                       *group_keys)
    keys = group_keys + [S.TRANSMITTER]
    with_metrics = attach_metrics(base, keys, group_keys if whole_groups else None, metrics_from)
    # digit_2 is added after the metrics so that a rule on it can move below the shuffle.
    out = with_metrics.withColumn(S.DIGIT_2, address_digit(S.TRANSMITTER))
    return out.select(*source, *S.METRIC_COLUMNS, S.DIGIT_2, *group_keys)
