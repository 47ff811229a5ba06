"""Column names and table schemas shared by every job.

A detection is one sighting: a receiver heard a transmitter (a device address)
at some signal strength.  The enriched target repeats each detection with its
transmitter's metrics over the run's window and the id of the run that wrote
it; the audit table holds one row per run.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSMITTER = "transmitterid"
DECODINGS = "numberofdecodings"
RECEIVER = "receiverid"
RSSI = "rssi"
TS = "timestamp"

TIME_WINDOW = "time_window"
MAX_RSSI = "max_rssi"
NB_COUNTS = "nb_counts"
DIGIT_2 = "digit_2"
RUN_ID = "watchdog_id"
PERIOD_START = "period_start"

DETECTION_COLUMNS = [TRANSMITTER, DECODINGS, RECEIVER, RSSI, TS]
METRIC_COLUMNS = [TIME_WINDOW, MAX_RSSI, NB_COUNTS]
ENRICHED_COLUMNS = DETECTION_COLUMNS + METRIC_COLUMNS + [DIGIT_2]
TARGET_COLUMNS = ENRICHED_COLUMNS + [RUN_ID]

DETECTIONS = T.StructType(
    [
        T.StructField(TRANSMITTER, T.StringType()),
        T.StructField(DECODINGS, T.IntegerType()),
        T.StructField(RECEIVER, T.StringType()),
        T.StructField(RSSI, T.IntegerType()),
        T.StructField(TS, T.TimestampNTZType()),
    ]
)

# The text export: the same five columns, every value as written.
DETECTION_EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in DETECTION_COLUMNS])

ENRICHED = T.StructType(
    [
        T.StructField(TRANSMITTER, T.StringType()),
        T.StructField(DECODINGS, T.IntegerType()),
        T.StructField(RECEIVER, T.StringType()),
        T.StructField(RSSI, T.LongType()),
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField(TIME_WINDOW, T.DoubleType()),
        T.StructField(MAX_RSSI, T.LongType()),
        T.StructField(NB_COUNTS, T.LongType()),
        T.StructField(DIGIT_2, T.StringType()),
    ]
)

TARGET = T.StructType(ENRICHED.fields + [T.StructField(RUN_ID, T.LongType())])

AUDIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("cpu_percent", T.DoubleType()),
        T.StructField("memory_mb", T.DoubleType()),
    ]
)

RULE_SETS = T.StructType(
    [
        T.StructField("rule_set_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("col", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("val", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)
