"""Typing sources of other column types into detections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.operators.normalize import normalize_detections, stamp_run_id

TEXT = "transmitterid string, numberofdecodings string, receiverid string, rssi string, timestamp string"


def test_double_rssi_cuts_toward_zero_and_ids_become_text(spark):
    # Rows made up for the test, typed as another source might type them.
    rows = spark.createDataFrame([(123, 2, 7, -60.9, dt.datetime(2025, 3, 1, 1))],
                                 "transmitterid bigint, numberofdecodings int, receiverid int, rssi double, "
                                 "timestamp timestamp_ntz")
    out = normalize_detections(rows).first()
    assert (out[S.TRANSMITTER], out[S.RECEIVER], out[S.RSSI]) == ("123", "7", -60)


def test_display_text_is_parsed_and_iso_text_fails_strictly(spark):
    # Made-up export text, including a deliberately wrong timestamp form.
    good = spark.createDataFrame([(" a2 ", "1", "r", "-67", "Mar 05, 2025 @ 14:03:22.1234567")], TEXT)
    out = normalize_detections(good).first()
    assert out[S.TS] == dt.datetime(2025, 3, 5, 14, 3, 22, 123456)
    assert out[S.TRANSMITTER] == " a2 " and out[S.RSSI] == -67
    bad = spark.createDataFrame([("a2", "1", "r", "-67", "2025-03-05 14:03:22.123")], TEXT)
    with pytest.raises(PySparkException):
        normalize_detections(bad).collect()
    assert normalize_detections(bad, strict=False).first()[S.TS] is None


def test_fractional_rssi_text_fails_strictly(spark):
    # Made-up export text with a deliberately fractional rssi.
    bad = spark.createDataFrame([("a2", "1", "r", "-60.5", "Mar 05, 2025 @ 14:03:22.1")], TEXT)
    with pytest.raises(PySparkException):
        normalize_detections(bad).collect()
    assert normalize_detections(bad, strict=False).where(F.col(S.RSSI).isNull()).count() == 1


def test_stamp_run_id(spark):
    rows = spark.createDataFrame([("a2",)], "transmitterid string")
    assert stamp_run_id(rows, 7).first()[S.RUN_ID] == 7
    with pytest.raises(ValueError):
        stamp_run_id(rows, None)


# Display texts made up for the test, several deliberately malformed.
@pytest.mark.parametrize("text, expected", [
    ("Mar 5, 2025 @ 4:3:2.1", dt.datetime(2025, 3, 5, 4, 3, 2, 100000)),
    ("MAR 05, 2025 @ 14:03:22.123456789", dt.datetime(2025, 3, 5, 14, 3, 22, 123456)),
    ("mar 05, 2025 @ 14:03:22.999999999", dt.datetime(2025, 3, 5, 14, 3, 22, 999999)),
    ("Dec 31, 2024 @ 23:59:59.5", dt.datetime(2024, 12, 31, 23, 59, 59, 500000)),
    ("Mar 05, 2025 @ 14:03:22", None),
    ("2025-03-05 14:03:22.123", None),
    ("Feb 30, 2025 @ 01:00:00.0", None),
    ("Xyz 05, 2025 @ 14:03:22.1", None),
    ("Mar 05, 2025 @ 25:00:00.0", None),
    ("Mar 05, 2025 @ 14:03:22.1234567890", None),
    ("timestamp", None),
])
def test_display_timestamp_forms(spark, text, expected):
    from sightline.functions.text import parse_display_timestamp

    got = spark.createDataFrame([(text,)], "t string").select(parse_display_timestamp("t")).first()[0]
    assert got == expected
