"""Sources with other column types and further columns, and hours that get late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from sightline import schema as S
from sightline.operators.movement import transmitter_visits
from sightline.operators.rules import Rule, RuleError
from sightline.operators.window import NullRssiError
from sightline.plans.job import run_window_job
from sightline.session import new_run_folder
from sightline.sources.files import DataDir
from sightline.sources.tables import AuditTable, TargetTable

DAY = {"start_ts": "2025-03-10 00:00:00", "end_ts": "2025-03-11 00:00:00"}


def _tables(spark, label):
    folder = new_run_folder(spark, label)
    return TargetTable(spark, f"{folder}/target"), AuditTable(spark, f"{folder}/audit")


def test_untyped_source_gives_the_rows_of_the_typed_one(spark, sf0001):
    typed = DataDir(spark, sf0001).detections()
    loose = typed.withColumns({
        S.RSSI: F.col(S.RSSI) - F.lit(0.5), S.DECODINGS: F.col(S.DECODINGS).cast("bigint"),
        S.TS: F.date_format(S.TS, "MMM d, yyyy '@' HH:mm:ss.SSSSSS")})
    found = [run_window_job(spark, source, *_tables(spark, "types"), run_id=1, **DAY).loaded().collect()
             for source in (typed, loose)]
    assert found[0] and normalize_rows(found[0]) == normalize_rows(found[1])


def test_nothing_is_written_for_a_missing_column_or_a_nan(spark, sf0001):
    feed = DataDir(spark, sf0001).gateway_feed()
    target, audit = _tables(spark, "refused")
    with pytest.raises(RuleError):
        run_window_job(spark, feed.drop("snr"), target, audit, rules=[Rule("snr", ">", 10)], **DAY)
    broken = feed.withColumn(S.RSSI, F.lit(float("nan")))  # made up for the test
    with pytest.raises(NullRssiError):
        run_window_job(spark, broken, target, audit, **DAY)
    assert not target.exists() and not audit.exists()


def test_visits_split_only_beyond_the_gap(spark):
    # Made-up detections: a silence of exactly the gap, then one a microsecond longer.
    times = ["00:00:00", "00:30:00", "01:00:00.000001"]
    rows = spark.createDataFrame([("a2", 1, r, -50, f"2025-03-10 {t}") for t in times for r in ("r1", "r2")],
                                 S.DETECTION_COLUMNS).withColumn(S.TS, F.col(S.TS).cast("timestamp_ntz"))
    found = transmitter_visits(rows, 30).orderBy("visit_start").select("seconds", "rows", "receivers").collect()
    assert [tuple(r) for r in found] == [(1800.0, 4, 2), (0.0, 2, 2)]
