"""The history stored by day, late hours that are taken in again, and runs on a source that changes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from sightline import schema as S
from sightline.operators.profile import reconcile_run_audit
from sightline.operators.window import time_range
from sightline.plans import job
from sightline.plans.consolidate import consolidate
from sightline.plans.job import run_window_job
from sightline.session import new_run_folder
from sightline.sources.files import DataDir
from sightline.sources.history import DayTable
from sightline.sources.tables import AuditTable, TargetTable

DAY = (dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11))


def test_a_window_opens_only_its_days(spark, odd_dir):
    rows = DataDir(spark, odd_dir).detections()
    table = DayTable(spark, new_run_folder(spark, "days"))
    table.write(rows)
    assert normalize_rows(table.read().collect()) == normalize_rows(rows.collect())  # those without a time too
    window = table.window(*DAY)
    assert normalize_rows(window.collect()) == normalize_rows(time_range(rows, *DAY).collect())
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        window.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in plan.getvalue() and "2025-03-10" in plan.getvalue()


def test_consolidating_twice_leaves_the_same_history(spark, odd_dir):
    data, folder = DataDir(spark, odd_dir), new_run_folder(spark, "history")
    first, second = (normalize_rows(consolidate(spark, data.detections(), data.detection_export(), data.gateway_feed(),
                                                folder).table.read().collect()) for _ in range(2))
    assert first == second
    rejected = spark.read.parquet(f"{folder}/set_aside/detection_export")
    counted = sum(t.count() for t in (data.detections(), data.detection_export(), data.gateway_feed()))
    feed_left_out = spark.read.parquet(f"{folder}/set_aside/gateway_feed").count()
    assert sum(r[5] for r in first) + rejected.count() + feed_left_out == counted
    assert rejected.where("reason is null or source <> 'detection_export'").isEmpty()


def test_a_run_sees_one_state_of_a_live_source(spark, monkeypatch):
    folder, seen = new_run_folder(spark, "live"), []
    one = spark.createDataFrame([("ab", 2, "r", -50, dt.datetime(2025, 3, 10, 1))], S.DETECTIONS)
    live = one.withColumn("state", F.uuid())  # another value each time the source is read

    def checked(rows):
        seen.extend(r.state for r in rows.collect())

    monkeypatch.setattr(job, "require_rssi", checked)
    result = run_window_job(spark, live, TargetTable(spark, f"{folder}/target"), AuditTable(spark, f"{folder}/audit"),
                            *DAY, dry_run=True)
    assert [r.state for r in result.loaded().collect()] == seen and len(seen) == result.rows == 1


def test_rows_without_rssi_are_set_aside_for_the_export_job(spark):
    from sightline.plans.ingest import ingest_export

    text = spark.createDataFrame([("ab", "1", "r", "", "Mar 10, 2025 @ 1:00:00.0"),
                                  ("ab", "1", "r", "-50", "Mar 10, 2025 @ 1:00:00.0")], S.DETECTION_EXPORT)
    folder = new_run_folder(spark, "export")
    found = ingest_export(spark, text, f"{folder}/typed", f"{folder}/quarantine", needs_rssi=True)
    assert (found.accepted, found.rejected) == (1, 1)
    assert [r.reason for r in spark.read.parquet(found.quarantine_path).collect()] == ["missing_rssi"]
    assert ingest_export(spark, text, f"{folder}/typed2", f"{folder}/quarantine2").rejected == 0


@pytest.mark.parametrize("text, good", [("-60", True), ("-60\n", False)])
def test_a_line_feed_makes_text_malformed(spark, text, good):
    from sightline.functions.text import parse_display_timestamp, parse_integer

    row = spark.createDataFrame([(text, f"Mar 10, 2025 @ 1:00:00.0{text[3:]}")], "n string, t string").select(
        parse_integer("n"), parse_display_timestamp("t")).first()
    assert [x is not None for x in row] == [good, good]
