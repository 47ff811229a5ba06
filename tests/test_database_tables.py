"""Database tables: what is sent to the database, with a recorder in place of a connection."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import types as T

from sightline import schema as S
from sightline.operators.normalize import typed_source
from sightline.sources import jdbc
from sightline.sources.jdbc import JdbcAuditTable, JdbcTargetTable, is_missing_table, text_day_slices

URL = "jdbc:postgresql://db/sightings"


class Recorder:
    """Notes loads and transactions; the target exists with upper-case names."""

    def __init__(self, monkeypatch, kind, table, stored):
        self.sent, self.loaded = [], []
        monkeypatch.setattr(jdbc, "append_jdbc", lambda rows, url, name, props, batch_size=0: self.loaded.append((name, rows.count())))
        monkeypatch.setattr(kind, "stored_columns", lambda _: stored)
        monkeypatch.setattr(kind, "run_statements", lambda _, statements: self.sent.append(statements))


@pytest.fixture
def target(spark, monkeypatch):
    stored = T.StructType([T.StructField(f.name.upper(), f.dataType) for f in S.TARGET.fields])
    return JdbcTargetTable(spark, URL, "enriched", {}), Recorder(monkeypatch, JdbcTargetTable, "enriched", stored)


def _rows(spark, *run_ids):
    row = ("ab", 1, "r", -50, dt.datetime(2025, 3, 1), 0.0, -50, 1, "b")
    return spark.createDataFrame([(*row, i) for i in run_ids], S.TARGET)


def test_a_run_is_staged_then_swapped_in_one_transaction(spark, target):
    table, recorder = target
    table.replace_run(_rows(spark, 7, 7, 8), 7)
    (staging, rows), = recorder.loaded
    assert staging.startswith("enriched_load_") and rows == 2
    swap, drop = recorder.sent
    assert swap[0] == 'DELETE FROM enriched WHERE "WATCHDOG_ID" = 7'
    assert swap[1].startswith('INSERT INTO enriched ("TRANSMITTERID", ') and swap[1].endswith(f'"watchdog_id" FROM {staging}')
    assert drop == [f"DROP TABLE {staging}"]


def test_many_runs_are_replaced_by_those_that_were_staged(spark, target):
    table, recorder = target
    table.replace_runs(_rows(spark, 7, 8))
    staging = recorder.loaded[0][0]
    assert recorder.sent[0][0] == f'DELETE FROM enriched WHERE "WATCHDOG_ID" IN (SELECT "watchdog_id" FROM {staging})'


def test_append_takes_no_rows_out_and_a_failed_load_drops_its_staging_table(spark, target, monkeypatch):
    table, recorder = target
    table.append(_rows(spark, 7))
    assert [s.split()[0] for s in recorder.sent[0]] == ["INSERT"]
    recorder.sent.clear()

    def fails(*_, **__):
        raise OSError("lost")

    monkeypatch.setattr(jdbc, "append_jdbc", fails)
    with pytest.raises(OSError):
        table.append(_rows(spark, 7))
    assert [s[0].split()[0] for s in recorder.sent] == ["DROP"]


def test_audit_rows_replace_those_with_their_ids(spark, monkeypatch):
    recorder = Recorder(monkeypatch, JdbcAuditTable, "audit", S.AUDIT)
    rows = spark.createDataFrame([(3, dt.datetime(2025, 3, 1), 5, 1.0, None, None)], S.AUDIT)
    JdbcAuditTable(spark, URL, "audit", {}).put_rows(rows)
    assert recorder.sent[0][0].startswith('DELETE FROM audit WHERE "id" IN (SELECT "id" FROM audit_load_')


@pytest.mark.parametrize("state, code, missing", [("42P01", 0, True), ("42000", 942, True), ("08001", 0, False)])
def test_only_a_missing_table_counts_as_missing(spark, state, code, missing):
    jvm = spark._jvm
    error = jvm.java.lang.RuntimeException("read failed", jvm.java.sql.SQLException("no", state, code))
    assert is_missing_table(spark, Py4JJavaError("read failed", error)) is missing


def test_display_text_is_picked_by_day_and_typed_by_the_job(spark):
    clauses = text_day_slices(dt.datetime(2025, 3, 9, 12), dt.datetime(2025, 3, 10))
    assert clauses == [
        """(LOWER("timestamp") LIKE 'mar 09, 2025 @ %' OR LOWER("timestamp") LIKE 'mar 9, 2025 @ %')""",
        """(LOWER("timestamp") LIKE 'mar 10, 2025 @ %')"""]
    raw = spark.createDataFrame([("Mar 9, 2025 @ 1:02:03.5", -60.9, 17, 2, "ab", "x")],
                                "TIMESTAMP string, RSSI double, RECEIVERID bigint, NUMBEROFDECODINGS int, TRANSMITTERID string, SITE string")
    row = typed_source(jdbc.with_detection_columns(raw)).first()
    assert tuple(row) == ("ab", 2, "17", -60, dt.datetime(2025, 3, 9, 1, 2, 3, 500000), "x")
