"""Edge cases of one run over a small hand-built detections table.

The window is 2025-06-13 09:00 to 10:00 with the standard rules.  Rows 3
and 13 lie outside the window (one microsecond after it, and no time);
the rest probe bounds, thresholds, case, nulls and duplicates.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from sightline import schema as S
from sightline.session import shared_dir
from sightline.operators.enrich import enrich
from sightline.operators.funnel import rule_funnel
from sightline.operators.rules import STANDARD_RULES, Rule, RuleError, apply_rules
from sightline.operators.window import NullRssiError
from sightline.plans.ingest import typed_export
from sightline.plans.job import run_window_job
from sightline.sources.tables import AuditTable, SchemaMismatch, TargetTable

START, END = "2025-06-13 09:00:00", "2025-06-13 10:00:00"


def t(h, m, s=0, us=0):
    return dt.datetime(2025, 6, 13, h, m, s, us)


# Detections made up for the test; see the module docstring for what each probes.
FIXTURE = [
    ("a2000000000a", 1, "r1", -70, t(9, 0)),
    ("a2000000000a", 1, "r2", -60, t(10, 0)),
    ("a2000000000a", 9, "r1", -30, t(10, 0, 0, 1)),
    ("b6000000000b", 1, "r1", -40, t(9, 10)),
    ("ca000000000c", 5, "r1", -61, t(9, 20)),
    ("d0000000000d", 3, "r1", -50, t(9, 30)),
    ("EE000000000E", 3, "r1", -50, t(9, 30)),
    ("fe000000000f", 2, "r1", -55, t(9, 40, 0, 250000)),
    ("fe000000000f", 2, "r1", -55, t(9, 40, 0, 250000)),
    ("fe000000000f", None, "r2", -80, t(9, 40, 1, 750000)),
    ("160000000001", None, "r1", -45, t(9, 50)),
    (None, 2, "r1", -45, t(9, 55)),
    ("a2000000000a", 1, "r1", -35, None),
]


@pytest.fixture()
def detections(spark):
    return spark.createDataFrame(FIXTURE, S.DETECTIONS)


@pytest.fixture()
def tables(spark):
    folder = tempfile.mkdtemp(prefix="sightline-edge-", dir=shared_dir(spark))
    return TargetTable(spark, f"{folder}/target"), AuditTable(spark, f"{folder}/audit")


def window(df):
    return df.where(F.col(S.TS).between(F.lit(START).cast("timestamp_ntz"), F.lit(END).cast("timestamp_ntz")))


def test_standard_run_keeps_five_rows_with_metrics(spark, detections, tables):
    target, audit = tables
    result = run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    assert result.rows == 5 and result.run_id == 1
    per_id = {r[0]: r[1:] for r in result.loaded().groupBy(S.TRANSMITTER).agg(
        F.count("*"), F.first(S.TIME_WINDOW), F.first(S.MAX_RSSI), F.first(S.NB_COUNTS),
        F.first(S.DIGIT_2)).collect()}
    assert per_id == {"a2000000000a": (2, 3600.0, -60, 2, "2"), "fe000000000f": (3, 1.5, -55, 4, "e")}
    audit_rows = audit.read().collect()
    assert [(r["id"], r["rows"]) for r in audit_rows] == [(1, 5)]


def test_funnel_counts_each_rule(spark, detections):
    funnel = rule_funnel(enrich(window(detections)), STANDARD_RULES).orderBy("step").collect()
    assert [(r["rows_before"], r["rows_after"]) for r in funnel] == [(11, 9), (9, 8), (8, 5)]
    assert funnel[0]["change"] == pytest.approx(-2 / 11)


def test_metrics_come_before_rules(spark, detections):
    kept = apply_rules(enrich(window(detections)), [Rule(S.RSSI, "<", -75)]).collect()
    assert len(kept) == 1
    assert (kept[0][S.NB_COUNTS], kept[0][S.MAX_RSSI]) == (4, -55)


def test_not_equal_keeps_null_cells(spark, detections):
    kept = apply_rules(enrich(window(detections)), [Rule(S.DECODINGS, "!=", 1)])
    assert kept.count() == 8
    assert kept.where(F.col(S.DECODINGS).isNull()).count() == 2


def test_number_against_text_never_equal(spark, detections):
    assert apply_rules(enrich(window(detections)), [Rule(S.DIGIT_2, "==", 2)]).count() == 0
    with pytest.raises(RuleError):
        apply_rules(enrich(window(detections)), [Rule(S.DIGIT_2, ">", 2)])


def test_null_literal_and_null_in_list(spark, detections):
    rows = enrich(window(detections))
    assert apply_rules(rows, [Rule(S.TRANSMITTER, "==", None)]).count() == 0
    assert apply_rules(rows, [Rule(S.RECEIVER, "!=", None)]).count() == 11
    assert apply_rules(rows, [Rule(S.DIGIT_2, "in", (None, "e"))]).count() == 4
    assert apply_rules(rows, [Rule(S.DIGIT_2, "IN", ())]).count() == 0
    with pytest.raises(RuleError):
        apply_rules(rows, [Rule(S.DIGIT_2, "in", "e")])


def test_in_is_case_sensitive(spark, detections):
    kept = apply_rules(enrich(window(detections)), [Rule(S.DIGIT_2, "in", ("E",))]).collect()
    assert [r[S.TRANSMITTER] for r in kept] == ["EE000000000E"]


def test_time_literal_parses(spark, detections):
    rows = enrich(window(detections))
    assert apply_rules(rows, [Rule(S.TS, ">=", "2025-06-13 09:50:00")]).count() == 3


def test_dry_run_keeps_everything_and_ignores_bad_rules(spark, detections, tables):
    target, audit = tables
    bad = [Rule(S.TRANSMITTER, "like", "c2%")]
    result = run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END,
                            rules=bad, dry_run=True)
    assert result.rows == 11 and target.read().count() == 11
    with pytest.raises(RuleError):
        run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END, rules=bad)
    assert audit.read().count() == 1


def test_null_rssi_in_window_stops_before_writing(spark, tables):
    target, audit = tables
    rows = FIXTURE + [("aa0000000001", 1, "r9", None, t(9, 5))]
    with pytest.raises(NullRssiError):
        run_window_job(spark, spark.createDataFrame(rows, S.DETECTIONS), target, audit,
                       start_ts=START, end_ts=END)
    assert not audit.exists() and not target.exists()
    outside = FIXTURE + [("aa0000000001", 1, "r9", None, t(11, 5))]
    result = run_window_job(spark, spark.createDataFrame(outside, S.DETECTIONS), target, audit,
                            start_ts=START, end_ts=END)
    assert result.rows == 5


def test_short_and_long_ids(spark):
    # Made-up ids of 1, 12 and 16 characters.
    rows = [("a", 3, "r1", -40, t(9, 1)), ("a2000000000a", 3, "r1", -40, t(9, 2)),
            ("a2000000000a0000", 3, "r1", -40, t(9, 3))]
    out = {r[S.TRANSMITTER]: r[S.DIGIT_2] for r in enrich(spark.createDataFrame(rows, S.DETECTIONS)).collect()}
    assert out == {"a": None, "a2000000000a": "2", "a2000000000a0000": "2"}


def test_empty_window_audits_zero(spark, detections, tables):
    target, audit = tables
    result = run_window_job(spark, detections, target, audit, start_ts="2025-06-14 09:00:00",
                            end_ts="2025-06-14 10:00:00")
    assert result.rows == 0
    assert [r["rows"] for r in audit.read().collect()] == [0]
    assert target.read().count() == 0


def test_running_twice_appends_twice(spark, detections, tables):
    target, audit = tables
    run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    counts = {r[0]: r[1] for r in target.read().groupBy(S.RUN_ID).count().collect()}
    assert counts == {1: 5, 2: 5}


def test_rerun_replaces_only_its_run(spark, detections, tables):
    target, audit = tables
    run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    for _ in range(2):
        run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END, run_id=2, replace=True)
    counts = {r[0]: r[1] for r in target.read().groupBy(S.RUN_ID).count().collect()}
    assert counts == {1: 5, 2: 5}
    assert audit.read().count() == 2
    # Replacing with an empty window leaves the run with no rows.
    run_window_job(spark, detections, target, audit, start_ts="2025-06-14 09:00:00",
                   end_ts="2025-06-14 10:00:00", run_id=2, replace=True)
    counts = {r[0]: r[1] for r in target.read().groupBy(S.RUN_ID).count().collect()}
    assert counts == {1: 5}


def test_mismatched_target_is_refused_before_writing(spark, detections, tables):
    target, audit = tables
    odd = spark.createDataFrame([("x", 1.5)], "transmitterid string, other double")
    odd.write.partitionBy().parquet(target.path)
    with pytest.raises(SchemaMismatch):
        run_window_job(spark, detections, target, audit, start_ts=START, end_ts=END)
    assert not audit.exists()


class UnwritableTarget(TargetTable):
    def append(self, rows):
        raise OSError("target storage refused the write")


def test_failed_load_keeps_audit_row(spark, detections, tables):
    target, audit = tables
    with pytest.raises(OSError):
        run_window_job(spark, detections, UnwritableTarget(spark, target.path), audit,
                       start_ts=START, end_ts=END)
    assert [r["rows"] for r in audit.read().collect()] == [5]
    assert not target.exists()


def test_display_text_gives_same_rows(spark, detections):
    def show(ts):
        if ts is None:
            return None
        return ts.strftime("%b %d, %Y @ %H:%M:%S.") + f"{ts.microsecond:06d}"

    text = [(r[0], None if r[1] is None else str(r[1]), r[2], str(r[3]), show(r[4])) for r in FIXTURE]
    typed = typed_export(spark.createDataFrame(text, S.DETECTION_EXPORT))
    a = apply_rules(enrich(window(typed)), STANDARD_RULES).collect()
    b = apply_rules(enrich(window(detections)), STANDARD_RULES).collect()
    assert normalize_rows(a) == normalize_rows(b) and len(a) == 5


def test_extra_columns_are_carried(spark):
    # A made-up row with an extra array column.
    rows = spark.createDataFrame([("a2", 2, "r1", -40, t(9, 1), [1, 2])],
                                 "transmitterid string, numberofdecodings int, receiverid string, rssi int, "
                                 "timestamp timestamp_ntz, tags array<int>")
    out = enrich(rows)
    assert out.columns == S.DETECTION_COLUMNS + ["tags"] + S.METRIC_COLUMNS + [S.DIGIT_2]
    assert out.first()["tags"] == [1, 2]
