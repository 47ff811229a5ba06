"""Reports without reference SQL, checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from sightline import schema as S
from sightline.operators import profile
from sightline.functions.address import address_digit
from sightline.operators.enrich import attach_metrics_window, enrich
from sightline.operators.rules import Rule, rule_problem, KNOWN_COLUMN_KINDS, rules_from_rows, validate_rule_table
from sightline.plans import reports
from sightline.sources.files import DataDir


def test_duplicate_runs_match_brute_force(spark):
    # Target rows made up for the test: runs 2 and 4 repeat run 1, run 3 differs in counts only.
    base = dt.datetime(2025, 2, 1, 7)

    def row(tid, n, run, k=0):
        return (tid, n, "r1", -50, base + dt.timedelta(seconds=k), 1.5, -50, 3, tid[1] if tid else None, run)

    rows = (
        [row("a2x", 1, 1), row("a2x", 1, 1), row("b6y", None, 1, 1)]
        + [row("a2x", 1, 2), row("a2x", 1, 2), row("b6y", None, 2, 1)]      # same as run 1
        + [row("a2x", 1, 3), row("b6y", None, 3, 1), row("b6y", None, 3, 1)]  # same rows, other counts
        + [row("a2x", 1, 4), row("a2x", 1, 4), row("b6y", None, 4, 1)]      # same as run 1
        + [row(None, 2, 5, 9)] + [row(None, 2, 6, 9)]                        # nulls equal nulls
    )
    target = spark.createDataFrame(rows, S.TARGET)
    got = normalize_rows(profile.duplicate_runs(target).collect())

    runs = {}
    for r in rows:
        runs.setdefault(r[-1], Counter())[r[:-1]] += 1
    expected = []
    for rid in sorted(runs):
        earlier = [o for o in sorted(runs) if o < rid and runs[o] == runs[rid]]
        if earlier:
            expected.append((rid, earlier[0], sum(runs[rid].values())))
    assert got == normalize_rows(expected) == [(2, 1, 3), (4, 1, 3), (6, 5, 1)]


def test_rule_validation_agrees_with_compiler(spark, sf001):
    rule_sets = DataDir(spark, sf001).rule_sets()
    table = {(r[0], r[1]): r[2] for r in validate_rule_table(rule_sets).collect()}
    for rec in rule_sets.collect():
        rule = rules_from_rows([rec])[0]
        assert table[(rec["rule_set_id"], rec["step"])] == rule_problem(rule, KNOWN_COLUMN_KINDS)


def _enriched_by_window(rows):
    widened = rows.withColumn(S.RSSI, F.col(S.RSSI).cast("bigint"))
    return attach_metrics_window(widened).withColumn(S.DIGIT_2, address_digit(S.TRANSMITTER))


def test_enrichment_forms_agree(spark, sf001):
    det = DataDir(spark, sf001).detections()
    joined = enrich(det)
    window = _enriched_by_window(det)
    assert joined.count() == det.count()
    assert joined.exceptAll(window).count() == 0 and window.exceptAll(joined).count() == 0


def test_funnel_ends_at_the_run_count(spark, sf001):
    funnel = reports.rule_funnel(spark, sf001).orderBy("step").collect()
    kept = reports.filter_rule_chain(spark, sf001).count()
    assert funnel[-1]["rows_after"] == kept
    assert [r["rows_before"] for r in funnel[1:]] == [r["rows_after"] for r in funnel[:-1]]


def test_rule_order_does_not_change_kept_rows(spark, sf001):
    rows = reports.enriched_window(spark, sf001)
    rules = [Rule(S.NB_COUNTS, ">=", 2), Rule(S.MAX_RSSI, ">=", -60), Rule(S.DIGIT_2, "in", ("2", "6", "a", "e"))]
    from sightline.operators.rules import apply_rules
    a = apply_rules(rows, rules)
    b = apply_rules(rows, list(reversed(rules)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_run_audit_adds_one_row(spark, sf001):
    import datetime as dt

    before = DataDir(spark, sf001).run_audit()
    from sightline.plans import runs

    after = runs.append_run_audit(spark, sf001)
    assert after.count() == before.count() + 1
    assert after.exceptAll(before).count() == 1
    new = after.exceptAll(before).first()
    assert new["id"] == before.agg(F.max("id")).first()[0] + 1
    assert new["ts"] == dt.datetime(2025, 3, 11, 0, 0, 7)
    assert new["rows"] == reports.filter_rule_chain(spark, sf001).count()
    assert new["cpu_percent"] is None and new["memory_mb"] is None


def test_funnels_of_all_rule_sets_match_each_set(spark, sf001):
    from sightline.operators.rules import load_all_rule_sets

    got = reports.rule_funnel_by_rule_set(spark, sf001).collect()
    stored = load_all_rule_sets(DataDir(spark, sf001).rule_sets())
    valid = {sid for sid, recs in stored.items()
             if all(rule_problem(r, KNOWN_COLUMN_KINDS) is None for r in rules_from_rows(recs))}
    assert {r["rule_set_id"] for r in got} == valid
    window = reports.enriched_window(spark, sf001).count()
    for sid in valid:
        steps = sorted((r for r in got if r["rule_set_id"] == sid), key=lambda r: r["step"])
        assert steps[0]["rows_before"] == window
        assert steps[-1]["rows_after"] == reports.apply_rule_set(spark, sf001, rule_set_id=sid).count()


def test_enrichment_without_room_to_broadcast(spark, sf001):
    det = DataDir(spark, sf001).detections()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1024")
    try:
        auto = enrich(det).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    window = _enriched_by_window(det).collect()
    assert normalize_rows(auto) == normalize_rows(window)
