"""Plans that keep a task's memory small on large tables."""

from __future__ import annotations

import datetime as dt

from sightline import schema as S
from sightline.operators.enrich import attach_metrics
from sightline.operators.profile import repeated_detections
from sightline.plans.consolidate import each_once


def _rows(spark):
    # Made-up detections: one delivered twice, one without an id.
    t = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([("a2", 1, "r1", -50, t), ("a2", 1, "r1", -50, t), (None, 2, "r1", -60, t)], S.DETECTIONS)


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_metrics_are_attached_without_sorting_detections(spark):
    found = attach_metrics(_rows(spark))
    assert "ShuffledHashJoin" in _plan(found) and "Sort " not in _plan(found)
    assert sorted(r[S.NB_COUNTS] for r in found.collect()) == [2, 2, 2]


def test_repeats_are_counted_after_dealing_out(spark):
    found = repeated_detections(_rows(spark))
    assert "HashAggregate" not in _plan(found).split("Exchange")[-1]
    assert [tuple(r)[:2] + (r.copies,) for r in found.collect()] == [("a2", 1, 2)]


def test_sources_are_gathered_without_sets(spark):
    found = each_once({"feed": _rows(spark), "export": _rows(spark).limit(2)})
    assert "ObjectHashAggregate" not in _plan(found) and "HashAggregate" not in _plan(found).split("Exchange")[-1]
    assert sorted((r.copies, r.sources) for r in found.collect()) == [(1, ["feed"]), (4, ["export", "feed"])]
