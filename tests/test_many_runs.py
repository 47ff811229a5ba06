"""Backfills and catch-up runs: one audited run per period, resumable, failing runs isolated."""

from __future__ import annotations

import tempfile
from sightline.session import shared_dir
from sightline.sources.files import DataDir
from sightline.sources.tables import AuditTable, TargetTable


def _tables(spark, label):
    folder = tempfile.mkdtemp(prefix=f"sightline-{label}-", dir=shared_dir(spark))
    return TargetTable(spark, f"{folder}/target"), AuditTable(spark, f"{folder}/audit")


def test_replacing_runs_computes_their_rows_once(spark, sf0001):
    target, _ = _tables(spark, "once")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = DataDir(spark, sf0001).enriched_detections()
    target.replace_runs(rows.mapInArrow(count, rows.schema))
    assert target.read().count() == seen.value > 0
