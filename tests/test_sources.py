"""Sources and sinks: database clauses, CSV files and the flagship plan's shape."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

from pyspark.sql import functions as F

from conftest import normalize_rows
from sightline import schema as S
from sightline.session import shared_dir
from sightline.plans import reports
from sightline.sources.files import DataDir, read_detections, read_export
from sightline.sources.jdbc import time_slices


def test_time_slices_cover_the_window():
    clauses = time_slices(dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11), 4)
    assert len(clauses) == 4
    assert clauses[0].startswith("\"timestamp\" >= {ts '2025-03-10 00:00:00")
    assert "<=" in clauses[-1] and all("<=" not in c.split("AND")[1] for c in clauses[:-1])


def test_csv_detections_and_export(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="sightline-csv-", dir=shared_dir(spark))
    det = DataDir(spark, sf0001).detections()
    (det.select(*[F.col(c) for c in S.DETECTION_COLUMNS]).write.option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(os.path.join(folder, "det")))
    back = read_detections(spark, os.path.join(folder, "det"), fmt="csv")
    assert normalize_rows(back.collect()) == normalize_rows(det.collect())

    text = DataDir(spark, sf0001).detection_export()
    text.write.option("header", False).csv(os.path.join(folder, "export"))
    back_text = read_export(spark, os.path.join(folder, "export"), fmt="csv")
    # CSV cannot tell an empty field from a missing one; both mean "missing".
    def blank(df):
        return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in S.DETECTION_COLUMNS])
    assert normalize_rows(blank(back_text).collect()) == normalize_rows(blank(text).collect())


def test_flagship_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    df = reports.filter_rule_chain(spark, sf001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    text = buf.getvalue()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    # The private-address rule is applied on the detection side, before its shuffle.
    start = text.index("(2) Filter")
    first_filter = text[start:text.index("(3) ", start)]
    assert "substring(transmitterid" in first_filter and "IN (2,6,a,e)" in first_filter


