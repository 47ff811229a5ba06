"""Hard negatives against a brute-force search, with odd vectors and ties."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import hard_negatives
from sightline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, path string"


def _brute_force(rows: list[tuple], is_anchor) -> list[tuple]:
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows]
    found = []
    for anchor, vector, label in whole:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score]
            found += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_negatives_equal_a_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.integers(-4, 9, 20) / 16).tolist(), int(draw.integers(0, 3)), "x") for i in range(150)]
    rows += [(200 + i, rows[i][1], 1, "copy") for i in range(20)]  # ties
    rows += [(300, None, 1, "x"), (301, [0.5] * 19 + [float("nan")], 1, "x"), (302, [0.5, None], 1, "x"),
             (303, [float("inf")] * 20, 1, "x"), (304, [0.5] * 20, None, "x"), (None, [0.5] * 20, 1, "x"), (305, [0.5] * 7, 2, "short")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = _brute_force(rows, lambda i: i % 5 == 0)
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_rows_no_anchors_or_one_label_give_no_negatives(spark):
    one = spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(6)], SCHEMA)
    for rows, anchors in ((one.limit(0), F.lit(True)), (one, F.lit(False)), (one, F.lit(True))):
        assert mine_hard_negatives(rows, anchors).collect() == []
