"""Rules compiled to Spark agree with a plain-Python reading of their semantics.

Rows and rules are generated at random (made up for the test): null and NaN
cells, null literals, literals of the wrong kind, lists holding null, and
operators in any case.
"""

from __future__ import annotations

import math
import operator

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightline.operators.rules import Rule, RuleError, apply_rules

SCHEMA = "tid string, n int, w double"
KINDS = {"tid": "text", "n": "number", "w": "number"}
ORDER = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}

texts = st.sampled_from(["a2", "A2", "e", "E", "", " a2", "b6x"])
numbers = st.sampled_from([-2, 0, 1, 2, 3])
rows = st.lists(
    st.tuples(st.one_of(st.none(), texts),
              st.one_of(st.none(), numbers),
              st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.0, 3600.5, float("nan")]))),
    min_size=0, max_size=12)
literal = st.one_of(st.none(), texts, numbers, st.sampled_from([2.0, -1.5, True]))
rules = st.builds(
    Rule,
    st.sampled_from(["tid", "n", "w"]),
    st.sampled_from(["==", "!=", ">", ">=", "<", "<=", "in", "IN", "In"]),
    st.one_of(literal, st.lists(literal, max_size=4).map(tuple)),
)


def kind_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "text"
    return "list"


def passes(cell, rule: Rule) -> bool:
    kind = KINDS[rule.col]
    if isinstance(cell, float) and math.isnan(cell):
        cell = None
    if rule.op.lower() == "in":
        same = [v for v in rule.val if v is not None and kind_of(v) == kind]
        if cell is None:
            return any(v is None for v in rule.val)
        return any(cell == v for v in same)
    comparable = rule.val is not None and kind_of(rule.val) == kind
    if rule.op == "==":
        return comparable and cell is not None and cell == rule.val
    if rule.op == "!=":
        return (not comparable) or cell is None or cell != rule.val
    return cell is not None and ORDER[rule.op](cell, rule.val)


def expected_error(rule: Rule) -> bool:
    kind = KINDS[rule.col]
    if rule.op.lower() == "in":
        return not isinstance(rule.val, tuple)
    if isinstance(rule.val, tuple):
        return True if rule.op in ORDER else False
    return rule.op in ORDER and (rule.val is None or kind_of(rule.val) != kind)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, rule=rules)
def test_rule_matches_plain_reading(spark, data, rule):
    df = spark.createDataFrame(data, SCHEMA)
    if expected_error(rule):
        with pytest.raises(RuleError):
            apply_rules(df, [rule])
        return
    got = sorted(repr(tuple(r)) for r in apply_rules(df, [rule]).collect())
    index = {"tid": 0, "n": 1, "w": 2}[rule.col]
    want = sorted(repr(r) for r in data if passes(r[index], rule))
    assert got == want
