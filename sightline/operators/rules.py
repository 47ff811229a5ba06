"""Declarative row rules: a column compared with a literal.

A rule is ``{name, col, op, val}``.  Operators are ``== != > >= < <=`` exactly
and ``in`` in any case; anything else is an error.  The rules of a list are
applied in order, which amounts to their conjunction, so the whole list
becomes one filter that Catalyst can push toward the scan.

Semantics, chosen to match how the job has always treated its data:

* a null cell fails every rule except ``!=`` and an ``in`` list that holds a
  null; NaN counts as null;
* a null literal keeps nothing under ``==`` and everything under ``!=``;
* a literal of another kind than the column (text against a number, say)
  never equals a cell; ordering against it is an error;
* text compares case-sensitively, by code point;
* text compared with a time column is read as a time when it parses as one.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.functions.timecols import ntz_literal

ORDERING_OPS = (">", ">=", "<", "<=")
EXACT_OPS = ("==", "!=") + ORDERING_OPS

# Columns a rule may name when it runs on enriched detections, and their kinds.
KNOWN_COLUMN_KINDS = {
    S.TRANSMITTER: "text",
    S.DECODINGS: "number",
    S.RECEIVER: "text",
    S.RSSI: "number",
    S.TS: "time",
    S.TIME_WINDOW: "number",
    S.MAX_RSSI: "number",
    S.NB_COUNTS: "number",
    S.DIGIT_2: "text",
}


class RuleError(ValueError):
    """A rule that cannot be applied; ``problem`` names the reason."""

    def __init__(self, problem: str, rule: "Rule", detail: str = ""):
        self.problem = problem
        self.rule = rule
        super().__init__(f"{problem}: {rule.col} {rule.op} {rule.val!r} {detail}".strip())


@dataclass(frozen=True)
class Rule:
    col: str
    op: str
    val: Any
    name: str | None = None
    step: int | None = None  # as stored; None: the rule's place in its list

    @classmethod
    def from_json(cls, col: str, op: str, val_json: str, name: str | None = None, step: int | None = None) -> "Rule":
        """A rule whose literal is given as JSON text."""
        value = json.loads(val_json)
        return cls(col, op, _freeze(value), name, step)

    @property
    def is_in(self) -> bool:
        return self.op not in EXACT_OPS and self.op.lower() == "in"

    def label(self) -> str:
        """Lower-cased name for reports, '' when the rule has none."""
        return (self.name or "").lower()


def _freeze(value):
    return tuple(_freeze(v) for v in value) if isinstance(value, list) else value


# The rules every standard run applies: repeatedly heard, strong enough and
# with a private (locally administered) address.
STANDARD_RULES = (
    Rule(S.NB_COUNTS, ">=", 2, "min decodings"),
    Rule(S.MAX_RSSI, ">=", -60, "peak signal"),
    Rule(S.DIGIT_2, "in", ("2", "6", "a", "e"), "local address"),
)


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    if isinstance(dtype, T.BooleanType):
        return "bool"
    return "other"


# Text that counts as a time: a date, or a date with hours, minutes and maybe seconds.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?"


def _parse_time(text: str) -> dt.datetime | None:
    if not re.fullmatch(TIME_TEXT, text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def literal_kind(value, col_kind: str) -> str:
    """Kind of a literal as compared with a column of col_kind."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        if col_kind == "time" and _parse_time(value) is not None:
            return "time"
        return "text"
    if isinstance(value, tuple):
        return "list"
    return "other"


def rule_problem(rule: Rule, kinds: dict[str, str]) -> str | None:
    """Why the rule would fail on columns of these kinds, or None when it is fine."""
    if rule.op not in EXACT_OPS and rule.op.lower() != "in":
        return "unknown_operator"
    if rule.col not in kinds:
        return "unknown_column"
    if rule.is_in and not isinstance(rule.val, tuple):
        return "not_a_list"
    if rule.op in ORDERING_OPS and literal_kind(rule.val, kinds[rule.col]) != kinds[rule.col]:
        return "type_error"
    return None


def _literal(value, col_kind: str, dtype: T.DataType) -> Column:
    if col_kind == "time":
        return ntz_literal(_parse_time(value)).cast(dtype)
    return F.lit(value)


def rule_condition(rule: Rule, schema: T.StructType) -> Column:
    """The rule as a boolean column that is never null (null means the row fails)."""
    kinds = {f.name: column_kind(f.dataType) for f in schema.fields}
    problem = rule_problem(rule, kinds)
    if problem:
        raise RuleError(problem, rule)
    dtype = schema[rule.col].dataType
    kind = kinds[rule.col]
    cell = F.col(rule.col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        cell = F.when(~F.isnan(cell), cell)

    if rule.is_in:
        same = [v for v in rule.val if v is not None and literal_kind(v, kind) == kind]
        cond = cell.isin([_literal(v, kind, dtype) for v in same]) if same else F.lit(False)
        cond = F.coalesce(cond, F.lit(False))
        if any(v is None for v in rule.val):
            cond = cond | cell.isNull()
        return cond

    comparable = rule.val is not None and literal_kind(rule.val, kind) == kind
    if rule.op == "==":
        if not comparable:
            return F.lit(False)
        return F.coalesce(cell == _literal(rule.val, kind, dtype), F.lit(False))
    if rule.op == "!=":
        if not comparable:
            return F.lit(True)
        return ~cell.eqNullSafe(_literal(rule.val, kind, dtype))
    lit = _literal(rule.val, kind, dtype)
    compare = {">": cell > lit, ">=": cell >= lit, "<": cell < lit, "<=": cell <= lit}[rule.op]
    return F.coalesce(compare, F.lit(False))


def rule_conditions(rules, schema: T.StructType) -> list[Column]:
    """Every rule compiled; any invalid rule raises before a plan is built."""
    return [rule_condition(r, schema) for r in rules]


def check_rules(rules, kinds: dict[str, str] | None = None) -> None:
    """Raise RuleError for the first invalid rule (columns of the enriched table by default)."""
    kinds = kinds or KNOWN_COLUMN_KINDS
    for r in rules:
        problem = rule_problem(r, kinds)
        if problem:
            raise RuleError(problem, r)


def enriched_kinds(source: T.StructType) -> dict[str, str]:
    """Columns that a rule may name on enriched rows of this source, and their kinds."""
    return {f.name: column_kind(f.dataType) for f in source.fields} | {
        c: KNOWN_COLUMN_KINDS[c] for c in (S.TIME_WINDOW, S.MAX_RSSI, S.NB_COUNTS, S.DIGIT_2)}


def conjunction(conditions: list[Column]) -> Column:
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return cond


def apply_rules(rows: DataFrame, rules, dry_run: bool = False) -> DataFrame:
    """Rows passing every rule, in one filter.

    In a dry run the rules are neither checked nor applied: every row is
    kept.  Use ``rule_funnel`` to try rules without writing anything.
    """
    if dry_run or not rules:
        return rows
    return rows.where(conjunction(rule_conditions(rules, rows.schema)))


def rules_from_rows(rows) -> list[Rule]:
    """Rules from rule-set records (step order), with JSON literals."""
    ordered = sorted(rows, key=lambda r: r["step"])
    return [Rule.from_json(r["col"], r["op"], r["val"], r["name"], r["step"]) for r in ordered]


def load_rule_set(rule_sets: DataFrame, rule_set_id: int) -> list[Rule]:
    """The rules of one stored set, in step order.

    Rule sets are configuration (a handful of rows), so they come to the
    driver to become column expressions.
    """
    rows = (rule_sets.where(F.col("rule_set_id") == F.lit(int(rule_set_id)))
            .dropDuplicates(["rule_set_id", "step"]).collect())
    if not rows:
        raise ValueError(f"there is no rule set {rule_set_id}")
    return rules_from_rows(rows)


def load_all_rule_sets(rule_sets: DataFrame) -> dict[int, list]:
    """Every stored set: id -> records in step order (literals still JSON text)."""
    grouped: dict[int, list] = {}
    for r in rule_sets.dropDuplicates(["rule_set_id", "step"]).collect():
        grouped.setdefault(int(r["rule_set_id"]), []).append(r)
    return {k: sorted(v, key=lambda r: r["step"]) for k, v in sorted(grouped.items())}


_NUMBER_VARIANTS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def validate_rule_table(rule_sets: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Every stored rule with the problem it would raise (null when fine).

    Runs on the rule table itself: literals are parsed as JSON variants and
    their kind compared with the named column's kind, with the same first-match
    order as ``rule_problem``: unknown_operator, unknown_column, not_a_list,
    type_error.
    """
    kinds = kinds or KNOWN_COLUMN_KINDS
    op, col = F.col("op"), F.col("col")
    col_kind = None
    for name, kind in kinds.items():
        col_kind = (F.when(col == name, F.lit(kind)) if col_kind is None
                    else col_kind.when(col == name, F.lit(kind)))
    value = F.try_parse_json("val")
    vtype = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    as_time = F.when(text.rlike(TIME_TEXT + r"\z"), text.try_cast("timestamp_ntz"))
    lit_kind = (F.when(value.isNull(), F.lit("invalid"))
                .when(vtype == "VOID", F.lit("null"))
                .when(vtype.startswith("ARRAY"), F.lit("list"))
                .when(vtype == "STRING",
                      F.when((col_kind == "time") & as_time.isNotNull(), F.lit("time")).otherwise(F.lit("text")))
                .when(vtype == "BOOLEAN", F.lit("bool"))
                .when(vtype.rlike(_NUMBER_VARIANTS), F.lit("number"))
                .otherwise(F.lit("other")))
    exact = op.isin(list(EXACT_OPS))
    is_in = ~exact & (F.lower(op) == "in")
    problem = (F.when(~(exact | is_in), F.lit("unknown_operator"))
               .when(col_kind.isNull(), F.lit("unknown_column"))
               .when(is_in & (lit_kind != "list"), F.lit("not_a_list"))
               .when(op.isin(list(ORDERING_OPS)) & (lit_kind != col_kind), F.lit("type_error")))
    return rule_sets.select("rule_set_id", "step", problem.alias("problem"))
