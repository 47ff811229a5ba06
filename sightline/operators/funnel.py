"""Rule funnels: how many rows each rule received and kept.

Rules apply cumulatively in order, so rule k receives the rows that passed
rules 1..k-1.  All steps are counted in a single aggregation: one
conditional count per cumulative conjunction, then unpivoted into one row
per step.  No rows are filtered or written.

When every rule tests only transmitter-level columns (metrics, digit_2, the
id itself), the funnel can run on the per-transmitter table weighted by each
transmitter's row count, which avoids joining metrics back to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.operators.rules import rule_conditions

# Columns that hold one value per transmitter (within a window or period).
TRANSMITTER_LEVEL = {S.TRANSMITTER, S.TIME_WINDOW, S.MAX_RSSI, S.NB_COUNTS, S.DIGIT_2}


def transmitter_level(rules) -> bool:
    """True when every rule tests a transmitter-level column."""
    return all(r.col in TRANSMITTER_LEVEL for r in rules)


def _count(cond: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def _cumulative(conds: list[Column]) -> list[Column]:
    acc, out = F.lit(True), []
    for c in conds:
        acc = acc & c
        out.append(acc)
    return out


def _step_rows(rules, counts: list[str], prefix: Column | None = None) -> Column:
    structs = []
    for i, rule in enumerate(rules, start=1):
        fields = [] if prefix is None else [prefix]
        fields += [
            F.lit(i if rule.step is None else rule.step).cast("int").alias("step"),
            F.lit(rule.label()).alias("name"),
            F.col(counts[i - 1]).alias("rows_before"),
            F.col(counts[i]).alias("rows_after"),
        ]
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def _change() -> Column:
    return F.try_divide(F.col("rows_after") - F.col("rows_before"), F.col("rows_before")).cast("double")


def rule_funnel(rows: DataFrame, rules, weight: str | None = None,
                group_cols: list[str] | None = None) -> DataFrame:
    """Per step: step, name, rows_before, rows_after, change (null when nothing entered).

    With group_cols, one funnel per group (for example per period), in the
    same single pass.
    """
    rules = list(rules)
    group_cols = list(group_cols or [])
    conds = _cumulative(rule_conditions(rules, rows.schema))
    names = [f"__n{i}" for i in range(len(rules) + 1)]
    total = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    aggs = [total.cast("bigint").alias(names[0])]
    aggs += [_count(c, weight).alias(names[i + 1]) for i, c in enumerate(conds)]
    counted = rows.groupBy(*group_cols).agg(*aggs) if group_cols else rows.agg(*aggs)
    if not rules:
        return counted.select(*group_cols, F.lit(None).cast("int").alias("step"),
                              F.lit("").alias("name"), F.col(names[0]).alias("rows_before"),
                              F.col(names[0]).alias("rows_after")).where(F.lit(False)) \
            .withColumn("change", _change())
    out = counted.select(*group_cols, _step_rows(rules, names))
    return out.withColumn("change", _change())


def rule_set_funnels(rows: DataFrame, rule_sets: dict[int, list], weight: str | None = None) -> DataFrame:
    """Funnels of several rule sets over the same rows, in one aggregation pass.

    Output: rule_set_id, step, name, rows_before, rows_after, change.
    """
    aggs, steps = [], []
    total = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    aggs.append(total.cast("bigint").alias("__total"))
    for set_id, rules in rule_sets.items():
        conds = _cumulative(rule_conditions(rules, rows.schema))
        prev = "__total"
        for i, (rule, cond) in enumerate(zip(rules, conds), start=1):
            name = f"__s{set_id}_{i}"
            aggs.append(_count(cond, weight).alias(name))
            steps.append(F.struct(
                F.lit(int(set_id)).cast("bigint").alias("rule_set_id"),
                F.lit(i if rule.step is None else rule.step).cast("int").alias("step"),
                F.lit(rule.label()).alias("name"),
                F.col(prev).alias("rows_before"),
                F.col(name).alias("rows_after"),
            ))
            prev = name
    if not steps:
        empty = rows.sparkSession.createDataFrame(
            [], "rule_set_id bigint, step int, name string, rows_before bigint, rows_after bigint")
        return empty.withColumn("change", _change())
    return rows.agg(*aggs).select(F.inline(F.array(*steps))).withColumn("change", _change())
