"""Read-only jobs over a deployment folder: each takes (spark, data_dir, ...).

``data_dir`` holds one ``<table>.parquet`` per table: detections,
detection_export, enriched_detections, run_audit and rule_sets.  None of
these jobs writes anything; each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.text import (
    integer_text_malformed,
    parse_display_timestamp,
    parse_integer,
    timestamp_text_malformed,
)
from sightline.functions.address import address_digit as address_digit_column
from sightline.operators import movement, outage, profile, sketches
from sightline.operators.enrich import enrich, key_level, transmitter_metrics as _metrics
from sightline.operators.funnel import rule_funnel as _funnel
from sightline.operators.funnel import rule_set_funnels, transmitter_level
from sightline.operators.rules import (
    KNOWN_COLUMN_KINDS,
    STANDARD_RULES,
    Rule,
    apply_rules,
    conjunction,
    load_all_rule_sets,
    load_rule_set,
    rule_conditions,
    rule_problem,
    rules_from_rows,
    validate_rule_table,
)
from sightline.operators.window import (
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_START,
    require_rssi,
    time_range,
    trailing_window,
)
from sightline.plans import periods
from sightline.plans.ingest import REASON, validate_export
from sightline.sources.files import DataDir


def window_rows(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    return time_range(DataDir(spark, data_dir).detections(), start_ts, end_ts)


def enriched_window(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                    end_ts=DEFAULT_END) -> DataFrame:
    """Enriched rows of a window; raises first if a window row has a null rssi."""
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    return enrich(rows)


# ------------------------------------------------------------------ windows


def filter_time_range(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                      end_ts=DEFAULT_END) -> DataFrame:
    """Detections of one window, both bounds included, exactly as stored."""
    return window_rows(spark, data_dir, start_ts, end_ts)


def filter_trailing_window(spark: SparkSession, data_dir: str, frequency_minutes: int = 60,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Detections of the last N minutes before as_of, both ends included."""
    return trailing_window(DataDir(spark, data_dir).detections(), frequency_minutes, as_of)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole detections table, read with its declared schema."""
    return DataDir(spark, data_dir).detections()


# ------------------------------------------------------------------ metrics


def transmitter_metrics(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                        end_ts=DEFAULT_END) -> DataFrame:
    """Per transmitter in a window: nb_counts, min_time, max_time, time_window, max_rssi."""
    m = _metrics(window_rows(spark, data_dir, start_ts, end_ts))
    return m.select(S.TRANSMITTER, S.NB_COUNTS, "min_time", "max_time", S.TIME_WINDOW, S.MAX_RSSI)


def distinct_transmitters(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                          end_ts=DEFAULT_END) -> DataFrame:
    """Distinct transmitters heard in a window."""
    return profile.distinct_transmitters(window_rows(spark, data_dir, start_ts, end_ts))


def enrich_detections(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                      end_ts=DEFAULT_END) -> DataFrame:
    """Every window detection with its transmitter's metrics and address digit; no rule."""
    return enriched_window(spark, data_dir, start_ts, end_ts)


def attach_transmitter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table metrics attached to every detection (no window, nulls allowed)."""
    return enrich(DataDir(spark, data_dir).detections()).drop(S.DIGIT_2)


def attach_address_digit(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                         end_ts=DEFAULT_END) -> DataFrame:
    """Window detections with digit_2 added; it depends on the id alone, so no join is needed."""
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    return rows.withColumn(S.DIGIT_2, address_digit_column(S.TRANSMITTER))


def address_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct transmitter: digit_2 and whether it marks a private address."""
    return profile.address_digits(DataDir(spark, data_dir).detections())


def transmitter_metrics_by_period(spark: SparkSession, data_dir: str, period_minutes: int = 60) -> DataFrame:
    """Per (period, transmitter) over all history: rows, nb_counts, max_rssi, time_window."""
    return periods.metrics_by_period(DataDir(spark, data_dir).detections(), period_minutes)


def kept_transmitters_summary(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                              end_ts=DEFAULT_END, rules=STANDARD_RULES) -> DataFrame:
    """One row per transmitter with rows kept by the rules in a window."""
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    cols = ["kept_rows", S.NB_COUNTS, S.MAX_RSSI, S.TIME_WINDOW, S.DIGIT_2]
    if transmitter_level(rules):
        per_key = key_level(rows)
        kept = apply_rules(per_key, rules).withColumnRenamed("rows", "kept_rows")
        return kept.select(S.TRANSMITTER, *cols)
    kept = apply_rules(enrich(rows), rules)
    return (kept.groupBy(S.TRANSMITTER)
            .agg(F.count(F.lit(1)).alias("kept_rows"), F.first(S.NB_COUNTS).alias(S.NB_COUNTS),
                 F.first(S.MAX_RSSI).alias(S.MAX_RSSI), F.first(S.TIME_WINDOW).alias(S.TIME_WINDOW),
                 F.first(S.DIGIT_2).alias(S.DIGIT_2))
            .select(S.TRANSMITTER, *cols))


# ------------------------------------------------------------------ rules


def _single_rule(spark, data_dir, rule: Rule, start_ts, end_ts) -> DataFrame:
    return apply_rules(enriched_window(spark, data_dir, start_ts, end_ts), [rule])


def filter_eq(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with numberofdecodings == 2."""
    return _single_rule(spark, data_dir, Rule(S.DECODINGS, "==", 2), start_ts, end_ts)


def filter_ne(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with digit_2 != '2' (null cells pass)."""
    return _single_rule(spark, data_dir, Rule(S.DIGIT_2, "!=", "2"), start_ts, end_ts)


def filter_gt(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with time_window > 3600."""
    return _single_rule(spark, data_dir, Rule(S.TIME_WINDOW, ">", 3600), start_ts, end_ts)


def filter_ge(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with max_rssi >= -60."""
    return _single_rule(spark, data_dir, Rule(S.MAX_RSSI, ">=", -60), start_ts, end_ts)


def filter_lt(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with rssi < -80."""
    return _single_rule(spark, data_dir, Rule(S.RSSI, "<", -80), start_ts, end_ts)


def filter_le(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows with nb_counts <= 3."""
    return _single_rule(spark, data_dir, Rule(S.NB_COUNTS, "<=", 3), start_ts, end_ts)


def filter_in(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows whose digit_2 is one of the private digits."""
    return _single_rule(spark, data_dir, Rule(S.DIGIT_2, "in", ("2", "6", "a", "e")), start_ts, end_ts)


def filter_rule_chain(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                      rules=STANDARD_RULES) -> DataFrame:
    """Enriched window rows passing the ordered rule list (its conjunction)."""
    return apply_rules(enriched_window(spark, data_dir, start_ts, end_ts), rules)


def filter_dry_run(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                   rules=STANDARD_RULES) -> DataFrame:
    """Enriched window rows after a dry run of the rules: none is checked and nothing is removed."""
    return apply_rules(enriched_window(spark, data_dir, start_ts, end_ts), rules, dry_run=True)


def apply_rule_set(spark: SparkSession, data_dir: str, rule_set_id: int = 1, start_ts=DEFAULT_START,
                   end_ts=DEFAULT_END) -> DataFrame:
    """Enriched window rows passing a stored rule set; an invalid rule raises."""
    rules = load_rule_set(DataDir(spark, data_dir).rule_sets(), rule_set_id)
    return apply_rules(enriched_window(spark, data_dir, start_ts, end_ts), rules)


def validate_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule with the problem it would raise, or null."""
    return validate_rule_table(DataDir(spark, data_dir).rule_sets())


def _funnel_rows(spark, data_dir, rules, start_ts, end_ts) -> DataFrame:
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    if transmitter_level(rules):
        return _funnel(key_level(rows), rules, weight="rows")
    return _funnel(enrich(rows), rules)


def rule_funnel(spark: SparkSession, data_dir: str, rule_set_id: int = 1, start_ts=DEFAULT_START,
                end_ts=DEFAULT_END) -> DataFrame:
    """Per rule of a stored set, in order: rows received and kept, without writing."""
    rules = load_rule_set(DataDir(spark, data_dir).rule_sets(), rule_set_id)
    return _funnel_rows(spark, data_dir, rules, start_ts, end_ts)


def rule_funnel_by_rule_set(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START,
                            end_ts=DEFAULT_END) -> DataFrame:
    """Funnels of every valid stored rule set over the same enriched window, in one pass."""
    stored = load_all_rule_sets(DataDir(spark, data_dir).rule_sets())
    valid = {}
    for set_id, records in stored.items():
        rules = rules_from_rows(records)
        if all(rule_problem(r, KNOWN_COLUMN_KINDS) is None for r in rules):
            valid[set_id] = rules
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    if all(transmitter_level(r) for r in valid.values()):
        return rule_set_funnels(key_level(rows), valid, weight="rows")
    return rule_set_funnels(enrich(rows), valid)


def stage_row_counts(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                     rules=STANDARD_RULES) -> DataFrame:
    """Rows and columns after extraction, enrichment and filtering of one run."""
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    if transmitter_level(rules):
        base = key_level(rows)
        kept = F.sum(F.when(conjunction(rule_conditions(rules, base.schema)), F.col("rows")))
        total = F.sum("rows")
    else:
        base = enrich(rows)
        kept = F.count_if(conjunction(rule_conditions(rules, base.schema)))
        total = F.count(F.lit(1))
    counts = base.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce(kept, F.lit(0)).cast("bigint").alias("k"))
    n_in, n_out = len(S.DETECTION_COLUMNS), len(S.ENRICHED_COLUMNS)
    stages = F.array(
        F.struct(F.lit("extracted").alias("stage"), F.col("n").alias("n_rows"), F.lit(n_in).alias("n_columns")),
        F.struct(F.lit("enriched").alias("stage"), F.col("n").alias("n_rows"), F.lit(n_out).alias("n_columns")),
        F.struct(F.lit("filtered").alias("stage"), F.col("k").alias("n_rows"), F.lit(n_out).alias("n_columns")),
    )
    return counts.select(F.inline(stages))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3, start_ts=DEFAULT_START,
                 end_ts=DEFAULT_END) -> DataFrame:
    """The first n enriched window rows in a repeatable order.

    The rows are picked first (a top-n, not a full sort); metrics are then worked
    out for their transmitters only.
    """
    order = [F.col(c).asc_nulls_first() for c in (S.TS, S.TRANSMITTER, S.RECEIVER, S.RSSI, S.DECODINGS)]
    rows = window_rows(spark, data_dir, start_ts, end_ts)
    require_rssi(rows)
    first = rows.orderBy(*order).limit(int(n))
    heard = first.select(F.col(S.TRANSMITTER).alias("__of")).distinct()
    theirs = rows.join(heard, F.col(S.TRANSMITTER).eqNullSafe(F.col("__of")), "left_semi")
    return enrich(first, metrics_from=theirs).orderBy(*order)


def rule_funnel_by_period(spark: SparkSession, data_dir: str, period_minutes: int = 1440) -> DataFrame:
    """Standard rule funnel for every day of history, in one pass."""
    return periods.funnel_by_period(DataDir(spark, data_dir).detections(), period_minutes)


def rule_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and transmitters that hourly runs over all history would keep under other thresholds."""
    return periods.threshold_grid(DataDir(spark, data_dir).detections())


# ------------------------------------------------------------------ movement


def transmitter_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each transmitter's separate visits, split at silences of more than gap_minutes."""
    return movement.transmitter_visits(DataDir(spark, data_dir).detections(), gap_minutes)


def receiver_handovers(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often transmitters moved from one receiver to another."""
    return movement.receiver_handovers(DataDir(spark, data_dir).detections(), gap_minutes)


def peak_occupancy_by_day(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per day, how many personal devices were near at the same time, at most and on average."""
    return movement.peak_occupancy_by_day(DataDir(spark, data_dir).detections(), gap_minutes)


def receiver_outage_impact(spark: SparkSession, data_dir: str, period_minutes: int = 60) -> DataFrame:
    """Per receiver, what runs over the whole history would lose without it."""
    return outage.receiver_outage_impact(DataDir(spark, data_dir).detections(), period_minutes)


# ------------------------------------------------------------------ text export


def normalize_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct timestamp text of the export: parsed time and whether it is malformed."""
    texts = (DataDir(spark, data_dir).detection_export().where(F.col(S.TS).isNotNull())
             .select(F.col(S.TS).alias("timestamp_text")).distinct())
    return texts.select("timestamp_text", parse_display_timestamp("timestamp_text").alias("parsed"),
                        timestamp_text_malformed("timestamp_text").alias("malformed"))


def normalize_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rssi text of the export: the integer and whether it is malformed."""
    texts = (DataDir(spark, data_dir).detection_export().where(F.col(S.RSSI).isNotNull())
             .select(F.col(S.RSSI).alias("rssi_text")).distinct())
    return texts.select("rssi_text", parse_integer("rssi_text", "bigint").alias("rssi"),
                        integer_text_malformed("rssi_text", "bigint").alias("malformed"))


def export_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that typing would set aside: per reason, rows and share of all export rows.

    The share is taken over the grouped table (one row per reason), so its
    whole-table window sees a handful of rows.
    """
    validated = validate_export(DataDir(spark, data_dir).detection_export())
    counted = validated.groupBy(REASON).agg(F.count(F.lit(1)).alias("rows"))
    share = (F.col("rows") / F.sum("rows").over(Window.partitionBy())).cast("double")
    return counted.withColumn("share", share).where(F.col(REASON).isNotNull())


# ------------------------------------------------------------------ profiles


def receiver_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and day: detections, transmitters, missing and unavailable rssi."""
    return profile.receiver_daily_health(DataDir(spark, data_dir).detections())


def source_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest detection, all rows and rows without a time."""
    return profile.source_time_bounds(DataDir(spark, data_dir).detections())


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct transmitters, nulls per column and repeated rows of the source."""
    return profile.source_profile(DataDir(spark, data_dir).detections())


def repeated_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections delivered more than once, with their number of copies."""
    return profile.repeated_detections(DataDir(spark, data_dir).detections())


def transmitter_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that appear in several spellings."""
    return profile.transmitter_id_variants(DataDir(spark, data_dir).detections())


def find_blocking_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose runs would fail because a detection in them has no rssi."""
    return profile.blocking_hours(DataDir(spark, data_dir).detections())


def approx_distinct_transmitters_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transmitters per day (within 5%)."""
    return sketches.approx_distinct_by_day(DataDir(spark, data_dir).detections())


def approx_top_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transmitters holding at least 1% of all rows, with estimated counts (within 1%)."""
    return sketches.approx_top_transmitters(DataDir(spark, data_dir).detections())


# ------------------------------------------------------------------ job tables


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the run audit: runs, rows kept, empty runs and total duration."""
    return profile.audit_daily_summary(DataDir(spark, data_dir).run_audit())


def target_rows_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run in the target: rows, distinct transmitters and time range."""
    return profile.target_rows_per_run(DataDir(spark, data_dir).enriched_detections())


def reconcile_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited row counts against rows actually loaded, per run id."""
    d = DataDir(spark, data_dir)
    return profile.reconcile_run_audit(d.run_audit(), d.enriched_detections())


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that loaded exactly the rows of an earlier run."""
    return profile.duplicate_runs(DataDir(spark, data_dir).enriched_detections())
