"""Profiles of the source table and of the job's own tables.

Each report is one or two aggregations over whole tables.  Wherever a
report groups by a value that a single beacon can dominate, it first
aggregates by a finer or the same key with partial (map-side) aggregation,
so the hot key arrives at its reducer as a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.address import address_digit, canonical_address, is_private
from sightline.functions.timecols import hour_start


def source_time_bounds(rows: DataFrame) -> DataFrame:
    """min_ts, max_ts, rows and null_ts over the whole table."""
    return rows.agg(
        F.min(S.TS).alias("min_ts"),
        F.max(S.TS).alias("max_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(S.TS).isNull()).alias("null_ts"),
    )


def distinct_transmitters(rows: DataFrame) -> DataFrame:
    """Each distinct id once, compared exactly; null ids give one null row."""
    return rows.select(S.TRANSMITTER).distinct()


def address_digits(rows: DataFrame) -> DataFrame:
    """Per distinct id: its second character and whether that marks a private address."""
    ids = distinct_transmitters(rows)
    digit = address_digit(S.TRANSMITTER)
    return ids.select(S.TRANSMITTER, digit.alias(S.DIGIT_2), is_private(digit).alias("private"))


def occurrences(rows: DataFrame) -> DataFrame:
    """Each distinct detection (all five columns, nulls equal) with its number of copies.

    Nearly all detections differ, so counting before the shuffle would only hold
    a whole input split in memory; rows are dealt out first.
    """
    return rows.repartition(*S.DETECTION_COLUMNS).groupBy(*S.DETECTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeated_detections(rows: DataFrame) -> DataFrame:
    """Detections delivered more than once, with their number of copies."""
    return occurrences(rows).where(F.col("copies") >= 2)


def source_profile(rows: DataFrame) -> DataFrame:
    """Size, distinct transmitters, nulls per column and repeated rows, in one row.

    Computed from the distinct-row table (one shuffle over all five columns,
    which spreads even a dominant transmitter by time), then one global
    aggregate.
    """
    occ = occurrences(rows)
    return occ.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct(S.TRANSMITTER).alias("transmitters"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("copies"))), F.lit(0)).cast("bigint")
          .alias(f"null_{c}") for c in S.DETECTION_COLUMNS],
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "transmitters",
        *[f"null_{c}" for c in S.DETECTION_COLUMNS],
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def transmitter_id_variants(rows: DataFrame) -> DataFrame:
    """Addresses spelled several ways (case, surrounding spaces): canonical, variants, rows.

    Rows are first counted per raw id (partial aggregation absorbs the
    beacon), then the far smaller per-id table is grouped by canonical form.
    """
    per_id = (rows.where(F.col(S.TRANSMITTER).isNotNull())
              .groupBy(S.TRANSMITTER).agg(F.count(F.lit(1)).alias("rows")))
    return (per_id.groupBy(canonical_address(S.TRANSMITTER).alias("canonical"))
            .agg(F.array_sort(F.collect_list(S.TRANSMITTER)).alias("variants"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


def blocking_hours(rows: DataFrame) -> DataFrame:
    """Hours whose runs would fail: hour_start, null_rssi_rows, rows, receivers."""
    null_rssi = F.col(S.RSSI).isNull()
    return (rows.where(F.col(S.TS).isNotNull())
            .groupBy(hour_start(S.TS).alias("hour_start"))
            .agg(F.count_if(null_rssi).alias("null_rssi_rows"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.when(null_rssi, F.col(S.RECEIVER))).alias("receivers"))
            .where(F.col("null_rssi_rows") > 0))


# ------------------------------------------------------------------ job tables


def audit_daily_summary(audit: DataFrame) -> DataFrame:
    """Per calendar day of the audit: runs, rows kept, empty runs, total duration."""
    return (audit.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                 F.count_if(F.col("rows") == 0).alias("empty_runs"),
                 F.sum("duration_sec").cast("double").alias("duration_sec")))


def target_rows_per_run(target: DataFrame) -> DataFrame:
    """Per run id in the target: rows, distinct transmitters, first and last time."""
    return (target.groupBy(S.RUN_ID)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(S.TRANSMITTER).alias("transmitters"),
                 F.min(S.TS).alias("first_ts"),
                 F.max(S.TS).alias("last_ts")))


def reconcile_run_audit(audit: DataFrame, target: DataFrame) -> DataFrame:
    """Audited count against rows actually in the target, per run id.

    status: orphan (no audit row), ok, missing (nothing loaded), partial
    (fewer rows than audited) or excess (more, as after a double load).
    """
    loaded = target.groupBy(F.col(S.RUN_ID).alias("run_id")).agg(F.count(F.lit(1)).alias("target_rows"))
    audited = audit.select(F.col("id").alias("run_id"), F.col("rows").alias("audit_rows"))
    both = audited.join(loaded, "run_id", "full_outer")
    a, t = F.col("audit_rows"), F.coalesce(F.col("target_rows"), F.lit(0))
    status = (F.when(a.isNull(), "orphan").when(t == a, "ok")
              .when((t == 0) & (a > 0), "missing").when(t < a, "partial").otherwise("excess"))
    return both.select("run_id", a.cast("bigint").alias("audit_rows"),
                       t.cast("bigint").alias("target_rows"), status.alias("status"))


def duplicate_runs(target: DataFrame) -> DataFrame:
    """Runs whose loaded rows equal, as a multiset, those of an earlier (smaller) run id.

    Each run's multiset gets a fingerprint: two independent 64-bit hashes of
    every (distinct row, copies) pair, summed over the run as exact decimals,
    with the run's row count.  Runs sharing a fingerprint are candidates for
    the smallest id among them, and the match is then checked row by row
    with a join on the row values, so a hash collision cannot report a false
    duplicate.  No pairs within a group are formed.
    """
    cols = [c for c in target.columns if c != S.RUN_ID]
    per_row = target.groupBy(S.RUN_ID, *cols).agg(F.count(F.lit(1)).alias("__n"))
    h1 = F.xxhash64(*[F.col(c) for c in cols], F.col("__n")).cast("decimal(38,0)")
    h2 = F.hash(*[F.col(c) for c in cols], F.col("__n")).cast("decimal(38,0)")
    prints = (per_row.groupBy(S.RUN_ID)
              .agg(F.sum(h1).alias("__h1"), F.sum(h2).alias("__h2"),
                   F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("__distinct")))
    first = (prints.groupBy("__h1", "__h2", "rows", "__distinct")
             .agg(F.min(S.RUN_ID).alias("duplicate_of")))
    cand = (prints.join(first, ["__h1", "__h2", "rows", "__distinct"])
            .where(F.col(S.RUN_ID) != F.col("duplicate_of"))
            .select(F.col(S.RUN_ID).alias("run_id"), "duplicate_of", "rows", "__distinct"))

    # Row-by-row check: every distinct row of the candidate must appear with
    # the same count in the run it duplicates.
    mine = per_row.join(cand.select(F.col("run_id").alias(S.RUN_ID), "duplicate_of"), S.RUN_ID)
    theirs = per_row.select(F.col(S.RUN_ID).alias("duplicate_of"), *cols, F.col("__n").alias("__m"))
    on = [mine["duplicate_of"] == theirs["duplicate_of"]] + [mine[c].eqNullSafe(theirs[c]) for c in cols]
    matched = (mine.join(theirs, on, "inner").where(F.col("__n") == F.col("__m"))
               .groupBy(mine[S.RUN_ID].alias("run_id")).agg(F.count(F.lit(1)).alias("__matched")))
    return (cand.join(matched, "run_id").where(F.col("__matched") == F.col("__distinct"))
            .select("run_id", "duplicate_of", F.col("rows").cast("bigint").alias("rows")))


def run_trust(target: DataFrame, audit: DataFrame) -> DataFrame:
    """(run_id, verdict) for every run in the target, each loaded window being trusted once.

    unaudited: no audit row; incomplete: not the audited number of rows; repeated: the
    same rows as a complete run with a smaller id; trusted: the rest.
    """
    loaded = target.groupBy(F.col(S.RUN_ID).alias("run_id")).agg(F.count("*").alias("loaded"))
    audited = audit.groupBy(F.col("id").alias("run_id")).agg(F.collect_set("rows").alias("audited"))
    runs = loaded.join(audited, "run_id", "left")
    complete = F.array_contains("audited", F.col("loaded"))
    whole = target.join(runs.where(complete).select(F.col("run_id").alias(S.RUN_ID)), S.RUN_ID, "left_semi")
    repeats = duplicate_runs(whole).select("run_id", F.lit(True).alias("repeats"))
    verdict = (F.when(F.col("audited").isNull(), "unaudited").when(~complete, "incomplete")
               .when(F.col("repeats"), "repeated").otherwise("trusted"))
    return runs.join(repeats, "run_id", "left").select("run_id", verdict.alias("verdict"))


# rssi value receivers report when the signal strength is not available.
RSSI_NOT_AVAILABLE = 127


def receiver_daily_health(rows: DataFrame) -> DataFrame:
    """Per receiver and day: detections, distinct transmitters, missing and unavailable rssi.

    A receiver that starts sending null rssi makes every run over its hours
    fail; one reporting 127 ("not available") skews peak-signal rules.
    """
    return (rows.where(F.col(S.TS).isNotNull())
            .groupBy(F.to_date(S.TS).alias("day"), S.RECEIVER)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(S.TRANSMITTER).alias("transmitters"),
                 F.count_if(F.col(S.RSSI).isNull()).alias("null_rssi_rows"),
                 F.count_if(F.col(S.RSSI) == RSSI_NOT_AVAILABLE).alias("unavailable_rssi_rows"),
                 F.max(F.when(F.col(S.RSSI) != RSSI_NOT_AVAILABLE, F.col(S.RSSI))).cast("bigint")
                 .alias("max_rssi"),
                 F.min(S.TS).alias("first_ts"),
                 F.max(S.TS).alias("last_ts")))
