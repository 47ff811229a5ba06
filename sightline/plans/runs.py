"""Jobs that write: each takes (spark, data_dir, ...) and returns what it wrote.

The deployment folder is read-only input, so each call opens a workspace: a
fresh folder under the cluster's shared checkpoint folder holding a writable
copy of the audit table and, where the job adds to an existing target, a target
with its columns but not its rows.  The job then runs exactly as it would
against production tables, and the returned DataFrame reads its output back
from there, together with the rows that the job left alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.timecols import period_start
from sightline.operators.profile import run_trust
from sightline.operators.rules import STANDARD_RULES, Rule, load_rule_set
from sightline.operators.window import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from sightline.plans import periods
from sightline.plans.consolidate import consolidate
from sightline.plans.erasure import erase_device
from sightline.plans.ingest import ingest_export
from sightline.plans.job import RunResult, run_window_job
from sightline.plans.register import TransmitterRegister
from sightline.session import new_run_folder
from sightline.sources.files import DataDir
from sightline.sources.tables import AuditTable, TargetTable


log = logging.getLogger(__name__)

#: The standard rules with one on a column that only the newer feed has.
FEED_RULES = (*STANDARD_RULES, Rule("snr", ">", 10))


@dataclass
class Workspace:
    folder: str
    target: TargetTable
    audit: AuditTable
    data: DataDir


def open_workspace(spark: SparkSession, data_dir: str, label: str, with_target: bool = False,
                   with_audit: bool = True) -> Workspace:
    """Writable copies of the deployment's job tables in a new shared folder."""
    folder = new_run_folder(spark, label)
    data = DataDir(spark, data_dir)
    target = TargetTable(spark, f"{folder}/enriched_detections")
    audit = AuditTable(spark, f"{folder}/run_audit")
    if with_audit:
        audit.seed_from(data.run_audit())
    if with_target:
        target.append(data.enriched_detections().limit(0))
    return Workspace(folder, target, audit, data)


def _run(spark, data_dir, label, with_target=False, **job) -> tuple[Workspace, RunResult]:
    ws = open_workspace(spark, data_dir, label, with_target=with_target)
    source = job.pop("source", None)
    if source is None:
        source = ws.data.detections()
    result = run_window_job(spark, source, ws.target, ws.audit, **job)
    return ws, result


def etl_fixed_window(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                     run_id: int | None = None) -> DataFrame:
    """Standard job over one fixed window; returns the rows it appended."""
    _, result = _run(spark, data_dir, "fixed-window", start_ts=start_ts, end_ts=end_ts, run_id=run_id)
    return result.loaded()


def etl_trailing_window(spark: SparkSession, data_dir: str, frequency_minutes: int = 60,
                        as_of=DEFAULT_AS_OF, run_id: int | None = None) -> DataFrame:
    """Standard job over the last N minutes before as_of; returns the rows it appended."""
    _, result = _run(spark, data_dir, "trailing-window", frequency_minutes=frequency_minutes,
                     as_of=as_of, run_id=run_id)
    return result.loaded()


def etl_dry_run(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                run_id: int | None = None) -> DataFrame:
    """Dry run: every enriched window row is audited and appended; returns those rows."""
    _, result = _run(spark, data_dir, "dry-run", start_ts=start_ts, end_ts=end_ts, run_id=run_id,
                     dry_run=True)
    return result.loaded()


def etl_rule_set_window(spark: SparkSession, data_dir: str, rule_set_id: int = 1, start_ts=DEFAULT_START,
                        end_ts=DEFAULT_END, run_id: int | None = None) -> DataFrame:
    """The job with a stored rule set; an invalid rule fails it before any write."""
    rules = load_rule_set(DataDir(spark, data_dir).rule_sets(), rule_set_id)
    _, result = _run(spark, data_dir, "rule-set", start_ts=start_ts, end_ts=end_ts, run_id=run_id,
                     rules=rules)
    return result.loaded()


def etl_export_window(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                      run_id: int | None = None) -> DataFrame:
    """The job fed by the text export: type and quarantine first, then the standard run.

    Rows without rssi are set aside too, as they would stop the run.
    """
    ws = open_workspace(spark, data_dir, "export-window")
    ingested = ingest_export(spark, ws.data.detection_export(), f"{ws.folder}/typed_detections",
                             f"{ws.folder}/quarantine", needs_rssi=True)
    result = run_window_job(spark, ingested.table.window(start_ts, end_ts), ws.target, ws.audit, start_ts=start_ts, end_ts=end_ts,
                            run_id=run_id)
    return result.loaded()


def etl_rerun_run(spark: SparkSession, data_dir: str, run_id: int | None = None, start_ts=DEFAULT_START,
                  end_ts=DEFAULT_END) -> DataFrame:
    """Recompute a window under an existing run id, replacing that id's rows; returns the target.

    Without run_id, the latest audited run is the one retried.
    """
    ws = open_workspace(spark, data_dir, "rerun", with_target=True)
    if run_id is None:
        run_id = ws.audit.next_id() - 1
    result = run_window_job(spark, ws.data.detections(), ws.target, ws.audit, start_ts=start_ts,
                            end_ts=end_ts, run_id=run_id, replace=True)
    others = ws.data.enriched_detections().where(~F.col(S.RUN_ID).eqNullSafe(F.lit(run_id)))
    return others.unionByName(result.loaded())


def append_target_rows(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                       run_id: int | None = None) -> DataFrame:
    """Append one standard run to the existing target; returns the whole target."""
    ws, result = _run(spark, data_dir, "append-target", with_target=True, start_ts=start_ts,
                      end_ts=end_ts, run_id=run_id)
    return ws.data.enriched_detections().unionByName(result.loaded())


def append_run_audit(spark: SparkSession, data_dir: str, as_of=dt.datetime(2025, 3, 11, 0, 0, 7, 500000),
                     start_ts=DEFAULT_START, end_ts=DEFAULT_END, run_id: int | None = None) -> DataFrame:
    """Run the standard job and return the audit table with its new row (ts = as_of to the second)."""
    ws, _ = _run(spark, data_dir, "append-audit", start_ts=start_ts, end_ts=end_ts, run_id=run_id,
                 audit_ts=as_of)
    return ws.audit.read()


def ingest_detection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text export, quarantining rows that cannot be typed; returns the typed rows."""
    ws = open_workspace(spark, data_dir, "ingest-export", with_audit=False)
    result = ingest_export(spark, ws.data.detection_export(), f"{ws.folder}/typed_detections",
                           f"{ws.folder}/quarantine")
    return result.table.read()


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of the table, the export and the newer feed, each detection once; returns it."""
    data = DataDir(spark, data_dir)
    return consolidate(spark, data.detections(), data.detection_export(), data.gateway_feed(),
                       new_run_folder(spark, "history")).table.read()


def etl_gateway_feed_window(spark: SparkSession, data_dir: str, start_ts=DEFAULT_START, end_ts=DEFAULT_END,
                            run_id: int | None = None) -> DataFrame:
    """The job on the newer feed, whose types differ and whose further columns the target keeps."""
    _, result = _run(spark, data_dir, "gateway-feed", source=DataDir(spark, data_dir).gateway_feed(),
                     start_ts=start_ts, end_ts=end_ts, run_id=run_id, rules=FEED_RULES)
    return result.loaded()


def reload_late_hours(spark: SparkSession, data_dir: str, loaded_at="2025-03-15 00:00:00",
                      as_of="2025-03-16 00:00:00") -> DataFrame:
    """Recompute the hours that new deliveries touch, late rows included; returns their rows."""
    ws = open_workspace(spark, data_dir, "late-hours")
    periods.reload_touched_hours(ws.data.gateway_feed(), ws.target, ws.audit, ws.audit.next_id() - 1, loaded_at, as_of)
    return ws.target.read().drop(S.RUN_ID).withColumn(S.PERIOD_START, period_start(S.TS, 60))


def refresh_transmitter_register(spark: SparkSession, data_dir: str, loaded_at="2025-03-15 00:00:00",
                                 as_of="2025-03-16 00:00:00") -> DataFrame:
    """Add the feed's deliveries after loaded_at, up to as_of, to the register of transmitters; returns all of it."""
    feed = DataDir(spark, data_dir).gateway_feed()
    register = TransmitterRegister(spark, new_run_folder(spark, "register"))
    register.update(feed, loaded_at)
    register.update(feed, as_of)
    return register.read()


def erase_transmitter(spark: SparkSession, data_dir: str, address: str = "c2a5d04e91b7") -> DataFrame:
    """Write every table anew without one device, in all spellings of its address; returns what went."""
    data = DataDir(spark, data_dir)
    sources = {"detections": data.detections(), "detection_export": data.detection_export(), "gateway_feed": data.gateway_feed()}
    return erase_device(spark, sources, data.enriched_detections(), data.run_audit(), address, new_run_folder(spark, "erasure"))


def etl_by_period(spark: SparkSession, data_dir: str, period_minutes: int = 60) -> DataFrame:
    """Every period of history enriched and filtered as its own run; returns the kept rows.

    Periods left out for a null rssi are written to a table of their own, which the log names.
    """
    folder = new_run_folder(spark, "by-period")
    result = periods.etl_by_period(DataDir(spark, data_dir).detections(), period_minutes)
    result.blocked.write.parquet(f"{folder}/left_out_periods")
    log.info("periods left out for a null rssi: %s", f"{folder}/left_out_periods")
    return result.kept


def publish_trusted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target without partial, unaudited and repeated runs, as a table of its own.

    The verdict on every run is written beside it.
    """
    data, folder = DataDir(spark, data_dir), new_run_folder(spark, "trusted-runs")
    target = data.enriched_detections()
    run_trust(target, data.run_audit()).write.parquet(f"{folder}/run_verdicts")
    verdicts = spark.read.parquet(f"{folder}/run_verdicts")
    trusted = verdicts.where("verdict = 'trusted'").select(F.col("run_id").alias(S.RUN_ID))
    published = TargetTable(spark, f"{folder}/enriched_detections")
    published.append(target.join(trusted, S.RUN_ID, "left_semi").select(*target.columns))
    return published.read()


def backfill_hourly_runs(spark: SparkSession, data_dir: str, from_ts="2025-03-01 00:00:00",
                         to_ts="2025-03-31 00:00:00", base_run_id: int | None = None) -> DataFrame:
    """One audited run per hour of a range, in one pass; returns the rows appended."""
    ws = open_workspace(spark, data_dir, "backfill")
    result = periods.backfill_hourly(spark, ws.data.detections(), ws.target, ws.audit, from_ts, to_ts,
                                     base_run_id)
    return ws.target.read().where(F.col(S.RUN_ID).between(min(result.run_ids, default=0),
                                                          max(result.run_ids, default=-1)))


def catch_up_trailing_runs(spark: SparkSession, data_dir: str, last_end="2025-03-09 00:00:00",
                           as_of="2025-03-10 00:00:00", frequency_minutes: int = 60,
                           first_run_id: int | None = None) -> DataFrame:
    """Trailing runs from last_end until as_of, in one pass; returns the rows appended."""
    ws = open_workspace(spark, data_dir, "catch-up")
    result = periods.catch_up_trailing(spark, ws.data.detections(), ws.target, ws.audit, last_end,
                                       as_of, frequency_minutes, first_run_id, STANDARD_RULES)
    return ws.target.read().where(F.col(S.RUN_ID).between(min(result.run_ids, default=0),
                                                          max(result.run_ids, default=-1)))
