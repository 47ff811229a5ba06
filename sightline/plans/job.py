"""One run of the detections job over one time window.

extract -> enrich -> filter -> audit -> append:

1. keep the window's rows (the time predicate reaches the scan) and fix them
   once (a checkpoint in the shared folder by default), so that all later
   steps see the same rows even if executors are lost or a live source
   changes in between;
2. stop if a window row has no rssi, before anything is written;
3. attach per-transmitter metrics and the address digit;
4. keep the rows passing the rules (all of them in a dry run);
5. append the audit row, then the rows under the run id.

The audit row is written before the load, so a failed load leaves an audit
row whose count the target does not match; ``reconcile_run_audit`` finds
such runs, and ``rerun`` repairs one without duplicating it.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.operators.enrich import enrich
from sightline.operators.normalize import typed_source
from sightline.operators.rules import STANDARD_RULES, apply_rules, check_rules, enriched_kinds, rule_conditions
from sightline.operators.window import require_rssi, resolve_window, time_range
from sightline.session import fix_snapshot
from sightline.sources.tables import AuditTable, TargetTable

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    run_id: int
    rows: int
    start: dt.datetime
    end: dt.datetime
    target: TargetTable
    audit: AuditTable
    audited: bool

    def loaded(self) -> DataFrame:
        """The rows this run left in the target."""
        return self.target.read_runs([self.run_id])


def prepare(window_rows: DataFrame, rules=STANDARD_RULES, dry_run: bool = False) -> DataFrame:
    """Kept, enriched rows of one window (lazy); raises on a null rssi or an invalid rule."""
    require_rssi(window_rows)
    enriched = enrich(window_rows)
    if not dry_run:
        rule_conditions(rules, enriched.schema)
    return apply_rules(enriched, rules, dry_run=dry_run)


def run_window_job(spark: SparkSession, source: DataFrame, target: TargetTable, audit: AuditTable,
                   start_ts=None, end_ts=None, frequency_minutes=None, as_of=None,
                   rules=STANDARD_RULES, dry_run: bool = False, run_id: int | None = None,
                   replace: bool = False, audit_ts: dt.datetime | None = None,
                   cpu_percent: float | None = None, memory_mb: float | None = None, snapshot: str = "checkpoint") -> RunResult:
    """Run the job over one window and write its audit row and rows.

    Give start_ts and end_ts, or frequency_minutes (with as_of, else the
    clock is read once).  ``dry_run`` keeps every enriched row: the rules are
    neither checked nor applied, yet the run is still audited and loaded.
    With ``replace`` the run id's former rows are replaced instead of added
    to, and an audit row is written only if the id has none.

    ``snapshot`` fixes the window's rows before they are looked at: "checkpoint"
    writes them to the shared checkpoint folder (survives lost executors and a
    changing source), "persist" caches them (cheaper; a lost block is
    recomputed from the source, which must then be unchanged).
    """
    started = time.monotonic()
    start, end = resolve_window(start_ts, end_ts, frequency_minutes, as_of)
    source = typed_source(source)
    if not dry_run:
        check_rules(rules, enriched_kinds(source.schema))
    window_rows = fix_snapshot(time_range(source, start, end), snapshot)
    kept = prepare(window_rows, rules, dry_run)
    if run_id is None:
        run_id = audit.next_id()
    out = kept.withColumn(S.RUN_ID, F.lit(int(run_id)).cast("bigint"))
    target.check_compatible(out)

    # Kept for the count and the load; what is lost is worked out again from the fixed rows.
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = out.count()
        duration = time.monotonic() - started
        write_audit = not (replace and audit.ids_present([run_id]))
        if write_audit:
            audit.append(run_id, audit_ts or dt.datetime.now(), n, duration, cpu_percent, memory_mb)
        log.info("run %s: window %s..%s kept %d rows", run_id, start, end, n)
        if replace:
            target.replace_run(out, run_id)
        else:
            target.append(out)
    finally:
        out.unpersist()
        window_rows.unpersist()
    return RunResult(run_id, n, start, end, target, audit, write_audit)
