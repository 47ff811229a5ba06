"""sightline: detections ETL on Spark.

Turns raw wireless detections (a receiver heard a transmitter at some signal
strength) into analysis-ready tables: window the source, attach
per-transmitter metrics to every detection, filter with declarative rules,
audit each run and append the kept rows to a target table, in batch, period
by period over history, or on a stream.
"""

from sightline.operators.enrich import enrich, transmitter_metrics
from sightline.operators.funnel import rule_funnel
from sightline.operators.normalize import normalize_detections
from sightline.operators.rules import STANDARD_RULES, Rule, RuleError, apply_rules
from sightline.operators.window import NullRssiError, time_range, trailing_window
from sightline.plans.job import run_window_job
from sightline.session import apply_recommended_conf
from sightline.sources import (
    AuditTable,
    JdbcAuditTable,
    JdbcTargetTable,
    SchemaMismatch,
    TargetTable,
    read_detections,
    read_detections_jdbc,
    read_export,
)

__version__ = "0.1.0"

__all__ = [
    "AuditTable",
    "JdbcAuditTable",
    "JdbcTargetTable",
    "NullRssiError",
    "Rule",
    "RuleError",
    "STANDARD_RULES",
    "SchemaMismatch",
    "TargetTable",
    "apply_recommended_conf",
    "apply_rules",
    "enrich",
    "normalize_detections",
    "read_detections",
    "read_detections_jdbc",
    "read_export",
    "rule_funnel",
    "run_window_job",
    "time_range",
    "trailing_window",
    "transmitter_metrics",
]
