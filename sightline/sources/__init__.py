"""Readers and writers: Parquet, CSV and JDBC detections; target and audit tables."""

from sightline.sources.files import DataDir, read_detections, read_export, read_parquet
from sightline.sources.jdbc import (
    JdbcAuditTable,
    JdbcTargetTable,
    append_jdbc,
    read_detections_jdbc,
    time_slices,
)
from sightline.sources.tables import AuditTable, SchemaMismatch, TargetTable

__all__ = [
    "AuditTable",
    "JdbcAuditTable",
    "JdbcTargetTable",
    "DataDir",
    "SchemaMismatch",
    "TargetTable",
    "append_jdbc",
    "read_detections",
    "read_detections_jdbc",
    "read_export",
    "read_parquet",
    "time_slices",
]
