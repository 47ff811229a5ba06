"""The job's two output tables: the enriched target and the run audit.

The target is a Parquet dataset partitioned by run id (``watchdog_id``):
appends add a partition, reading one run prunes to its folder, and a retried
run replaces exactly its own partition.  The audit table is a small Parquet
table with one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.session import fix_snapshot


class SchemaMismatch(ValueError):
    """Rows do not have the target's column names and types."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def nothing_stored(error: AnalysisException) -> bool:
    """True if a read failed because the folder is missing or has no files; other failures are real ones."""
    return (error.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        if nothing_stored(exc):
            return None
        raise


class TargetTable:
    """Append-only enriched target, one partition per run id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: T.StructType | None = None

    def schema(self) -> T.StructType | None:
        """Column names and types of the stored rows, or None if the table is missing."""
        if self._known is not None:
            return self._known
        found = _existing_schema(self.spark, self.path)
        if found is None:
            return None
        # The run id is a folder name, so its inferred type says nothing; the
        # writer always stores it as bigint.
        data = [f for f in found.fields if f.name != S.RUN_ID]
        self._known = T.StructType(data + [T.StructField(S.RUN_ID, T.LongType())])
        return self._known

    def _wrote(self, rows: DataFrame) -> None:
        if self._known is None:
            self._known = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])

    def exists(self) -> bool:
        return self.schema() is not None

    def check_compatible(self, rows: DataFrame) -> None:
        """Raise SchemaMismatch unless rows have the target's names, order and types."""
        expected = self.schema()
        if expected is None:
            return
        if _describe(rows.schema) != _describe(expected):
            raise SchemaMismatch(
                f"rows {_describe(rows.schema)} do not match target {_describe(expected)}"
            )

    def read(self) -> DataFrame:
        """All target rows, typed as the target (empty if the table is missing)."""
        stored = self.schema()
        if stored is None:
            return self.spark.createDataFrame([], S.TARGET)
        try:
            return self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException as exc:
            if not nothing_stored(exc):
                raise
            # Only empty writes so far: the folder was never created.
            return self.spark.createDataFrame([], stored)

    def read_runs(self, run_ids: list[int]) -> DataFrame:
        """Rows of the given runs, reading only their folders.

        A run that loaded no rows has no folder; then the whole table is
        read with a filter on the run id instead.
        """
        ids = [int(i) for i in run_ids]
        stored = self.schema()
        if stored is None or not ids:
            return self.read().where(F.col(S.RUN_ID).isin(ids))
        folders = [f"{self.path}/{S.RUN_ID}={i}" for i in ids]
        try:
            return self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        except AnalysisException as exc:
            if not nothing_stored(exc):
                raise
            return self.read().where(F.col(S.RUN_ID).isin(ids))

    def row_counts(self, run_ids: list[int]) -> dict[int, int]:
        """How many rows each of these runs has in the table, without runs that have none."""
        if not run_ids or not self.exists():
            return {}
        wanted = {int(i) for i in run_ids}
        found = self.read().where(F.col(S.RUN_ID).between(min(wanted), max(wanted))).groupBy(S.RUN_ID).count()
        return {int(r[0]): int(r[1]) for r in found.collect() if r[0] in wanted}

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if missing; refuse rows of another shape."""
        self.check_compatible(rows)
        rows.write.mode("append").partitionBy(S.RUN_ID).parquet(self.path)
        self._wrote(rows)

    def replace_run(self, rows: DataFrame, run_id: int) -> None:
        """Replace one run's rows with these (which may be none); other runs stay untouched."""
        self.check_compatible(rows)
        if not self.exists():
            self.append(rows)
            return
        part = rows.where(F.col(S.RUN_ID) == F.lit(int(run_id))).drop(S.RUN_ID)
        part.write.mode("overwrite").parquet(f"{self.path}/{S.RUN_ID}={int(run_id)}")
        self._wrote(rows)

    def replace_runs(self, rows: DataFrame) -> None:
        """Replace the partitions of the run ids present in rows (dynamic overwrite).

        Rows are dealt out by run id first, so a run's rows lie in few files;
        adaptive execution shares a run with many rows among tasks.
        """
        self.check_compatible(rows)
        (rows.hint("rebalance", S.RUN_ID)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(S.RUN_ID).parquet(self.path))
        self._wrote(rows)


class AuditTable:
    """One row per run: id, time, rows kept, duration and host figures."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return _existing_schema(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], S.AUDIT)
        return self.spark.read.schema(S.AUDIT).parquet(self.path)

    def next_id(self) -> int:
        """Largest id plus one (1 for an empty table); safe for a single writer only."""
        top = self.read().agg(F.max("id")).first()[0]
        return int(top or 0) + 1

    def row_counts(self, run_ids: list[int]) -> dict[int, int]:
        """The audited row count of those of these runs that have an audit row."""
        if not run_ids:
            return {}
        wanted = {int(i) for i in run_ids}
        found = self.read().where(F.col("id").between(min(wanted), max(wanted))).groupBy("id").agg(F.max("rows"))
        return {int(r[0]): int(r[1] or 0) for r in found.collect() if r[0] in wanted}

    def ids_present(self, run_ids: list[int]) -> set[int]:
        """Which of these run ids already have an audit row."""
        return set(self.row_counts(run_ids))

    def append_rows(self, rows: DataFrame) -> None:
        """Append audit rows computed by Spark (creates the table if missing)."""
        rows.select([F.col(f.name).cast(f.dataType) for f in S.AUDIT.fields]) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def put_rows(self, rows: DataFrame) -> None:
        """Add audit rows in place of those with the same ids.

        The table, a row per run, is written anew; its new rows are fixed in the
        shared folder before the old files go.
        """
        fresh = rows.select([F.col(f.name).cast(f.dataType) for f in S.AUDIT.fields])
        others = self.read().join(fresh.select("id"), "id", "left_anti").select(*S.AUDIT.names)
        fix_snapshot(others.unionByName(fresh), "checkpoint").coalesce(1).write.mode("overwrite").parquet(self.path)

    def append(self, run_id: int, ts: dt.datetime, rows: int, duration_sec: float,
               cpu_percent: float | None = None, memory_mb: float | None = None) -> None:
        """Append one run's audit row: ts cut to the second, duration to one decimal."""
        record = (
            int(run_id),
            ts.replace(microsecond=0),
            int(rows),
            round(float(duration_sec), 1),
            None if cpu_percent is None else float(cpu_percent),
            None if memory_mb is None else float(memory_mb),
        )
        self.append_rows(self.spark.createDataFrame([record], S.AUDIT))

    def seed_from(self, rows: DataFrame) -> None:
        """Start this table with existing audit rows, typed as the audit table."""
        self.append_rows(rows)
