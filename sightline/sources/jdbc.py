"""Detections held in a relational database, read and written over JDBC.

A JDBC read is one task unless it is given slices.  The partition-column
option rejects zoneless timestamps, so a window is cut into half-open time
slices passed as ``predicates``: each slice is one task and the database
applies the window itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schema as S
from sightline.functions.text import MONTHS


def _text(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def time_slices(start: dt.datetime, end: dt.datetime, slices: int,
                column: str = '"timestamp"') -> list[str]:
    """WHERE clauses covering [start, end]: half-open slices, the last one closed."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    step = (end - start) / slices
    bounds = [start + step * i for i in range(slices)] + [end]
    clauses = []
    for i in range(slices):
        lo, hi = bounds[i], bounds[i + 1]
        op = "<=" if i == slices - 1 else "<"
        clauses.append(f"{column} >= {{ts '{_text(lo)}'}} AND {column} {op} {{ts '{_text(hi)}'}}")
    return clauses


def text_day_slices(start: dt.datetime, end: dt.datetime, column: str = '"timestamp"') -> list[str]:
    """WHERE clauses for times kept as 'Mon D, YYYY @ ...' text: one for each day of the window.

    Text in that form has no order of its own, so the database picks whole days
    and the window's exact bounds are left to the job.
    """
    clauses = []
    for k in range((end.date() - start.date()).days + 1):
        day = start.date() + dt.timedelta(days=k)
        month = MONTHS[3 * day.month - 3:3 * day.month]
        days = sorted({f"{day.day}", f"{day.day:02d}"})
        clauses.append("(" + " OR ".join(f"LOWER({column}) LIKE '{month} {d}, {day.year} @ %'" for d in days) + ")")
    return clauses


def read_detections_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                         start: dt.datetime | None = None, end: dt.datetime | None = None,
                         slices: int = 1, column: str = '"timestamp"', text_times: bool = False) -> DataFrame:
    """Detections from a database table, optionally only the window [start, end] in slices.

    Column names are lower-cased (databases may fold them either way); values
    keep the types they are stored with, as jobs type their source themselves.
    With ``text_times`` the times are display text, and each day of the window
    is read whole, as one slice.
    """
    props = _jdbc_props(properties)
    if start is not None and end is not None:
        clauses = text_day_slices(start, end, column) if text_times else time_slices(start, end, slices, column)
        raw = spark.read.jdbc(url, table, predicates=clauses, properties=props)
    else:
        raw = spark.read.jdbc(url, table, properties=props)
    return with_detection_columns(raw)


def with_detection_columns(raw: DataFrame) -> DataFrame:
    """Columns in lower case, the detection's first and further ones after them; types stay."""
    by_lower = {c.lower(): c for c in raw.columns}
    order = [*S.DETECTIONS.names, *[c for c in by_lower if c not in S.DETECTIONS.names]]
    return raw.select([F.col(by_lower[c]).alias(c) for c in order])


def source_time_bounds_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                            column: str = '"timestamp"') -> DataFrame:
    """Earliest and latest time of the whole table, computed by the database."""
    query = f"SELECT MIN({column}) AS min_ts, MAX({column}) AS max_ts FROM {table}"
    return spark.read.jdbc(url, f"({query}) bounds", properties=_jdbc_props(properties))


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict,
                batch_size: int = 10000) -> None:
    """Append rows to a database table, creating it if missing."""
    (rows.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def _jdbc_props(properties: dict) -> dict:
    return {"preferTimestampNTZ": "true", **properties}


#: SQL states and vendor codes by which databases say that a table does not exist.
MISSING_TABLE_STATES = ("42P01", "42S02", "42X05", "S0002")
MISSING_TABLE_CODES = (208, 942)


def is_missing_table(spark: SparkSession, error: Exception) -> bool:
    """True if a database error, or one of its causes, says that the table does not exist."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in MISSING_TABLE_STATES or cause.getErrorCode() in MISSING_TABLE_CODES
        cause = cause.getCause()
    return False


class _JdbcTable:
    """A database table whose rows are replaced by way of a staging table.

    Spark's tasks write to the database each in a transaction of their own, so a
    load that fails half way leaves some of its rows.  Rows therefore go to a
    staging table first.  Once all are there, a single transaction takes out the
    former rows and moves the new ones in.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict):
        self.spark, self.url, self.table, self.properties = spark, url, table, dict(properties)

    def stored_columns(self) -> T.StructType | None:
        """The table's columns as the database names them, or None if it does not exist."""
        try:
            return self.spark.read.jdbc(self.url, self.table, properties=_jdbc_props(self.properties)).schema
        except Exception as exc:
            if is_missing_table(self.spark, exc):
                return None
            raise

    def exists(self) -> bool:
        return self.stored_columns() is not None

    def quoted(self, name: str) -> str:
        """A column name in the quotes of this kind of database."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(name)

    def swap_statements(self, staging: str, columns: list[str], former: str | None) -> list[str]:
        """One transaction: take out the former rows, if any are named, and move the staged ones in."""
        names = ", ".join(map(self.quoted, columns))
        staged = ", ".join(self.quoted(c.lower()) for c in columns)
        insert = f"INSERT INTO {self.table} ({names}) SELECT {staged} FROM {staging}"
        return [insert] if former is None else [f"DELETE FROM {self.table} WHERE {former}", insert]

    def run_statements(self, statements: list[str]) -> None:
        """Run statements in the database as one transaction: all of them take effect, or none."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, str(value))
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for text in statements:
                statement.executeUpdate(text)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def load(self, rows: DataFrame, former: str | None = None) -> None:
        """Add rows, in place of those that ``former`` (a condition; {staging} is the staging table) names."""
        stored = self.stored_columns()
        if stored is None:
            # The first load makes the table, without rows, so that it has its columns and types.
            append_jdbc(rows.limit(0), self.url, self.table, self.properties)
            stored = self.stored_columns()
        staging = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        try:
            append_jdbc(rows, self.url, staging, self.properties)
            where = former and former.format(staging=staging)
            self.run_statements(self.swap_statements(staging, stored.names, where))
        finally:
            self.run_statements([f"DROP TABLE {staging}"])

    def counts(self, key: str, value: str) -> DataFrame:
        """(id, rows) by ``key``, worked out by the database; ``value`` is an aggregate."""
        names = {n.lower(): n for n in self.stored_columns().names}
        column = self.quoted(names[key])
        query = f"SELECT {column} AS run_id, {value} AS run_rows FROM {self.table} GROUP BY {column}"
        found = self.spark.read.jdbc(self.url, f"({query}) runs", properties=_jdbc_props(self.properties))
        return found.toDF("id", "rows")

    def _counts_of(self, run_ids: list[int], key: str, value: str) -> dict[int, int]:
        if not run_ids or not self.exists():
            return {}
        found = self.counts(key, value).where(F.col("id").isin([int(i) for i in run_ids]))
        return {int(r[0]): int(r[1] or 0) for r in found.collect()}


class JdbcTargetTable(_JdbcTable):
    """The enriched target as a database table (columns matched by name, in order)."""

    def schema(self) -> T.StructType | None:
        found = self.stored_columns()
        return found and T.StructType([T.StructField(f.name.lower(), f.dataType) for f in found.fields])

    def check_compatible(self, rows: DataFrame) -> None:
        from sightline.sources.tables import SchemaMismatch

        expected = self.schema()
        if expected is None:
            return
        got = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
        want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
        if got != want:
            raise SchemaMismatch(f"rows {got} do not match target {want}")

    def read(self) -> DataFrame:
        raw = self.spark.read.jdbc(self.url, self.table, properties=_jdbc_props(self.properties))
        return raw.select([F.col(c).alias(c.lower()) for c in raw.columns])

    def read_runs(self, run_ids: list[int]) -> DataFrame:
        return self.read().where(F.col(S.RUN_ID).isin([int(i) for i in run_ids]))

    def row_counts(self, run_ids: list[int]) -> dict[int, int]:
        """How many rows each of these runs has in the table, without runs that have none."""
        return self._counts_of(run_ids, S.RUN_ID, "COUNT(*)")

    def _run_column(self) -> str:
        stored = self.stored_columns()
        return self.quoted({n.lower(): n for n in stored.names}[S.RUN_ID] if stored else S.RUN_ID)

    def append(self, rows: DataFrame) -> None:
        self.check_compatible(rows)
        self.load(rows)

    def replace_run(self, rows: DataFrame, run_id: int) -> None:
        """Replace one run's rows with these (which may be none); other runs stay untouched."""
        self.check_compatible(rows)
        self.load(rows.where(F.col(S.RUN_ID) == F.lit(int(run_id))), f"{self._run_column()} = {int(run_id)}")

    def replace_runs(self, rows: DataFrame) -> None:
        """Replace the rows of all runs that are present in rows."""
        self.check_compatible(rows)
        self.load(rows, f"{self._run_column()} IN (SELECT {self.quoted(S.RUN_ID)} FROM {{staging}})")


class JdbcAuditTable(_JdbcTable):
    """The run audit as a database table."""

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], S.AUDIT)
        raw = self.spark.read.jdbc(self.url, self.table, properties=_jdbc_props(self.properties))
        by_lower = {c.lower(): c for c in raw.columns}
        return raw.select([F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in S.AUDIT.fields])

    def next_id(self) -> int:
        top = self.read().agg(F.max("id")).first()[0]
        return int(top or 0) + 1

    def row_counts(self, run_ids: list[int]) -> dict[int, int]:
        """The audited row count of those of these runs that have an audit row."""
        names = {n.lower(): n for n in (self.stored_columns() or S.AUDIT).names}
        return self._counts_of(run_ids, "id", f"MAX({self.quoted(names['rows'])})")

    def ids_present(self, run_ids: list[int]) -> set[int]:
        return set(self.row_counts(run_ids))

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select([F.col(f.name).cast(f.dataType) for f in S.AUDIT.fields]).coalesce(1)

    def append_rows(self, rows: DataFrame) -> None:
        append_jdbc(self._typed(rows), self.url, self.table, self.properties)

    def put_rows(self, rows: DataFrame) -> None:
        """Add audit rows in place of those with the same ids."""
        stored = self.stored_columns()
        column = self.quoted({n.lower(): n for n in stored.names}["id"] if stored else "id")
        self.load(self._typed(rows), f"{column} IN (SELECT {self.quoted('id')} FROM {{staging}})")

    def append(self, run_id: int, ts: dt.datetime, rows: int, duration_sec: float,
               cpu_percent: float | None = None, memory_mb: float | None = None) -> None:
        record = (int(run_id), ts.replace(microsecond=0), int(rows), round(float(duration_sec), 1),
                  None if cpu_percent is None else float(cpu_percent),
                  None if memory_mb is None else float(memory_mb))
        self.append_rows(self.spark.createDataFrame([record], S.AUDIT))
