"""Readers for detections and their text export.

Every reader applies the declared schema instead of inferring one, so a
file with a drifted column fails loudly instead of changing the job's types,
and the Parquet scan can prune columns and push the time filter down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline import schema as S


def read_parquet(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(table_schema).parquet(path)


def read_detections(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Detections from Parquet, ORC or CSV files, typed as the detections table.

    CSV files carry a header row and the five columns in order; timestamps
    in CSV must already be ISO text (use the export reader for display text).
    ``options`` go to the CSV reader, such as ``nullValue``.
    """
    reader = spark.read.schema(S.DETECTIONS)
    if fmt == "csv":
        return (reader.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
                .options(**options).csv(path))
    return reader.format(fmt).load(path)


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The text export: five string columns exactly as written.

    For CSV the header line is read as data: the export repeats it inside the
    file, so telling it apart belongs to validation, not to the reader.  An
    empty field reads as null, which is what empty text means.
    """
    reader = spark.read.schema(S.DETECTION_EXPORT)
    if fmt == "csv":
        return reader.option("header", False).csv(path)
    return reader.format(fmt).load(path)


class DataDir:
    """The tables of one deployment folder, one ``<name>.parquet`` each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def detections(self) -> DataFrame:
        return read_parquet(self.spark, self.path("detections"), S.DETECTIONS)

    def detection_export(self) -> DataFrame:
        return read_parquet(self.spark, self.path("detection_export"), S.DETECTION_EXPORT)

    def enriched_detections(self) -> DataFrame:
        return read_parquet(self.spark, self.path("enriched_detections"), S.TARGET)

    def run_audit(self) -> DataFrame:
        return read_parquet(self.spark, self.path("run_audit"), S.AUDIT)

    def rule_sets(self) -> DataFrame:
        return read_parquet(self.spark, self.path("rule_sets"), S.RULE_SETS)

    def gateway_feed(self) -> DataFrame:
        """The newer feed, with whatever columns it has."""
        return self.spark.read.parquet(self.path("gateway_feed"))

    def events(self) -> DataFrame:
        return read_parquet(self.spark, self.path("events"), S.EVENTS)


def read_stream(spark: SparkSession, path: str, table_schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file table read as a stream with its declared schema.

    ``path`` is a folder that new files land in, or a single file; a single
    file is watched through a one-name glob over its folder, since the file
    stream source lists folders.
    """
    import os

    reader = spark.readStream.schema(table_schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).load(f"{folder}/{{{name}}}")
    return reader.load(path)
