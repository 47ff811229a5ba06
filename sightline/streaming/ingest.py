"""The text export ingested as a stream.

Each micro-batch is validated exactly like the batch ingest: accepted rows
are typed and appended to the detections table, rejected rows go unchanged
with their reason to the quarantine table.  Both writes land in a folder
named after the micro-batch id, so a batch replayed after a failure
overwrites its own output: with the source offsets in the checkpoint, a
restart neither repeats nor loses a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sightline import schema as S
from sightline.plans.ingest import REASON, accepted_rows, rejected_rows, validate_export
from sightline.streaming.periods import StreamPaths, overwrite_batch, read_batches, start_query


@dataclass
class IngestPaths(StreamPaths):
    """Checkpoint, typed output and quarantine of the streaming ingest."""

    quarantine: str


def stream_ingest(spark: SparkSession, text_stream: DataFrame, paths: IngestPaths,
                  trigger: dict | None = None):
    """Start the ingest; returns the StreamingQuery."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_export(batch).persist()
        try:
            overwrite_batch(accepted_rows(validated), paths.output, batch_id)
            overwrite_batch(rejected_rows(validated), paths.quarantine, batch_id)
        finally:
            validated.unpersist()

    return start_query(text_stream.writeStream.foreachBatch(per_batch), paths,
                  trigger or {"availableNow": True})


def ingested_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Typed rows written so far, as the detections table."""
    return read_batches(spark, paths.output, S.DETECTIONS)


def quarantined_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rejected rows written so far, unchanged, with their reason."""
    schema = S.DETECTION_EXPORT.add(REASON, "string")
    return read_batches(spark, paths.quarantine, schema)
