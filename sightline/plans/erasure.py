"""Erasing one device from every table that holds its detections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schema as S
from sightline.functions.address import plain_id

TARGET, AUDIT, REPORT = "enriched_detections", "run_audit", "erasures"


def _is_device(address: str) -> Column:
    return F.coalesce(plain_id(S.TRANSMITTER) == plain_id(F.lit(address)), F.lit(False))


def erase_device(spark: SparkSession, sources: dict[str, DataFrame], target: DataFrame, audit: DataFrame, address: str,
                 folder: str) -> DataFrame:
    """Write all tables anew below folder without the device's rows, and report what went.

    ``address`` stands for all its spellings: spaces at either end and the case of
    A-Z do not count.  Each source is written under its name, the target (one
    folder per run) as ``enriched_detections`` and the audit as ``run_audit``, with
    each run's row count lowered by its erased rows, so that complete runs stay
    complete.  The given tables are only read: a call that stopped part way is
    repeated with the same tables and folder, and the new tables take their place
    once it returns.

    The report has table_name, erased, kept and spellings (the ids erased, as stored).
    """
    gone, reports = _is_device(address), []
    for name, rows in {**sources, TARGET: target}.items():
        left = rows.where(~gone)
        if name == TARGET:
            left = left.repartitionByRange(S.RUN_ID, S.TS)
        writer = left.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(S.RUN_ID) if name == TARGET else writer).parquet(f"{folder}/{name}")
        reports.append(rows.groupBy().agg(
            F.lit(name).alias("table_name"), F.count_if(gone).alias("erased"), F.count_if(~gone).alias("kept"),
            F.array_sort(F.collect_set(F.when(gone, F.col(S.TRANSMITTER)))).alias("spellings")))
    erased = target.where(gone).groupBy(F.col(S.RUN_ID).alias("id")).agg(F.count("*").alias("erased"))
    (audit.join(erased, "id", "left").withColumn("rows", F.col("rows") - F.coalesce("erased", F.lit(0)))
     .select(*audit.columns).write.mode("overwrite").parquet(f"{folder}/{AUDIT}"))
    reduce(DataFrame.unionByName, reports).write.mode("overwrite").parquet(f"{folder}/{REPORT}")
    return spark.read.parquet(f"{folder}/{REPORT}")
