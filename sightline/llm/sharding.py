"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring
table to keep, and when a shard is appended, the only rows that move are those
that the new shard takes over, an even share from each old one.

Rows with equal keys, null keys among them, share a shard. Rows are never
dropped or merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.text import free_name

#: Multiplier of the linear congruential generator that the method steps with.
STEP = np.uint64(2862933555777941757)


def jump_buckets(keys: np.ndarray, shards: int) -> np.ndarray:
    """The bucket, from 0 to shards - 1, of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    bucket = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))
    while len(live):
        bucket[live] = ahead[live]
        state[live] = state[live] * STEP + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[live] = ((bucket[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        live = live[ahead[live] < shards]
    return bucket


def jump_shard(key_hash: Column, shards: int) -> Column:
    """The shard of each row from a well-mixed 64-bit hash of its key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_buckets(keys.to_numpy(), shards))

    return place(key_hash)


def assign_shards(df: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """The table with ``shard``, and ``grown_shard`` for one more shard."""
    return df.withColumns({
        "shard": jump_shard(F.xxhash64(*keys), shards),
        "grown_shard": jump_shard(F.xxhash64(*keys), shards + 1),
    })


def number_slots(df: DataFrame, shard: str = "shard", blocks: int = 512) -> DataFrame:
    """The table with ``slot``, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered in blocks, by a hash of the row, and each block starts
    where the blocks before it end, so no task holds a whole shard. The table
    of block starts has at most one row per shard and block; it is broadcast.
    """
    block, before = free_name(df, "block"), free_name(df, "before")
    rows = df.withColumn(block, F.pmod(F.xxhash64(*df.columns), F.lit(blocks)))
    earlier = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, block).count().select(
        shard, block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    own = Window.partitionBy(shard, block).orderBy(*df.columns)
    rows = rows.withColumn("slot", F.row_number().over(own).cast("long") - 1)
    return (rows.join(F.broadcast(starts), [shard, block])
            .withColumn("slot", F.col("slot") + F.col(before)).select(*df.columns, "slot"))


def write_shards(df: DataFrame, keys: Sequence[str], shards: int, path: str) -> None:
    """Write the table as Parquet, one ``shard=N`` folder for each shard."""
    assign_shards(df, keys, shards).drop("grown_shard").write.partitionBy("shard").parquet(path)
