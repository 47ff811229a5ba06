"""Near-duplicate groups by SimHash, with multi-index hashing for the search.

Each text gets a 64-bit fingerprint: a bit is set if more than half of the
text's word shingles have it set in their hash. Two fingerprints link when at
most ``distance`` bits differ. The 64 bits are cut into segments, and each
segment has a radius such that any two linked fingerprints differ by no more
than that radius in at least one segment. So every fingerprint looks up, for
each segment, all values within the radius (a small Hamming ball) in the table
of segment values, and each match is verified on all 64 bits.

Equal fingerprints are one entry throughout, so groups of copies cost no
pairs, however large. Null and empty texts have fingerprint 0 and link like
any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sightline.llm.components import connected_components
from sightline.llm.text import free_name, lower_ascii, split_words, staged

BITS = 64


def add_simhash(df: DataFrame, text: str, name: str, shingle: int = 4) -> DataFrame:
    """The table with the SimHash of a text column, a long of 64 bits.

    Shingles are ``shingle`` words in a row of the text with A-Z in lower case;
    a shorter text is one shingle. Repeated shingles count each time.
    """
    words = free_name(df, "words")
    w = F.col(words)
    count = F.greatest(F.size(w) - (shingle - 1), F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), count),
                         lambda i: F.xxhash64(F.array_join(F.slice(w, i, shingle), " ")))
    hashes = F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<bigint>"))
    return (df.withColumn(words, split_words(lower_ascii(F.col(text))))
            .withColumn(name, _majority_bits(hashes)).drop(words))


@F.pandas_udf(LongType())
def _majority_bits(hashes: pd.Series) -> pd.Series:
    def majority(own: np.ndarray) -> int:
        counts = np.zeros(BITS, dtype=np.int64)
        for start in range(0, len(own), 65536):
            octets = np.ascontiguousarray(own[start:start + 65536], dtype="<i8").view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * counts > len(own), bitorder="little").view("<i8")[0])

    return pd.Series([majority(own) for own in hashes], dtype="int64")


def segment_radii(distance: int, segments: int) -> list[int]:
    """Radius of each segment, -1 for one that needs no search.

    The radii plus one sum to distance + 1: two fingerprints beyond every radius
    differ in more than ``distance`` bits.
    """
    share, rest = divmod(distance + 1, segments)
    return [share - (0 if i < rest else 1) for i in range(segments)]


def _segments(fingerprint: Column, segments: int) -> list[tuple[Column, int]]:
    """Value and width of each segment."""
    bounds = [BITS * i // segments for i in range(segments + 1)]
    return [(F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low)
            for low, high in zip(bounds, bounds[1:])]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def linked_fingerprints(distinct: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``distance`` bits apart, a below b."""
    radii = segment_radii(distance, segments)
    fingerprint = F.col("fingerprint")
    parts = [(i, value, width) for i, (value, width) in enumerate(_segments(fingerprint, segments)) if radii[i] >= 0]

    def entry(i: int, value: Column) -> Column:
        return F.struct(F.lit(i).alias("segment"), value.alias("value"))

    def ball(i: int, value: Column, width: int) -> Column:
        masks = F.array(*[F.lit(mask).cast("long") for mask in _ball(width, radii[i])])
        return F.transform(masks, lambda mask: entry(i, value.bitwiseXOR(mask)))

    table = distinct.select(fingerprint.alias("b"), F.inline(F.array(*[entry(i, value) for i, value, _ in parts])))
    probes = distinct.select(fingerprint.alias("a"), F.inline(F.concat(*[ball(*part) for part in parts])))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (probes.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                          distance: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) for each row; component_id is the group's smallest key."""
    prints = staged(add_simhash(docs.select(key, text), text, "fingerprint", shingle)
                    .select(F.col(key).alias("key"), "fingerprint"), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = staged(labelled.join(smallest, "component").select("fingerprint", "component_id"), "simhash-labels")
    return prints.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
