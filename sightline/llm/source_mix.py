"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the mix over its share
of the input. Each document is repeated a number of times drawn from a Poisson
distribution with that mean, by inverting the distribution at a uniform number
taken from a hash of the document's key and a seed. The draw needs no state,
so a lost task draws the same again. The repeated rows are then dealt out and
sorted by another hash, which mixes all sources throughout the output.

A null source counts as a source of its own. Rows with equal keys are drawn
alike. A source with weight 0 leaves the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.text import free_name, staged


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """Target weights (source, weight): each source's number of documents to a power under 1.

    It gives small sources a larger share than they have, and large ones a smaller.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _uniform(*columns: Column | str) -> Column:
    """A number from 0 up to, but not including, 1 from the columns' hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """(source, rate) with ``cdf``: the chance of at most 0, 1, 2, ... repeats.

    The list ends where the rest has a chance too small to matter. Factorials
    are summed as logarithms, so large rates neither overflow nor vanish.
    """
    upto = Window.partitionBy("source").orderBy("k")
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    terms = rates.withColumn("k", F.explode(F.sequence(F.lit(0), last)))
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    terms = terms.withColumn("term", F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial))
    terms = terms.withColumn("chance", F.sum("term").over(upto))
    return terms.groupBy("source", "rate").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("k", "chance"))), lambda x: x["chance"]).alias("cdf"))


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", key: str = "doc_id",
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """Every document repeated as its source's rate asks, in mixed order.

    ``weights`` has the target weight of each source (source, weight). The mix
    has about ``size`` times as many rows as the input. Added column: ``copy``,
    from 1. An input column of that name is replaced.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("docs"))
    wanted = weights.where("weight > 0").withColumnRenamed("source", "target")
    shares = staged(counts.join(wanted, F.col("source").eqNullSafe(F.col("target"))).drop("target"), "mix-shares")
    total, weight = shares.agg(F.sum("docs"), F.sum("weight")).first()
    plain = docs.drop("copy") if source != "copy" and key != "copy" else docs
    if not total:
        return plain.limit(0).withColumn("copy", F.lit(1))
    everything = docs.count() * size
    rate = F.col("weight") / F.lit(weight) * F.lit(float(everything)) / F.col("docs")
    # Written and read back, so that the planner knows how large the table is and
    # broadcasts it only if it is small.
    tables = staged(poisson_tables(shares.select("source", rate.alias("rate"))), "mix-tables")
    named, cdf, order = (free_name(docs, n) for n in ("mix_source", "cdf", "mix_order"))
    tables = tables.select(F.col("source").alias(named), F.col("cdf").alias(cdf))
    drawn = _uniform(F.col(key), F.lit(seed))
    rows = plain.join(tables, F.col(source).eqNullSafe(F.col(named)))
    repeats, chance = free_name(docs, "repeats"), free_name(docs, "drawn_chance")
    rows = rows.withColumn(chance, drawn)
    rows = rows.withColumn(repeats, F.size(F.filter(cdf, lambda c: c <= F.col(chance))))
    rows = rows.where(F.col(repeats) > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(repeats))))
    rows = rows.withColumn(order, F.xxhash64(F.col(key), F.col("copy"), F.lit(seed + 1)))
    return (rows.select(*plain.columns, "copy", order).repartition(F.col(order))
            .sortWithinPartitions(order).drop(order))
