"""Text helpers shared by the corpus operators: words, ASCII lower case, staging.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import new_run_folder


def split_words(text: Column) -> Column:
    """The words of a text, in order, as an array of strings.

    Turning all white space into spaces first lets the split look for one
    plain character, which is several times quicker than a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body's result for a value that is worked out once.

    A lambda that names an outer column may work it out again for every element,
    as the planner is free to put the column's definition in its place. Bound
    values are safe from that.
    """
    return F.get(F.transform(F.array(value), body), 0)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not have yet, for a working column."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def staged(df: DataFrame, label: str) -> DataFrame:
    """The table written to the session's shared folder and read back.

    It cuts the lineage: later jobs read the files instead of computing the
    rows again, also after an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs of tables made inside leave no shuffle files behind.

    For a chain of jobs that each write their result, so that nothing reads a
    shuffle again. Without it the files stay until the session's next clean-up,
    and those of the whole chain add up on the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
