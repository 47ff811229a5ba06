"""Spelling variants: words that differ by one letter, each led to its common form.

Words are dealt out in blocks by their length and by how many of their letters
fall into each of a few classes. One inserted, deleted or replaced letter moves
a word to the same block or to one of a few blocks beside it, so only those are
compared. For two blocks, a product of their words' letter counts gives the
squared distances of all pairs at once. One edit changes it by two at most;
pairs that are further apart leave, and the letters of the others decide.

Blocks hold a bounded number of words; larger ones are cut, and all cuts are
compared. Of each comparison only one row a word goes on: how many words are
near it, and the most common of them.

Words that are null are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import lower_ascii, staged

#: Classes of letters that blocks are told apart by.
CLASSES = 6
#: Counts kept of each word; letters with equal code points modulo this are counted together.
COUNTS = 32
#: Words in one cut of a block, about.
BLOCK = 2000
#: Letters of words that a task holds together, about.
LETTERS = 500_000


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of a text, with A-Z in lower case; null for a null text."""
    return F.regexp_extract_all(lower_ascii(text), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _classes(word: Column) -> Column:
    """How many letters of a word fall into each class."""
    classes = F.transform(F.split(word, ""), lambda c: F.ascii(c) % CLASSES)
    return F.array(*[(F.size(classes) - F.size(F.array_remove(classes, k))).cast("short") for k in range(CLASSES)])


def _blocks_beside(block: Column) -> Column:
    """The block itself and those that one edit can lead to, each pair of blocks from one side only."""
    def moved(more: int, fewer: int | None) -> Column:
        return F.transform(block, lambda n, i: (n + (i == more).cast("short") - (i == (-1 if fewer is None else fewer))
                                                .cast("short")).cast("short"))

    longer = [moved(k, None) for k in range(CLASSES)]
    replaced = [moved(k, j) for k in range(CLASSES) for j in range(k + 1, CLASSES)]
    return F.filter(F.array(block, *longer, *replaced), lambda b: F.array_min(b) >= 0)


class _Words:
    """Words of several blocks with their letters, letter counts and number of occurrences.

    ``texts`` holds each block's words one after the other; all words of a block have one length.
    """

    def __init__(self, texts: list[str], sizes: np.ndarray, occurrences: np.ndarray):
        flat = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        self.ends = np.append(0, np.cumsum(sizes))
        self.occurrences = occurrences
        self.lengths = np.repeat([len(t) // n for t, n in zip(texts, sizes)], sizes)
        total = len(self.lengths)
        places = np.repeat(np.arange(total) * COUNTS, self.lengths) + flat % COUNTS
        self.bags = np.bincount(places, minlength=total * COUNTS).reshape(-1, COUNTS).astype(np.float32)
        self.squares = (self.bags**2).sum(axis=1)
        filled = np.arange(self.lengths.max()) < self.lengths[:, None]
        self.from_start, self.from_end = np.zeros((2, *filled.shape), dtype=np.uint32)
        self.from_start[filled] = flat
        self.from_end[filled[:, ::-1]] = flat

    def near(self, block: int, other: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs of words of two blocks whose letter counts are at most two apart, squared."""
        one, two = (slice(self.ends[b], self.ends[b + 1]) for b in (block, other))
        distances = self.bags[one] @ self.bags[two].T
        distances *= -2
        distances += self.squares[one, None]
        distances += self.squares[two]
        a, b = np.divmod(np.flatnonzero(distances <= 2), two.stop - two.start)
        return a + one.start, b + two.start

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words differ by exactly one edit; each ``b`` is as long as its ``a`` or one letter longer.

        What is equal from the start and from the end must cover all letters of the
        shorter word, or all but the replaced one.
        """
        before, after = (np.logical_and.accumulate(m[a] == m[b], axis=1).sum(axis=1)
                         for m in (self.from_start, self.from_end[:, ::-1]))
        same_length = self.lengths[a] == self.lengths[b]
        return np.where(same_length, before + after == self.lengths[a] - 1, before + after >= self.lengths[a])

    def spelled(self, places: np.ndarray) -> list[str]:
        return [row[:n].tobytes().decode("utf-32-le") for row, n in zip(self.from_start[places], self.lengths[places])]


def _best_near(words: _Words, own: np.ndarray, near: np.ndarray) -> Iterator[tuple]:
    """For each word with near words: their number, and the most common of them."""
    best: dict[int, tuple] = {}
    for place, count, form in zip(own.tolist(), words.occurrences[near].tolist(), words.spelled(near)):
        number, less, first = best.get(place, (0, 0, ""))
        best[place] = number + 1, *min((less, first), (-count, form))
    for word, (number, less, form) in zip(words.spelled(np.array(list(best), dtype=np.int64)), best.values()):
        yield word, number, form, -less


def _slices(letters: np.ndarray) -> Iterator[slice]:
    """Consecutive rows with about LETTERS letters in all, one row at least."""
    ends, start = np.cumsum(letters), 0
    while start < len(letters):
        stop = max(start + 1, int(np.searchsorted(ends, LETTERS + (ends[start - 1] if start else 0), side="right")))
        yield slice(start, stop)
        start = stop


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every pair of blocks (words, counts, same, other_words, other_counts)."""
    for batch in batches:
        texts = [batch.column(c) for c in ("words", "other_words")]
        same = batch.column("same").to_numpy(zero_copy_only=False)
        for own in _slices(sum(pc.binary_length(t).to_numpy().astype(np.int64) for t in texts)):
            lists = [batch.column(c)[own.start:own.stop] for c in ("counts", "other_counts")]
            words = _Words([x for t in texts for x in t[own.start:own.stop].to_pylist()], np.concatenate([np.diff(x.offsets.to_numpy()) for x in lists]),
                           np.concatenate([x.flatten().to_numpy() for x in lists]))
            rows = own.stop - own.start
            found = [words.near(i, rows + i) for i in range(rows)]
            both_ways = np.repeat(~same[own], [len(a) for a, _ in found])  # else each pair was found from both sides
            a, b = map(np.concatenate, zip(*found))
            true = words.one_edit(a, b)
            a, b, both_ways = a[true], b[true], both_ways[true]
            best = list(_best_near(words, np.append(a, b[both_ways]), np.append(b, a[both_ways])))
            if best:
                types = (pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*best), types)],
                                                 ["word", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of every word (word, n) that differs by one letter from others.

    form is the most common of them, the first in code-point order of several.
    """
    words = vocabulary.withColumn("block", _classes(F.col("word")))
    sizes = words.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    cut = F.pmod(F.xxhash64("word"), F.col("cuts"))
    blocks = staged(words.join(sizes, "block").groupBy("block", cut.alias("cut")).agg(
        F.collect_list(F.struct("word", "n")).alias("words")).select(
            "block", "cut", F.array_join("words.word", "").alias("words"), F.col("words.n").alias("counts")), "word-blocks")
    beside = blocks.select("words", "counts", "cut", F.col("block").alias("own"),
                           F.explode(_blocks_beside(F.col("block"))).alias("block"))
    pairs = beside.join(blocks.select("block", F.col("cut").alias("other_cut"), F.col("words").alias("other_words"),
                                      F.col("counts").alias("other_counts")), "block")
    itself = F.col("own") == F.col("block")
    pairs = pairs.where(~itself | (F.col("cut") <= F.col("other_cut"))).select(
        "words", "counts", (itself & (F.col("cut") == F.col("other_cut"))).alias("same"), "other_words", "other_counts")
    # Comparing takes long for the size of its rows, so they are dealt out one by one.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pairs.repartition(tasks).mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best")["form"].alias("form"), (-F.col("best")["less"]).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form (word, form): the last one when forms are followed.

    Each turn doubles the steps that are taken. A form is many times as common as
    its word, so there are no circles and chains are short.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                    times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word that is long and common enough.

    ``words`` has a row for each occurrence. A word's form is the most common of
    the words that differ from it by one letter, if it is at least ``times`` as
    common. The root is where the forms lead in the end, or the word itself.
    """
    if min_length < 2 or times < 2:
        raise ValueError("min_length and times must be 2 or more")
    counted = words.where(F.char_length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = staged(counted, "vocabulary")
    rows = vocabulary.join(near_words(vocabulary), "word", "left")
    common = F.col("form_n") >= times * F.col("n")
    rows = staged(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(common, F.col("form")).alias("form"),
                              F.when(common, F.col("form_n")).alias("form_n")), "spellings")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
