"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Each line is judged on its own by three groups of rules:

* punctuation - symbol characters or exclamation marks are many for the
  words of the line;
* navigation - the line is a menu, a row of short entries between bars, or
  one of several short lines in a row none of which ends like a sentence;
* boilerplate - the line is a licence, copyright, cookie or script notice.

Lines that fail are removed. A document is rejected when the kept lines hold
less than ``min_kept_share`` of its characters in words. Before that, two
base limits apply to the whole text: a least number of words, and a greatest
share of words inside repeated three-word windows.

Everything is a DataFrame expression on the row itself: no shuffle, and work
proportional to n log n in a text's words. Null and empty texts have no
words and are rejected. Rows are never merged, so repeated rows come back
repeated, each with the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import bind, free_name, split_words

#: Characters counted as symbols.
SYMBOLS = "[#*$%&|<>]"

#: A short notice under any licence, such as one that names it between these words.
LICENCE = r"\b(under|by) (the|an?) .{0,60}\blicen[cs]e\b"

#: How the last line of a sentence ends, closing marks aside.
SENTENCE_END = "[.!?:;,…]['\"”’»)]*\\s*$"

#: Lower-case wording of lines that belong to a site or a licence, not to the text.
BOILERPLATE = (
    "licensed under", "all rights reserved", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "cookie settings", "use cookies", "accept all cookies",
    "enable javascript", "subscribe to our newsletter", "copyright (c)", "copyright ©",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document verdict."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_shouts_per_word: float = 0.5
    min_menu_bars: int = 2
    max_entry_words: int = 3
    min_entries: int = 4
    min_bars_per_word: float = 0.3
    max_boilerplate_words: int = 60
    min_kept_share: float = 0.6


def count_matches(text: Column, pattern: str) -> Column:
    """How often a one-character pattern occurs in a text."""
    return F.size(F.split(text, pattern)) - 1


def has_boilerplate(lowered: Column) -> Column:
    """True if a lower-case text has any of the boilerplate phrases."""
    return reduce(Column.__or__, (F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE)) | (
        F.contains(lowered, F.lit("licen")) & lowered.rlike(LICENCE))


def without_entry_runs(lines: Column, rules: LineRules) -> Column:
    """The lines without runs of short ones that are menu entries, one to a line."""
    def entry(line: Column) -> Column:
        return (F.size(split_words(line)) <= rules.max_entry_words) & ~line.rlike(SENTENCE_END)

    def outside(entries: Column) -> Column:
        def in_run(i: Column) -> Column:
            around = [reduce(Column.__and__, (F.coalesce(F.get(entries, i + (first + k)), F.lit(False))
                                              for k in range(rules.min_entries)))
                      for first in range(1 - rules.min_entries, 1)]
            return reduce(Column.__or__, around)

        return F.filter(lines, lambda line, i: ~in_run(i))

    return F.when(F.size(lines) >= rules.min_entries, bind(F.transform(lines, entry), outside)).otherwise(lines)


def line_passes(line: Column, rules: LineRules) -> Column:
    """True if a line passes the punctuation, navigation and boilerplate rules."""
    words = F.size(split_words(line))
    bars = count_matches(line, r"\|")
    noisy = count_matches(line, SYMBOLS) - bars > words * rules.max_symbols_per_word
    shouting = count_matches(line, "!") > words * rules.max_shouts_per_word
    menu = (bars >= rules.min_menu_bars) & (bars >= words * rules.min_bars_per_word)
    notice = (words <= rules.max_boilerplate_words) & has_boilerplate(F.lower(line))
    return ~(noisy | (shouting & (words > 2)) | menu | notice)


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more among the words.

    Overlapping windows count their words once. Windows are hashed; the low bits
    of each hash give way to the window's position, so that equal windows stand
    side by side once these numbers are sorted. Full hashes, looked up by
    position, settle whether neighbours are equal.
    """
    def hashed(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def count(windows: Column) -> Column:
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        mask = F.pow(F.lit(2.0), F.length(F.bin(F.size(windows)))).cast("long") - 1
        return F.when(repeats, bind(mask, lambda m: bind(_ranked(windows, m), lambda r: _covered(r, windows, m)))
                      ).otherwise(F.lit(0).cast("long"))

    return bind(bind(words, hashed), count)


def _ranked(windows: Column, mask: Column) -> Column:
    return F.sort_array(F.transform(
        windows, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))


def _covered(ranked: Column, windows: Column, mask: Column) -> Column:
    def same(x: Column, other: Column) -> Column:
        return F.coalesce((x.bitwiseOR(mask) == other.bitwiseOR(mask)) & (
            F.get(windows, x.bitwiseAND(mask).cast("int")) == F.get(windows, other.bitwiseAND(mask).cast("int"))),
            F.lit(False))

    repeated = F.filter(ranked, lambda x, i: same(x, F.get(ranked, i + 1)) | same(x, F.get(ranked, i - 1)))
    positions = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(
        positions, start,
        lambda acc, p: F.struct(p.alias("last"),
                                (acc["covered"] + F.least(F.lit(3), p - acc["last"])).alias("covered")),
        lambda acc: acc["covered"])


def assess_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Every row with its counts, its cleaned text and its verdict.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (long), base_failed and kept (boolean), kept_share (double)
    and clean_text, the lines that passed. Columns of the input with those
    names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "kept_share", "clean_text"]
    others = [docs[c] for c in docs.columns if c.lower() not in added or c == text]
    work = [free_name(docs, n) for n in ("body", "lowered", "words", "lines", "passed")]
    body, lowered, words, lines, passed = work
    rows = docs.select(*others, F.coalesce(F.col(text), F.lit("")).alias(body))
    rows = rows.withColumns({words: split_words(F.col(body)), lowered: F.lower(body)})
    rows = rows.withColumn(lines, F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn(passed, without_entry_runs(F.col(lines), rules))
    # Most texts have neither marks nor notices: all of their other lines pass.
    suspect = F.col(body).rlike(r"[#*$%&|<>!]") | has_boilerplate(F.col(lowered))
    rows = rows.withColumn(passed, F.when(suspect, F.filter(F.col(passed), lambda x: line_passes(x, rules)))
                           .otherwise(F.col(passed)))
    rows = rows.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_matches(F.col(body), SYMBOLS).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.col(words)),
        "clean_text": F.array_join(passed, "\n"),
    })
    all_chars = F.char_length(F.array_join(lines, "\n"))
    rows = rows.withColumn("kept_share", F.when(all_chars > 0, F.char_length("clean_text") / all_chars)
                           .otherwise(F.lit(0.0)))
    rows = rows.withColumn("base_failed", (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    rows = rows.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= rules.min_kept_share))
    return rows.drop(*work)
