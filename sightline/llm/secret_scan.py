"""Secrets in texts: fixed patterns, and strings too random to be words.

Three patterns find secrets by their form: a value assigned to a name such as
``token``, an access key id, and a long hexadecimal number. A fourth search
finds secrets of any form by their randomness. It takes strings of letters,
digits and ``+ / _ -`` that are at least a window long, moves the window over
them and works out the Shannon entropy of the characters inside. Moving on by
one character changes two counts, so each step only corrects the sum. A string
holds a secret from the first window to the last whose entropy reaches the
least value for its class of characters: fewer different digits than letters
exist, so random ones have less entropy. Strings on the allow-list are passed
over by this search; the fixed patterns do not look at it.

Only DataFrame expressions on the row itself are used: no shuffle. A null or
empty text has no secrets. Repeated rows get the same result each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import bind

#: Fixed patterns by kind, each with the group whose length counts and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
KINDS = (*PATTERNS, "entropy")

#: Characters of the strings whose entropy is looked at, from + (43) to z (122).
TOKEN = "[A-Za-z0-9+/_-]"
FIRST, LAST = ord("+"), ord("z")

#: Prefix sums are worked out in slices of this many numbers.
SLICE = 1000


@dataclass(frozen=True)
class EntropyRules:
    """Window, least bits per character by class, and harmless strings (patterns found anywhere in them)."""

    window: int = 20
    hex_bits: float = 3.0
    mixed_bits: float = 3.8
    allowed: tuple[str, ...] = (
        "^[0-9]+$",  # plain numbers
        "^[^0-9]+$",  # words, and words joined by marks
        "(?i)example|placeholder|changeme|dummy|sample",
        "(?i)abcdefgh|12345678",
        r"(.)\1{7}",
    )


def _ends(lengths: Column) -> Column:
    """The running sums of an array of numbers.

    Sums are appended one by one, which copies the list so far each time; slices
    keep that short for long arrays.
    """
    def running(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<long>"),
                           lambda acc, x: F.array_append(acc, F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x))

    def joined(parts: Column) -> Column:
        totals = running(F.transform(parts, lambda p: F.element_at(p, -1)))
        return bind(totals, lambda t: F.flatten(F.transform(
            parts, lambda p, i: F.transform(p, lambda x: x + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(SLICE))
    return bind(F.transform(starts, lambda s: running(F.slice(lengths, s, SLICE))), joined)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that do not overlap: an array of (start, end, match, part).

    start and end count characters from 0, end excluded; part is the text of the group.
    """
    found = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("parts"))

    def placed(x: Column) -> Column:
        lengths = F.transform(x["all"], lambda m, i: (F.char_length(F.get(x["gaps"], i)) + F.char_length(m)).cast("long"))
        return bind(bind(lengths, _ends), lambda ends: F.transform(x["all"], lambda m, i: F.struct(
            (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"),
            m.alias("match"), F.get(x["parts"], i).alias("part"))))

    return F.when(text.rlike(pattern), bind(found, placed))


def _spans(found: Column, kind: str, keep: Callable[[Column], Column]) -> Column:
    """The matches to keep as an array of (start, kind, end), the kind by its place in KINDS."""
    spans = F.transform(F.filter(found, keep), lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))
    return F.coalesce(spans, F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda x: F.char_length(x["part"]) >= length


def dense_span(string: Column, window: int, bits: Column) -> Column:
    """(first, last): where the first window with so many bits per character starts, and the last one ends.

    Both are null if there is none. The entropy of a window is log2(window) less
    the mean of log2(count) over its characters, so only the sum of
    count * log2(count) is kept up to date.
    """
    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def search(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.get(codes, i - window)
            more = F.get(acc["counts"], enters)
            fewer = F.get(acc["counts"], leaves) + (enters == leaves).cast("int")
            total = (acc["total"] + weight(more + 1) - weight(more)
                     + F.coalesce(weight(fewer - 1) - weight(fewer), F.lit(0.0)))
            counts = F.transform(acc["counts"], lambda c, k: c + (k == enters).cast("int")
                                 - F.coalesce((k == leaves).cast("int"), F.lit(0)))
            return F.struct(counts.alias("counts"), total.alias("total"), acc["first"].alias("first"),
                            acc["last"].alias("last"), i.alias("at"))

        def noted(acc: Column) -> Column:
            dense = (acc["at"] >= window - 1) & (F.lit(window).cast("double") * (F.log2(F.lit(float(window))) - bits)
                                                 >= acc["total"] - 1e-9)
            return F.struct(
                acc["counts"].alias("counts"), acc["total"].alias("total"),
                F.when(acc["first"].isNull() & dense, acc["at"] - window + 1).otherwise(acc["first"]).alias("first"),
                F.when(dense, acc["at"] + 1).otherwise(acc["last"]).alias("last"), acc["at"].alias("at"))

        none = F.lit(None).cast("int")
        start = F.struct(F.array_repeat(F.lit(0), LAST - FIRST + 1).alias("counts"), F.lit(0.0).alias("total"),
                         none.alias("first"), none.alias("last"), F.lit(-1).alias("at"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, lambda acc, i: bind(step(acc, i), noted),
                           lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last")))

    return bind(F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST), search)


def _random_strings(text: Column, rules: EntropyRules) -> Column:
    """Spans of strings whose entropy is high for their class of characters."""
    pattern = f"(?<!{TOKEN}){TOKEN}{{{rules.window},}}"

    def harmless(x: Column) -> Column:
        return F.lit(False) if not rules.allowed else F.greatest(*[x["match"].rlike(p) for p in rules.allowed], F.lit(False))

    def dense(x: Column) -> Column:
        bits = F.when(x["match"].rlike("^[0-9A-Fa-f]+$"), rules.hex_bits).otherwise(rules.mixed_bits)
        return bind(dense_span(x["match"], rules.window, bits), lambda d: F.struct(
            (x["start"] + d["first"]).alias("start"), (x["start"] + d["last"]).alias("end")))

    candidates = F.filter(find_all(text, pattern), lambda x: ~harmless(x))
    return _spans(F.transform(candidates, dense), "entropy", lambda x: x["start"].isNotNull())


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", rules: EntropyRules = EntropyRules()
                 ) -> DataFrame:
    """The table with the secrets of a text column: an array of (kind, start, end).

    Secrets are in order of their start, then of KINDS; a column called ``name``
    is replaced. start and end count characters from 0, end excluded. Kinds may
    overlap: the value of an assignment is often a hexadecimal number as well.
    """
    body = F.col(text)
    spans = [_spans(find_all(body, pattern, group), kind, _at_least(least))
             for kind, (pattern, group, least) in PATTERNS.items()]
    ordered = F.array_sort(F.concat(*spans, _random_strings(body, rules)))
    kinds = F.array(*map(F.lit, KINDS))
    return docs.withColumn(name, F.transform(ordered, lambda x: F.struct(
        F.get(kinds, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))


def written(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
