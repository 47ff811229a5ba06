"""Document fingerprints from closed syncmers.

A text is read as overlapping runs of ``length`` words. A run is an anchor if,
of the shorter runs of ``inner`` words inside it, the one with the smallest
hash stands first or last. Whether a run is an anchor depends on its own words
alone, so a passage has the same anchors wherever it occurs, and an edit
changes only the anchors that overlap it. A fingerprint is a string of all
anchors in text order, repeated ones too, each as ``hash:position`` in words.

Only DataFrame expressions on the row itself are used: no shuffle. A text with
fewer words than a run, or none of whose runs is an anchor, has one anchor, all
of its words; a text without words, or null, has none. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import bind, split_words


def add_fingerprint(df: DataFrame, text: str, name: str, length: int = 6, inner: int = 2) -> DataFrame:
    """The table with the fingerprint of a text column, a string."""
    if not 0 < inner < length:
        raise ValueError("inner must be from 1 to length - 1")
    span = length - inner  # the last inner run starts so many words after the first

    def inner_runs(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (inner - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, inner)]))

    def anchors(p: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            middle = [F.get(p, i + j) for j in range(1, span)]
            last = F.get(p, i + span)
            inside = [F.get(p, i + j) for j in range(inner, span, inner)]
            edge = F.least(first, last) <= F.least(*middle, middle[0]) if middle else F.lit(True)
            return F.when(edge, written(F.hash(first, *inside, last), i))

        return F.array_compact(F.transform(F.slice(p, 1, F.size(p) - span), anchor))

    def written(value: Column, position: Column) -> Column:
        return F.concat(value.cast("string"), F.lit(":"), position.cast("string"))

    def fingerprint(w: Column) -> Column:
        found = F.when(F.size(w) >= length, F.array_join(bind(inner_runs(w), anchors), " ")).otherwise("")
        whole = F.when(F.size(w) > 0, written(F.hash(F.array_join(w, " ")), F.lit(0))).otherwise("")
        return bind(found, lambda marks: F.when(marks != "", marks).otherwise(whole))

    return df.withColumn(name, bind(split_words(F.col(text)), fingerprint))


def _numbered(marks: Column) -> Column:
    """A fingerprint's anchors by hash: (hash, nth, at), where nth counts equal hashes in text order."""
    anchors = F.sort_array(F.transform(F.filter(F.split(marks, " "), lambda x: x != ""), lambda x: F.struct(
        F.substring_index(x, ":", 1).cast("int").alias("hash"), F.substring_index(x, ":", -1).cast("int").alias("at"))))

    def number(own: Column) -> Column:
        places = F.transform(own, lambda x, i: i)
        starts = F.filter(places, lambda i: (i == 0) | (F.get(own, i)["hash"] != F.get(own, i - 1)["hash"]))

        def nth(start: Column, end: Column) -> Column:
            return F.transform(F.sequence(start, end - 1), lambda i: F.struct(
                F.get(own, i)["hash"].alias("hash"), (i - start).alias("nth"), F.get(own, i)["at"].alias("at")))

        return bind(starts, lambda s: F.flatten(F.transform(
            s, lambda start, j: nth(start, F.coalesce(F.get(s, j + 1), F.size(own))))))

    return bind(anchors, number)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much two fingerprints share in the same places, from 0 to 1.

    The first of several equal anchors is matched with the first in the other
    text, the second with the second, and so on. A match counts less the
    further it has moved, in parts of the longer text. The result is twice the
    matches over all anchors. Two empty fingerprints are alike (1), an empty
    and another one are not (0).
    """
    def shared(both: Column) -> Column:
        longest = F.array_max(F.transform(both, lambda x: x["at"])) + 1

        def match(x: Column, i: Column, extent: Column) -> Column:
            after = F.get(both, i + 1)
            same = (x["hash"] == after["hash"]) & (x["nth"] == after["nth"])
            return F.when(same, 1.0 - F.abs(x["at"] - after["at"]) / extent).otherwise(0.0)

        matches = bind(longest, lambda extent: F.transform(both, lambda x, i: match(x, i, extent)))
        total = F.aggregate(matches, F.lit(0.0), lambda a, x: a + x)
        return F.when(F.size(both) > 0, 2.0 * total / F.size(both)).otherwise(1.0)

    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    return bind(F.sort_array(F.concat(_numbered(one), _numbered(other))), shared)
