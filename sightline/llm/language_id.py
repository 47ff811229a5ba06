"""Language identification by fusing evidence from the text and from where it was found.

Four kinds of evidence are multiplied as Bayes' rule asks:

* the text: how likely its runs of four bytes are in each language;
* the declared language, from markup or a column: how often a declaration of
  that kind goes with each language;
* the address suffix (``fr`` in ``news.example.fr``): how languages are spread
  under it;
* the host: how languages are spread on it, smoothed towards its suffix, and
  that towards the whole corpus, so a host with few pages says little.

All counts are grouped aggregations over the whole corpus. The text model
learns from every declared language, however rare, and lies in flat files that
hold only what each language has shown; the other tables count what the text
alone suggests. A null or empty text has no evidence of its own: its language
follows from the rest. Rows are never merged or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.files import map_array, write_array
from sightline.llm.text import free_name, staged
from sightline.session import new_run_folder

#: Places that hashed runs of four bytes share.
PLACES = 1 << 15
#: Languages whose runs a task counts side by side before it hands them on.
SIDE_BY_SIDE = 50
#: Runs that are looked up together.
TOGETHER = 1 << 12
#: Overlapping runs repeat each other's evidence; each counts as this part of one.
RUN_WEIGHT = 0.25


def language_code(declared: Column) -> Column:
    """Main part of a declared language (``en`` of ``en-GB``) in lower case, null if it is none."""
    code = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(code != "", code)


def page_evidence(html: Column, url: Column) -> dict[str, Column]:
    """What a web page shows of its language: text without markup, declared language and host."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    return {"text": bare, "lang": F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1),
            "host": F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)}


def _runs(text: bytes) -> Iterator[np.ndarray]:
    """Places of all runs of four bytes, letters in lower case, a megabyte at a time."""
    for start in range(0, len(text), 1 << 20):
        own = np.frombuffer(text[start:start + (1 << 20) + 3].lower(), np.uint8).astype(np.uint32)
        if len(own) > 3:
            key = own[:-3] << 24 | own[1:-2] << 16 | own[2:-1] << 8 | own[3:]
            yield (key * np.uint32(2654435761)) >> np.uint32(17)


@lru_cache(maxsize=64)
def _mapped(path: str, dtype: type) -> np.ndarray:
    return map_array(path, dtype)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of places in each language.

    ``unseen`` has that of a place which a language has not shown. The files say
    what is added for the others: for each place, in order, its languages and gains.
    """

    languages: tuple[str, ...]
    unseen: np.ndarray
    starts: str
    shown_in: str
    gains: str

    def evidence(self, text: bytes) -> np.ndarray:
        """Log likelihood of a text in each language, against the likeliest; zeros without text."""
        sums = np.zeros(len(self.languages))
        starts, shown_in, gains = (_mapped(self.starts, np.int64), _mapped(self.shown_in, np.int32),
                                   _mapped(self.gains, np.float32))
        for places in _runs(text):
            sums += len(places) * self.unseen
            times = None
            if len(places) > TOGETHER:
                places, times = np.unique(places, return_counts=True)
            for k in range(0, len(places), TOGETHER):
                own = places[k:k + TOGETHER]
                sizes = starts[own + 1] - starts[own]
                ends = np.cumsum(sizes)
                at = np.repeat(starts[own] - ends + sizes, sizes) + np.arange(ends[-1])
                found = gains[at] if times is None else gains[at] * np.repeat(times[k:k + TOGETHER], sizes)
                sums += np.bincount(shown_in[at], found, len(sums))
        return RUN_WEIGHT * (sums - sums.max())


def _count_runs(numbers: dict[str, int]):
    """How often each place occurs in this task's texts of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for language, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = numbers[language]
                if own not in sums and len(sums) == SIDE_BY_SIDE:
                    yield from rows(sums)
                    sums = {}
                total = sums.setdefault(own, np.zeros(PLACES, dtype=np.int64))
                for places in _runs(body.as_py()):
                    total += np.bincount(places, minlength=PLACES)
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, total in sums.items():
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), language, np.int32)), pa.array(place.astype(np.int32)), pa.array(total[place])],
                ["language", "place", "runs"])

    return count


def _write_model(folder: str):
    """Writes the model's files from its rows, which come in the order of their places."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, shown_in, gains = np.zeros(PLACES + 1, np.int64), [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for batch in batches:
            language, place, runs = (batch.column(c).to_numpy() for c in ("language", "place", "runs"))
            sizes[1:] += np.bincount(place, minlength=PLACES)
            shown_in.append(language)
            gains.append(np.log1p(2.0 * runs).astype(np.float32))
        paths = [write_array(folder, name, values) for name, values in (
            ("starts", np.cumsum(sizes)), ("shown-in", np.concatenate(shown_in)), ("gains", np.concatenate(gains)))]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in paths], ["starts", "shown_in", "gains"])

    return write


def learn_text_model(rows: DataFrame, text: str, declared: str) -> TextModel | None:
    """The model of all declared languages, None if there are none. Each place counts half a run more than it has."""
    known = rows.select(F.col(declared).alias("language"), F.col(text).cast("binary").alias("text")).dropna()
    # Codes of two or three letters: there are never more than 26**2 + 26**3.
    languages = sorted(r.language for r in known.select("language").distinct().collect())
    if not languages:
        return None
    counted = staged(known.mapInArrow(_count_runs({x: i for i, x in enumerate(languages)}), "language int, place int, runs long")
                     .groupBy("language", "place").agg(F.sum("runs").alias("runs")), "language-runs")
    totals = np.full(len(languages), PLACES / 2)
    for language, runs in counted.groupBy("language").agg(F.sum("runs")).collect():
        totals[language] += runs
    # One task, as the rows are at most PLACES for each language, whatever the size of the corpus.
    files = counted.repartition(1).sortWithinPartitions("place", "language").mapInArrow(
        _write_model(new_run_folder(rows.sparkSession, "language-model")),
        "starts string, shown_in string, gains string").first()
    return TextModel(tuple(languages), np.log(0.5 / totals), *files)


def identify_languages(rows: DataFrame, text: str = "text", declared: str = "lang", host: str = "source",
                       smoothing: float = 10.0, min_confidence: float = 0.5) -> DataFrame:
    """The table with language, confidence, text_language and known.

    ``confidence`` is the language's probability given all evidence, and
    ``known`` is true if it reaches ``min_confidence`` and the text has letters.
    ``text_language`` is what the text alone suggests. Without any declared
    language in the table there is nothing to learn from: language is null and
    known false. Input columns with the added names are replaced.
    """
    code, site, suffix = (free_name(rows, n) for n in ("declared_code", "site", "suffix"))
    plain = rows.withColumns({
        code: language_code(F.col(declared)), site: F.lower(F.coalesce(F.col(host), F.lit(""))),
    }).withColumn(suffix, F.regexp_extract(site, r"\.([^.]+)\.?$", 1))
    model = learn_text_model(plain, text, code)
    added = {"language": "string", "confidence": "double", "text_language": "string", "known": "boolean"}
    if model is None:
        return rows.withColumns({c: F.lit(None).cast(t) for c, t in added.items()} | {"known": F.lit(False)})
    size = len(model.languages)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    has_text = F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}")

    @F.pandas_udf("int")
    def likeliest(texts: pd.Series) -> pd.Series:
        return pd.Series([int(model.evidence(x).argmax()) for x in texts], dtype="int32")

    # Rows without text have no language here; their hosts still get a prior, that of the suffix.
    seen = staged(plain.select(site, suffix, code, F.when(has_text, likeliest(body)).alias("number"))
                  .groupBy(site, suffix, code, "number").count(), "language-counts")

    def counts_by(name: str, *by: str) -> DataFrame:
        """(by, name): the numbers of the languages seen there, with their counts."""
        return (seen.where("number is not null").groupBy(*by, "number").agg(F.sum("count").alias("n"))
                .groupBy(*by).agg(F.collect_list(F.struct("number", "n")).alias(name)))

    overall, declaring = np.zeros(size), np.zeros(size)
    of_model = F.col(code).isNotNull()
    for number, n, with_code in seen.where("number is not null").groupBy("number").agg(
            F.sum("count"), F.sum(F.when(of_model, F.col("count")).otherwise(0))).collect():
        overall[number], declaring[number] = n, with_code
    everywhere = (overall + 1) / (overall.sum() + size)
    on_host, under_suffix, said = (free_name(rows, n) for n in ("on_host", "under_suffix", "said"))
    # Written and read back, so that the planner knows their sizes.
    priors = staged(seen.select(site, suffix).distinct().join(counts_by(on_host, site, suffix), [site, suffix], "left")
                    .join(counts_by(under_suffix, suffix), suffix, "left"), "host-priors")
    # How often a declaration goes with each language.
    declarations = staged(counts_by(said, code).where(of_model), "declarations")

    def spread(numbers: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        found = np.zeros(size)
        if numbers is not None:
            found[numbers.astype(np.int64)] = counts
        return found

    def smoothed(counts: np.ndarray, above: np.ndarray) -> np.ndarray:
        return (counts + smoothing * above) / (counts.sum() + smoothing)

    @F.pandas_udf("language string, confidence double, text_language string")
    def fuse(texts: pd.Series, host_numbers: pd.Series, host_counts: pd.Series, suffix_numbers: pd.Series,
             suffix_counts: pd.Series, said_numbers: pd.Series, said_counts: pd.Series) -> pd.DataFrame:
        found = []
        for x, hn, hc, sn, sc, dn, dc in zip(texts, host_numbers, host_counts, suffix_numbers, suffix_counts,
                                             said_numbers, said_counts):
            by_text = model.evidence(x)
            fused = by_text + np.log(smoothed(spread(hn, hc), smoothed(spread(sn, sc), everywhere)))
            if dn is not None:
                fused += np.log((spread(dn, dc) + 1) / (declaring + size))
            best = int(fused.argmax())
            found.append((model.languages[best], 1 / np.exp(fused - fused[best]).sum(),
                          model.languages[int(by_text.argmax())]))
        return pd.DataFrame(found, columns=["language", "confidence", "text_language"])

    fused = free_name(rows, "fused")
    out = plain.join(priors, [site, suffix], "left").join(declarations, code, "left")
    out = out.withColumn(fused, fuse(body, *[F.col(c)[f] for c in (on_host, under_suffix, said) for f in ("number", "n")]))
    out = out.withColumns({"language": F.col(fused)["language"], "confidence": F.col(fused)["confidence"],
                           "text_language": F.when(has_text, F.col(fused)["text_language"])})
    out = out.withColumn("known", has_text & (F.col("confidence") >= min_confidence))
    return out.select(*[c for c in rows.columns if c.lower() not in added], *added)
