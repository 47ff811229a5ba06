"""Corpus operators against plain versions of the same work, on small made-up rows.

The odd rows hold nulls, empty and long texts, repeated rows and a column whose
name an operator also uses.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import factorization, kneser_ney
from sightline.llm.components import connected_components
from sightline.llm.language_id import identify_languages, page_evidence
from sightline.llm.packing import evolve, pack_documents
from sightline.llm.quality_rules import assess_documents
from sightline.llm.sharding import assign_shards, jump_buckets, number_slots
from sightline.llm.simhash import linked_fingerprints, near_duplicate_groups, segment_radii
from sightline.llm.source_mix import mix_sources, tempered_weights
from sightline.llm.syncmers import add_fingerprint, likeness
from sightline.llm.warc import mark_revisits, register_warc
from sightline.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
PROSE = " ".join(f"word{i * i % 97} other{i % 53}" for i in range(60)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, PROSE, "en", "a", 9, "x"), (2, PROSE, "en", "a", 9, "x"), (2, PROSE, "en", "a", 9, "x"),
            (3, None, None, None, None, None), (4, "", "fr", "b", 0, ""), (5, " \n\t ", "de", "a", 4, "y"),
            (6, "Ünë mot à\x0bpart.\nUn", "fr", "b", 9, "z"), (7, "tiny", "en", "a", 4, "x"),
            (None, "no id here", "en", "a", 9, "x"), (8, PROSE * 300, "en", "a", 9, "x"),
            (9, PROSE.replace("other5 ", "changed "), "en", "c", 9, "x"),
            (10, "Home | News | Sport | Login\n" + PROSE, "en", "a", 9, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_a_plain_reading(odd, empty):
    for row in assess_documents(odd).collect():
        text = row.text or ""
        own = words(text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.kept == (row.doc_id in (1, 2, 9, 10))
        assert row.words == next(r.words for r in odd.collect() if r.doc_id == row.doc_id)
    menu = assess_documents(odd).where("doc_id = 10").first()
    assert menu.clean_text == PROSE
    assert assess_documents(odd).where("kept").count() == 5
    assert assess_documents(empty).count() == 0


@pytest.mark.parametrize("line", [
    "### ### ### ###", "wow ! ! !", "For | heretion | ed.", "Home\nNews from here\nSport\nLog in", "© us. All rights reserved.",
    "Released under the MIT License."])
def test_each_line_rule_removes_its_lines_alone(spark, line):
    good = "A line of prose, which ends as one does.\nTwo words\nShort."
    rows = spark.createDataFrame([(f"{good}\n{line}\n{PROSE}",), (f"{good}\n{PROSE}",)], "text string")
    assert [r.clean_text for r in assess_documents(rows).collect()] == [f"{good}\n{PROSE}"] * 2


def test_simhash_groups_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(-2**63, 2**63 - 1, 40)
    prints = {int(b) for b in base}
    for b in base:
        for bits in (1, 3, 4, 5, 8):
            flips = sum(1 << int(i) for i in draw.choice(64, bits, replace=False))
            prints.add(int(np.int64(np.uint64(int(b) % 2**64 ^ flips))))
    prints = sorted(prints)
    want = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 4}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for segments in (2, 3, 4):
        assert sum(r + 1 for r in segment_radii(4, segments)) == 5
        assert {tuple(r) for r in linked_fingerprints(table, 4, segments).collect()} == want


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r.doc_id: r for r in near_duplicate_groups(odd).collect()}
    assert near_duplicate_groups(odd).count() == odd.count()
    assert found[1].component_id == found[2].component_id == 1
    assert found[3].fingerprint == found[4].fingerprint == 0 and found[5].component_id == 3
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 131), (131, 130)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {130: 130, 131: 130}


def test_fingerprints_keep_what_texts_share(odd, empty):
    rows = add_fingerprint(odd, "text", "mark").where("doc_id is not null")
    marks = {r.doc_id: r.mark for r in rows.collect()}
    assert marks[1] == marks[2] and marks[3] == marks[4] == marks[5] == "" and len(marks[7].split()) == 1
    both = rows.where("doc_id = 1").select("mark").crossJoin(rows.select("doc_id", F.col("mark").alias("other")))
    near = dict(both.select("doc_id", likeness("mark", "other")).collect())
    assert near[1] == 1 and near[3] == 0 and 0.7 < near[9] < 1
    assert add_fingerprint(empty, "text", "mark").count() == 0


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for n in (6, 7, 8) for i in range(100 * n, 100 * n + 40)]
    rows = add_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "mark").collect()
    assert all(len(r.mark) > 0 for r in rows)
    assert len({str(r.mark) for r in rows}) == len(texts)


def test_likeness_counts_repeats_and_places(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    pairs = [(f"{one} {two}", f"{one} {two}"), (f"{one} {two}", f"{two} {one}"), (f"{one} {one} {one}", one),
             (f"{one} {one} {two}", f"{one} {one} {three}"), (f"{one} {two}", f"new {one} {two}")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, x string, y string")
    rows = add_fingerprint(add_fingerprint(rows, "x", "mx"), "y", "my")
    same, swapped, tripled, repeated, shifted = (r[0] for r in rows.orderBy("id").select(likeness("mx", "my")).collect())
    assert same == 1 and shifted > 0.95
    assert swapped == pytest.approx(0.5, abs=0.05)
    assert tripled == pytest.approx(0.5, abs=0.05)
    assert repeated == pytest.approx(2 / 3, abs=0.05)


def test_language_model_is_a_distribution(spark, odd, empty):
    model = kneser_ney.learn(odd)
    known = {w for r in odd.collect() for w in words(r.text)}
    lowered = {re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in known}
    assert model.words == len(lowered) + 1
    rows = spark.createDataFrame([(w,) for w in [*sorted(lowered), "never-seen"]], "text string")
    first = spark.createDataFrame([("",)], "text string")
    # The chance of a first word is that of the one-word text over that of the end after it.
    scored = kneser_ney.score_texts(rows, model).collect()
    assert all(r.score < 0 and r.n_tokens == 2 for r in scored)
    end = kneser_ney.score_texts(first, model).first()
    assert end.n_tokens == end.n_known == 1 and 0 < 10**end.score < 1
    hashes = [r.t for r in rows.select(kneser_ney.tokens(F.col("text")).alias("t")).collect()]
    chances = [10 ** model.score(np.array(h, dtype=np.int64))[2][0] for h in hashes]
    assert sum(chances) + 10**end.score == pytest.approx(1)
    assert kneser_ney.score_texts(odd, kneser_ney.learn(empty)).count() == odd.count()


def test_language_model_matches_a_plain_version_of_three_words(spark):
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(list("aabbcde"), draw.integers(0, 9))) for _ in range(60)]
    model = kneser_ney.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    in_threes = lambda t: list(zip(["", "", *t], ["", *t], [*t, ""]))
    triples = Counter(x for t in texts for x in in_threes(t.split()))
    pairs = Counter()
    for (a, b, c), n in triples.items():
        pairs[b, c] += 1 if b else n
    words = Counter(c for _, c in pairs)

    def share(counts, context, word, discounts):
        """Discounted share of a word after a context, and what the context frees."""
        own = {k[-1]: n for k, n in counts.items() if k[:-1] == context}
        taken = {w: discounts.of_counts(np.array([n]))[0] for w, n in own.items()}
        total = sum(own.values())
        return ((own.get(word, 0) - taken.get(word, 0)) / total, sum(taken.values()) / total) if own else (0, 1)

    def chance(a, b, c):
        direct, freed = share({(w,): n for w, n in words.items()}, (), c, model.word_discounts)
        found = direct + freed / (len(words) + 1)
        for counts, context, d in ((pairs, (b,), model.pair_discounts), (triples, (a, b), model.triple_discounts)):
            if context != ("", ""):
                direct, freed = share(counts, context, c, d)
                found = direct + freed * found
        return found

    rows = spark.createDataFrame([(t,) for t in [*texts, "a b new c d", "e e e e e"]], "text string")
    for r in kneser_ney.score_texts(rows, model).collect():
        assert r.score == pytest.approx(sum(np.log10(chance(*x)) for x in in_threes(r.text.split())))
    for context in (("a", "b"), ("", "a"), ("new", "a"), ("", "")):
        assert sum(chance(*context, w) for w in [*words, "new"]) == pytest.approx(1)


def test_model_hashes_every_word_of_every_text(monkeypatch):
    # Invented words: of all lengths, some alike but for the last byte, some beginning alike, some with zero bytes.
    known = [x * n + end for n in (1, 7, 8, 9, 16, 63, 64, 65, 200) for x in "aé" for end in ("", "b", "c", "\0")]
    texts = ["", None, " ", "One\ttwo", "one\x0btwo\n", "É\u00a0é É", "two", "", *known, " ".join(known), ""]
    want = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    array = pa.array(["cut off", *texts], pa.string()).slice(1)
    for size in (1, 50, kneser_ney.CHUNK_BYTES):
        monkeypatch.setattr(kneser_ney, "CHUNK_BYTES", size)
        found = [part.tolist() for hashes, starts in kneser_ney._token_hashes(array)
                 for part in np.split(hashes, starts[1:])]
        assert [len(x) for x in found] == [len(x) for x in want]
        pairs = {(word, value) for x, y in zip(want, found) for word, value in zip(x, y)}
        assert len(pairs) == len({word for word, _ in pairs}) == len({value for _, value in pairs})
        assert ("", kneser_ney.END) in pairs


def test_quality_classifier_on_held_out_rows(spark):
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(i, (" " if i % 2 else " ### ").join(draw.choice(vocabulary, 40)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = factorization.learn(docs.drop("good"), docs.where("doc_id < 300").select("doc_id", "good"), "good")
    scored = factorization.score_quality(docs, model).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.good) for r in scored]) > 0.95


def test_pair_sum_equals_the_sum_over_all_pairs():
    draw = np.random.default_rng(5)
    machine = factorization.FactorizationMachine(
        0.1, draw.normal(0, 0.1, factorization.PLACES), draw.normal(0, 0.1, (factorization.PLACES, 4)))
    own = np.sort(draw.choice(factorization.PLACES, 20, replace=False))
    at, values, _ = factorization._flat([own])
    pairs = sum(machine.vectors[a] @ machine.vectors[b] * values[i] * values[j]
                for i, a in enumerate(at) for j, b in enumerate(at[:i]))
    raw = machine.bias + (machine.weights[at] * values).sum() + pairs
    assert machine.scores([own])[0] == pytest.approx(1 / (1 + np.exp(-raw)))


def test_languages_use_all_evidence(spark, odd, empty):
    english, french = "the cat and the other thing with that", "les chats et une autre chose pour vous"
    rows = [(i, english if i % 2 else french, "en-GB" if i % 2 else "FR", "x.co.uk" if i % 2 else "y.example.fr")
            for i in range(60)]
    rows += [(100, None, None, "new.example.fr"), (101, english, "fr", None), (102, "", "en", "x.co.uk")]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[1].language == "en" and found[2].language == "fr" and found[1].known
    assert found[100].language == "fr" and not found[100].known  # from the suffix alone
    assert found[101].language == "en" and found[102].language == "en"
    assert identify_languages(odd).count() == odd.count()
    assert identify_languages(empty).count() == 0
    page = spark.createDataFrame([('<html lang="de"><script>x</script><p>Ja</p>', "https://a.b.de:80/x")], "h string, u string")
    seen = page.select(*[c.alias(n) for n, c in page_evidence(page.h, page.u).items()]).first()
    assert (seen.text.strip(), seen.lang, seen.host) == ("Ja", "de", "a.b.de")


def test_rare_languages_have_models_too(spark):
    # Invented languages, each with words of its own; the last ones have the fewest texts.
    codes = [a + b for a in "abcdefgh" for b in "klmnopqrs"]
    rows = [(code, " ".join(f"{code}{x}{code[::-1]}" for x in "aeiou" * 4), "one.host")
            for i, code in enumerate(codes) for _ in range(3 if i < 60 else 2)]
    found = identify_languages(spark.createDataFrame(rows, "lang string, text string, source string")).collect()
    assert len(found) == len(rows) and all(r.language == r.text_language == r.lang for r in found)


def test_mix_reaches_its_shares_and_repeats_itself(spark, odd, empty):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small")
                                     .when(F.col("id") % 10 < 9, "large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), (None, 2.0)], "source string, weight double")
    counts = dict(mix_sources(docs, weights).groupBy("source").count().collect())
    assert counts["small"] == pytest.approx(5000, rel=0.1) and counts[None] == pytest.approx(10000, rel=0.1)
    again = mix_sources(docs, weights)
    assert again.exceptAll(mix_sources(docs, weights)).count() == 0
    assert mix_sources(odd, tempered_weights(odd)).columns == [*odd.columns, "copy"]
    assert mix_sources(empty, tempered_weights(empty)).count() == 0


def test_mix_draws_by_inverting_the_distribution_and_keeps_all_columns(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, "a").otherwise("b").alias("source"),
                                   F.lit("mine").alias("u_repeats"), F.lit("mine").alias("repeats"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.where("u_repeats <> 'mine' or repeats <> 'mine'").isEmpty() and mixed.columns == [*docs.columns, "copy"]
    drawn = docs.select("doc_id", (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 11) / 2.0**53).alias("u")).collect()
    found = Counter(r.doc_id for r in mixed.collect())
    for doc_id, u in drawn:
        rate, times, term = (200 / 100 if doc_id < 100 else 200 / 300), 0, None
        term = total = np.exp(-rate)
        while total <= u:
            times += 1
            term *= rate / times
            total += term
        assert found[doc_id] == times


def test_model_counts_go_beyond_32_bits(spark):
    counts = np.array([1, 254, 255, 2**33, 3], dtype=np.uint64)
    files = kneser_ney.CountFiles.write(new_run_folder(spark, "counts"), "counts", counts)
    assert files.at(np.array([3, 0, 2, 1, 3])).tolist() == [2**33, 1, 255, 254, 2**33]
    contexts, sizes, words, sums = kneser_ney._add_up(np.array([7, 7, 5], np.uint64), np.array([1, 1, 2]), counts[[3, 3, 0]])
    assert (contexts.tolist(), sizes.tolist(), words.tolist(), sums.tolist()) == ([5, 7], [1, 1], [2, 1], [1, 2**34])


def test_packing_keeps_every_token_once(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = pack_documents(odd, length=256).collect()
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    want = Counter()
    for row in odd.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.update((row.doc_id, i, zlib.crc32(ids[s:s + 256].tobytes())) for i, s in enumerate(range(0, len(ids), 256)))
    assert Counter((r.doc_id, r.piece, r.ids_crc32) for r in found) == want
    assert pack_documents(empty).count() == 0


def test_evolution_finds_a_perfect_packing():
    # Thirds that only fill a sequence in the right company.
    lengths = np.array([50, 30, 20, 45, 35, 20, 60, 25, 15, 40, 40, 20])
    assert len(evolve(lengths, [], 100, seed=1, patience=300).items) == 4


def test_shards_move_rows_only_to_the_new_one(odd, empty, spark):
    keys = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 20000)
    old, new = jump_buckets(keys, 16), jump_buckets(keys, 17)
    assert set(new[old != new]) == {16} and np.mean(old != new) == pytest.approx(1 / 17, rel=0.1)
    assert np.bincount(old, minlength=16).min() > 1000
    rows = number_slots(assign_shards(odd, ["doc_id"], 3), blocks=4).collect()
    assert len(rows) == odd.count()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert number_slots(assign_shards(empty, ["doc_id"], 3)).count() == 0


def test_archives_come_back_as_written(spark):
    register_warc(spark)
    folder = new_run_folder(spark, "test-archives")
    bodies = [b"<p>one</p>", b"<p>two</p>", b"<p>one</p>", b"", None, "ü\r\n\r\nü".encode() * 50000]
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id long, payload binary")
    marked = mark_revisits(pages.withColumn("payload", F.coalesce("payload", F.lit("").cast("binary"))), "id")
    marked.select(F.col("id").cast("string").alias("record_id"), "record_type",
                  F.col("first").cast("string").alias("refers_to"), "payload").write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    found = {int(r.record_id): r for r in records.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.refers_to} == {
        2: ("revisit", "0"), 4: ("revisit", "3")}
    assert all(bytes(found[i].payload) == bodies[i] for i in (0, 1, 3, 5)) and found[2].payload_length == 10
    assert records.where("record_type = 'revisit'").count() == 2
    headers = spark.read.format("warc").option("payload", "false").load(folder).where("record_id in ('5', '1')").collect()
    assert len(headers) == 2 and all(r.payload is None for r in headers)


def test_null_payloads_revisit_empty_ones(spark):
    pages = spark.createDataFrame([(0, b"x"), (1, None), (2, b""), (3, None)], "id long, payload binary")
    found = {r.id: (r.record_type, r.first)
             for r in mark_revisits(pages, "id").collect()}
    assert found == {0: ("response", None), 1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1)}


def test_pipeline_takes_odd_and_empty_documents(spark, odd, empty):
    for docs in (odd, empty):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            out.collect()
            assert name == "packing" or out.columns == docs.columns


def test_pipeline_merges_near_duplicates_only(spark):
    texts = [" ".join(f"{name}{i * i % 89}" for i in range(80)) for name in ("ash", "birch", "cedar", "elm", "fir")]
    ash, birch, cedar, elm, fir = texts
    rows = [(None, ash), (None, birch), (None, birch), (4, cedar), (4, elm), (2, cedar), (7, fir), (7, fir), (None, fir)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, ash), (None, birch), (2, cedar), (4, elm), (7, fir)])


@pytest.mark.parametrize("largest", [0, 1, 300, 2**40, 2**64 - 1])
def test_keys_are_ordered_and_counted_without_losing_any(largest):
    random = np.random.default_rng(5)
    keys = random.integers(0, largest, 5000, dtype=np.uint64, endpoint=True)
    # Neighbours that differ in their last bits only.
    keys = np.concatenate([keys, keys[:2000] ^ np.uint64(1), np.full(100, largest, np.uint64)])
    assert (keys[kneser_ney._order(keys)] == np.sort(keys)).all()
    distinct, place = np.unique(keys, return_inverse=True)
    found = kneser_ney._distinct(keys)
    assert (found[0] == distinct).all() and (found[1] == place).all()
    assert (kneser_ney._sums(keys)[1] == np.bincount(place)).all()
