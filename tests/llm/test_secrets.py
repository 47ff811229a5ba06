"""Secret scan against plain readings of its patterns and of the entropy. All secrets here are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.llm.secret_scan import KINDS, EntropyRules, dense_span, find_all, find_secrets, written

KEY = "q7Zx0Lw9Tb3Rk5Vn8Yc2Hd6Jf4Ms1Pg+"  # made up, as random as a real one
TEXTS = [
    None, "", "plain words only", f'token = "{KEY}"', f"see {KEY} here", f"é𝄞 password: abc123def456ghi AKIA{'B7' * 9}",
    "token: secret = abcdefghijklmnop", "api_key=short API-KEY apikey='0123456789abcdef0123'",
    "0123456789abcdef" * 3, "example-" + KEY, "a" * 50, "deadbeefdeadbeef deadbeefdeadbee", "TOKEN=" + "x1" * 9 + "\n" + KEY,
]


def _plain(text: str) -> list[tuple]:
    patterns = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, flags, g, n) in patterns.items()
             for m in re.finditer(p, text or "", flags) if len(m[g]) >= n]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_fixed_patterns_equal_a_plain_reading(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, secrets string")
    rows = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert len(rows) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        assert [tuple(s) for s in rows[i] if s.kind != "entropy"] == _plain(text), text
    assert find_secrets(docs.limit(0)).collect() == []


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = {r.text: [r.text[s.start:s.end] for s in r.secrets if s.kind == "entropy"] for r in find_secrets(docs).collect()}
    assert found[f"see {KEY} here"] == [KEY]
    assert found["example-" + KEY] == [] and found["a" * 50] == [] and found["plain words only"] == []
    allowed = find_secrets(docs, rules=EntropyRules(allowed=(re.escape(KEY[:8]),)))
    assert allowed.select(F.explode("secrets").alias("s")).where("s.kind = 'entropy'").where(
        "s.end - s.start = 32").isEmpty()


@pytest.mark.parametrize("bits", [2.5, 3.0, 3.5])
def test_sliding_entropy_equals_counting_each_window(spark, bits):
    strings = ["abcabcabcabcabcabcab0123456789", KEY, "aaaaaaaaaaaaaaaaaaaaaaaab", "0123456789" * 3]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", dense_span(F.col("s"), 12, F.lit(bits)).alias("d"))
    for string, found in rows.collect():
        entropy = [-sum(n / 12 * math.log2(n / 12) for n in Counter(string[i:i + 12]).values()) for i in range(len(string) - 11)]
        dense = [i for i, h in enumerate(entropy) if h >= bits - 1e-9]
        assert tuple(found) == ((dense[0], dense[-1] + 12) if dense else (None, None))


def test_places_hold_in_a_text_with_thousands_of_matches(spark):
    text = "ü 0123456789abcdef " * 2500
    rows = spark.createDataFrame([(text,)], "text string")
    places = rows.select(find_all(F.col("text"), "[0-9a-f]{16,}").alias("m")).first().m
    assert [(m.start, m.end) for m in places] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    assert rows.select(written(F.array().cast("array<struct<kind:string,start:long,end:long>>"))).first()[0] == ""
