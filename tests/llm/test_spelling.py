"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from sightline.llm import spelling
from sightline.llm.spelling import group_spellings, letter_runs


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts: dict[str, int]) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-words[x], x) for x in words if _one_edit(w, x)) for w in words}
    form = {w: near[w][0][1] for w in words if near[w] and -near[w][0][0] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items())


@pytest.mark.parametrize("block", [2000, 3])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(3)
    counts = {"éclairs": 300, "éclair": 50, "eclairs": 30, "eclaires": 3, "z" * 3000: 4, "z" * 3001: 50, "straße": 9, "once-only": 1}
    for _ in range(150):
        word = "".join(draw.choice("abcà") for _ in range(draw.randint(6, 9)))
        counts[word] = draw.choice([1, 2, 2, 3, 25, 40, 400])
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    found = group_spellings(spark.createDataFrame(rows, "word string, form string"))
    assert sorted(map(tuple, found.collect())) == _plain(counts)
    assert group_spellings(found.limit(0)).collect() == []


def test_runs_of_letters_keep_accented_capitals(spark):
    rows = spark.createDataFrame([("Été DE-l'Öl x2y",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(letter_runs(rows.text)).collect()] == [["Été", "de", "l", "Öl", "x", "y"], [], None]
