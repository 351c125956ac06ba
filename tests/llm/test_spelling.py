"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

from lessonlake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(words: Counter, shortest: int, least: int) -> set[tuple]:
    known = {w: n for w, n in words.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in known if _near(w, v)] for w in known}
    best = {w: min(v, key=lambda x: (-known[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def _occurrences(spark, words: Counter):
    rows = [(w, 1) for w, n in words.items() for _ in range(n)]
    return spark.createDataFrame([*rows, (None, 1), ("", 1)], "word string, n int").repartition(4)


def test_variants_equal_brute_force(spark, monkeypatch):
    """Few letters make many words near each other; small boxes put them into many cells."""
    monkeypatch.setattr(spelling, "CELL_WORDS", 50)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 300)
    draw = random.Random(3)
    words = Counter("".join(draw.choices("abcé😀", k=draw.randrange(2, 8))) for _ in range(6000))
    words |= Counter({"ab" * 5000: 3, "ab" * 5000 + "a": 9, "zzzzz": 2, "onlyone": 4})
    found = spelling.spelling_variants(_occurrences(spark, words), 3, 2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _brute_force(words, 3, 2)


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(_occurrences(spark, Counter())).count() == 0
    alone = spelling.spelling_variants(_occurrences(spark, Counter({"lonely": 3})))
    assert [tuple(r) for r in alone.collect()] == [("lonely", None, "lonely", 3, 0, None)]
