"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from lessonlake.llm import components, ngram_join
from lessonlake.sources.storage import cut_lineage

SCHEMA = "doc_id long, text string, lang string, head string, n long"


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(texts, width, percent):
    sets, label = [_shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def _texts(seed):
    """Invented texts: chains and stars of edited copies, a shared passage, exact copies and odd ones."""
    pick = random.Random(seed)
    words = [f"w{int(pick.paretovariate(0.7)) % 3000}" for _ in range(40_000)]
    texts = [None, "", " \n\t", "One", "one", "two words", "TWO  words", "É é", "é é", "a b c d", "d c b a"]
    passage = words[:60]
    for _ in range(25):
        at, size = pick.randrange(30_000), pick.choice([12, 40, 150, 400])
        text = words[at:at + size]
        for _ in range(pick.randrange(9)):
            texts.append(" ".join(text))
            text = list(text) if pick.random() < 0.7 else words[at:at + size]
            for _ in range(pick.randrange(1 + size // 40)):
                text[pick.randrange(size)] = f"new{pick.random()}"
        texts.append(" ".join(passage + text[:pick.randrange(9)]))
    texts += [texts[12]] * 30 + [" ".join(words[:20_000])] * 2
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    texts = _texts(width)
    rows = spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = ngram_join.similar_documents(rows.repartition(3), width, percent).collect()
    assert sorted(map(tuple, found)) == _groups(texts, width, percent)


def test_few_common_leading_columns_rule_out_a_pair(spark):
    texts = [t for t in _texts(7) if t and t.split()][:90]
    # Row 0 comes twice, as repeated rows of a table do.
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    rows = cut_lineage(ngram_join._incidence(docs, 3, 90))
    sets = [_shingles(t, 3) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 10 * min(len(a), len(b)) >= 9 * max(len(a), len(b))]
    left = [tuple(r) for r in ngram_join._promising(spark.createDataFrame(pairs, "a long, b long"), rows, 90).collect()]
    similar = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])}
    assert len(left) == len(set(left)) < len(pairs)
    assert similar and similar <= set(left)
    assert all(sets[i] & sets[j] for i, j in left)


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_paths_circles_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3), (300, 200), (200, 300)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["label"] for r in found} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100, 300: 200}
    assert len(found) == 43
