"""Language, line dedup and source mix on small made-up corpora."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from lessonlake.llm import language, line_dedup, mixing

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0.5) for i, (t, lang, source) in enumerate(rows)], SCHEMA)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.predict(docs.filter("doc_id % 4 = 1"), language.fit(docs.filter("doc_id % 4 <> 1")))
    right, known = found.selectExpr("count_if(lang_pred = lang)", "count(lang)").first()
    assert right >= 0.98 * known
    assert found.filter("score < 0 or score > 1").isEmpty()


def test_odd_texts_have_a_defined_language(spark):
    docs = _docs(spark, [("the cat and the dog", "en", "a"), ("der Hund und die Katze", "de", "a"), (None, "en", "a"),
                         ("", "en", "a"), ("123 !?", None, "a"), ("the dog " * 200_000, None, "a"), ("und die", None, None)])
    found = language.predict(docs, language.fit(docs)).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score"]
    assert [r["lang_pred"] for r in found.collect()] == ["en", "de", "und", "und", "und", "en", "de"]
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}
    assert language.predict(docs.limit(0), nothing).count() == 0


def test_code_length_is_that_of_the_context_tree(spark):
    """In 'abab' after a line break: counts by hand, with an escape where a context has not seen the byte."""
    model = language.fit(_docs(spark, [("abab", "x", "a")]))
    # Every byte follows one context of three bytes that saw one kind of byte once: 1 / (1 + 1).
    assert np.allclose(model.code_lengths(pa.array(["abab"])), [[4.0]])
    # 'b' first: the contexts of three, two and one line breaks escape with 1/2 each (one saw 'a' only),
    # and without context 'b' has 2 / (4 + 2).
    assert np.allclose(model.code_lengths(pa.array(["b"])), [[3 - np.log2(2 / 6)]])


def test_many_languages_keep_long_contexts(spark):
    """Sixteen made-up languages that write the same letters in different orders."""
    rng = np.random.default_rng(3)
    stocks = [["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 8))) for _ in range(60)] for _ in range(16)]
    rows = [(" ".join(rng.choice(stocks[i % 16], 60)), f"l{i % 16:02}", "a") for i in range(320)]
    model = language.fit(_docs(spark, rows[:160]))
    assert len(model.contexts[2]) > 500
    found = language.predict(_docs(spark, rows[160:]), model)
    assert found.filter("lang_pred <> lang").isEmpty()


def _passage(name, lines=8, words=8):
    return [" ".join(f"{name}{i}x{j}" for j in range(words)) + ".\n" for i in range(lines)]


def test_later_passages_go_and_the_rest_stays(spark):
    a, b, c, short = _passage("a"), _passage("b"), _passage("c"), _passage("s", 3)
    inline = "Before it. " + " ".join(x.strip() for x in a) + " After it."
    texts = ["".join([*b[:2], *a, *short]), "".join([*c, *a]), inline, "".join([*short, *b[:2], "End"]), None, "",
             "".join(c + c[:1] + c), "Oh no.\n" * 100, "".join([*b[:2], *a, *short]), " ".join(f"one{i}" for i in range(70)),
             "New start.\n" + " ".join(f"one{i}" for i in range(70))]
    found = line_dedup.drop_repeated_lines(_docs(spark, [(t, "en", "s") for t in texts]).repartition(4)).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "removed_lines"]
    assert [r["text"] for r in found.collect()] == [
        texts[0], "".join(c), "Before it. After it.", texts[3], None, "", c[0], "Oh no.\n", "", texts[9], "New start.\n"]


def test_a_passage_of_lines_known_from_elsewhere_goes_too(spark):
    lines = [" ".join(f"p{i}x{j}" for j in range(20)) + ".\n" for i in range(10)]
    texts = [f"Only here {i}.\n{x}" for i, x in enumerate(lines)] + ["".join(lines)] * 5
    found = line_dedup.drop_repeated_lines(_docs(spark, [(t, "en", "s") for t in texts])).orderBy("doc_id")
    assert [r["text"] for r in found.collect()] == [*texts[:11], "", "", "", ""]


def test_every_earlier_place_counts(spark):
    """The pairs of lines of the copied passage all stood together before, each in other surroundings."""
    lines = [" ".join(f"q{i}x{j}" for j in range(20)) + ".\n" for i in range(6)]
    texts = ["".join(lines[i:i + 2]) for i in range(5)] + ["".join(lines), "New.\n" + "".join(lines) + "End."]
    found = line_dedup.drop_repeated_lines(_docs(spark, [(t, "en", "s") for t in texts])).orderBy("doc_id")
    assert [r["text"] for r in found.collect()] == [*texts[:6], "New.\nEnd."]


def test_blank_lines_are_no_words(spark):
    """26 words with many blank lines between them are no long passage; 64 words with blank lines are."""
    short = "".join(f"word{i} other{i}.\n\n \n\n" for i in range(13))
    long = "\n\n".join(_passage("a"))
    texts = [short, "New.\n" + short, "One.\n" + "\n" * 60 + "Two.", long, "New.\n" + long + "End."]
    found = line_dedup.drop_repeated_lines(_docs(spark, [(t, "en", "s") for t in texts])).orderBy("doc_id")
    assert [r["text"] for r in found.collect()] == [*texts[:4], "New.\nEnd."]


def _repeated_by_pairs(texts, least_words):
    """Lines of each text that lie in an equal run of ``least_words`` with any earlier place, by comparing all places."""
    lines = [(doc, at, line) for doc, text in enumerate(texts) for at, line in enumerate(text.splitlines())]
    found = set()
    for i in range(len(lines)):
        for j in range(i):
            run, words = 0, 0
            while (i + run < len(lines) and lines[i + run][0] == lines[i][0] and lines[j + run][0] == lines[j][0]
                   and lines[i + run][2] == lines[j + run][2]):
                words += len(lines[i + run][2].split())
                run += 1
            if words >= least_words:
                found |= {lines[i + k][:2] for k in range(run)}
    return found


def test_repeated_lines_are_those_of_all_pairs_of_places(spark):
    """Texts cut from a few made-up lines of uneven length, so that runs repeat in many surroundings."""
    rng = np.random.default_rng(7)
    stock = [" ".join(f"k{i}x{j}" for j in range(rng.integers(1, 9))) for i in range(12)]
    story = [stock[i] for i in rng.integers(0, 12, 60)]
    texts = []
    for _ in range(40):
        start = rng.integers(0, 50)
        chosen = story[start:start + rng.integers(1, 14)] + [stock[i] for i in rng.integers(0, 12, 4)]
        texts.append("\n".join(chosen))
    for least in (10, 25):
        gone = _repeated_by_pairs(texts, least)
        assert gone
        found = line_dedup.drop_repeated_lines(_docs(spark, [(t, "en", "s") for t in texts]), least).orderBy("doc_id")
        expected = [[x for at, x in enumerate(t.splitlines()) if (doc, at) not in gone] for doc, t in enumerate(texts)]
        assert [r["text"].splitlines() for r in found.collect()] == expected


def test_line_dedup_of_nothing(spark):
    assert line_dedup.drop_repeated_lines(_docs(spark, [("x", "en", "s")]).limit(0)).count() == 0


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 40), ("", 50), ("é", 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # The weights are '' 5, a 2, b 1, c 5, é 2, null 1. Of the 450 words, '', a and c give their limits; b and null share 130.
    assert found == {"": 100.0, "a": 20.0, "b": 65.0, "c": 200.0, "é": 0.0, None: 65.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(" ".join(["w"] * (1 + i % 50)), None, "abcde"[i % 5] if i % 3 else "hot") for i in range(30_000)]
    rows += [(None, None, "a"), ("", None, None), ("one", None, None)]
    mixed = mixing.mix(_docs(spark, rows))
    for r in mixed.groupBy("source").agg({"target": "max", "source_size": "max"}).collect():
        assert r["max(target)"] <= 2 * r["max(source_size)"]
    near = mixed.groupBy("source").agg({"target": "max"}).join(
        mixed.selectExpr("source", "size * copies as taken").groupBy("source").sum("taken"), "source").collect()
    assert len(near) == 6 and all(abs(r["sum(taken)"] / r["max(target)"] - 1) < 0.05 for r in near)
    assert mixing.repeated(mixed).count() == mixed.agg({"copies": "sum"}).first()[0]
    assert mixed.filter("copies > 2").isEmpty()
    assert mixed.exceptAll(mixing.mix(_docs(spark, rows).repartition(7))).isEmpty()
    assert mixing.mix(_docs(spark, rows[:1]).limit(0)).count() == 0
