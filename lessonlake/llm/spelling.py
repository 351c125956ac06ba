"""Spelling variants: words that differ by one code point, found with k-d trees over letter counts.

One edit changes the letter counts of a word by two at most: a replaced letter
takes one away and adds one, an inserted letter only adds one. So the words
near another lie in few boxes of a k-d tree over letter counts. A coarse tree
per word length deals the words to tasks, each task grows a fine tree over its
own, and whatever lies close enough is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.llm.components import to_roots
from lessonlake.sources.storage import cut_lineage

#: Code points are counted modulo so many; sharing a place never makes two words seem further apart.
LETTERS = 32
CELL_WORDS, LEAF_WORDS = 8192, 32
SAMPLE_WORDS = 100_000
COMPARED = 1 << 20


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(codes: np.ndarray) -> np.ndarray:
    places = np.arange(len(codes))[:, None] * LETTERS + codes % LETTERS
    return np.bincount(places.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int16)


@dataclass
class Box:
    """A box of letter counts, cut in two at a count of one letter or, at the bottom, with a number of its own."""

    low: np.ndarray
    high: np.ndarray
    number: int = 0
    parts: list[Box] = field(default_factory=list)

    def within(self, counts: np.ndarray, rows: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each bottom box with those ``rows`` that reach it by adding ``more`` and removing ``less`` letters at most."""
        own = counts[rows]
        rows = rows[(np.maximum(self.low - own, 0).sum(1) <= more) & (np.maximum(own - self.high, 0).sum(1) <= less)]
        if len(rows):
            if not self.parts:
                yield self.number, rows
            for part in self.parts:
                yield from part.within(counts, rows, more, less)


def grow(counts: np.ndarray, most: int, tight: bool) -> tuple[Box, list[np.ndarray]]:
    """A k-d tree of boxes with ``most`` of the words each, and the rows in every bottom box.

    The boxes fill all of space, or are drawn ``tight`` around their words.
    Words with equal letter counts stay together, however many they are.
    """
    held: list[np.ndarray] = []

    def cut(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        own = counts[rows]
        box = Box(own.min(0), own.max(0)) if tight else Box(low, high)
        letter = int(own.var(0).argmax()) if len(rows) > most else 0
        values = own[:, letter]
        if len(rows) <= most or values.min() == values.max():
            box.number = len(held)
            held.append(rows)
            return box
        at = max(int(np.median(values)), int(values.min()) + 1)
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = at - 1, at
        box.parts = [cut(rows[values < at], low, below), cut(rows[values >= at], above, high)]
        return box

    root = cut(np.arange(len(counts)), np.zeros(LETTERS, np.int32), np.full(LETTERS, 1 << 30, np.int32))
    return root, held


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced code point, or by one inserted if ``long`` has one more."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(1) == 1
    start = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= length


def _near_pairs(asked: np.ndarray, held: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (asked, held) one edit apart; ``same`` if both are one set, where each pair counts once."""
    more, less = 1, int(asked.shape[1] == held.shape[1])
    counts, own = _counts(asked), _counts(held)
    tree, leaves = grow(own, LEAF_WORDS, tight=True)
    for leaf, rows in tree.within(counts, np.arange(len(asked)), more, less):
        words = leaves[leaf]
        step = max(1, COMPARED // (len(words) * LETTERS))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            apart = own[words] - counts[some][:, None]
            close = (np.maximum(apart, 0).sum(2) <= more) & (np.maximum(-apart, 0).sum(2) <= less)
            a, b = np.nonzero(close)
            a, b = some[a], words[b]
            if same:
                a, b = a[a < b], b[a < b]
            right = _one_edit(asked[a], held[b])
            if right.any():
                yield a[right], b[right]


def _deal(words: DataFrame, trees: dict[int, Box], first: dict[int, int]) -> DataFrame:
    """(cell, home, word, n): every word in its own cell and in those where words near it may live."""
    sent = words.sparkSession.sparkContext.broadcast((trees, first))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, first = sent.value
        space = Box(np.zeros(LETTERS, np.int32), np.full(LETTERS, 1 << 30, np.int32))
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()])
            for length in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts, every = _counts(_codes(own.column("word").to_pylist())), np.arange(own.num_rows)
                home = np.zeros(own.num_rows, np.int64)
                for cell, rows in trees.get(length, space).within(counts, every, 0, 0):
                    home[rows] = cell
                found = [(home + first.get(length, -int(length)), every, True)]
                if length in trees:
                    found += [(np.full(len(r), c + first[length]), r, False) for c, rows in
                              trees[length].within(counts, every, 1, 1) if len(r := rows[home[rows] < c])]
                longer = trees.get(length + 1, space).within(counts, every, 1, 0)
                found += [(np.full(len(r), c + first.get(length + 1, -int(length) - 1)), r, False) for c, r in longer]
                for cells, rows, at_home in found:
                    there = own.take(pa.array(rows))
                    yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "home": [at_home] * len(rows),
                                                      "word": there.column("word"), "n": there.column("n")})

    return words.select("word", "n").mapInArrow(deal, "cell long, home boolean, word string, n long")


def _search(cell: pa.Table) -> pa.Table:
    """All pairs of a cell that are one edit apart, in both directions."""
    words, n = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    home, lengths = cell["home"].to_numpy(), np.array([len(w) for w in words])
    pairs = [np.zeros((2, 0), np.int64)]
    inside = np.flatnonzero(home)
    if len(inside):
        held, length = _codes(list(words[inside])), lengths[inside[0]]
        guests = np.flatnonzero(~home & (lengths == length)), np.flatnonzero(~home & (lengths == length - 1))
        for asked in (inside, *guests):
            if len(asked):
                pairs += [np.stack([asked[a], inside[b]]) for a, b in
                          _near_pairs(_codes(list(words[asked])), held, asked is inside)]
    a, b = np.concatenate(pairs, axis=1)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one edit apart, in both directions.

    Words must be distinct and not empty. A bounded sample of them shapes the
    boxes; it affects only how evenly the work is dealt.
    """
    total = words.count()
    sample: dict[int, list[str]] = {}
    for row in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    trees, first, cells = {}, {}, 0
    for length, some in sorted(sample.items()):
        trees[length], bottom = grow(_counts(_codes(some)), max(1, int(CELL_WORDS * share)), tight=False)
        first[length] = cells
        cells += len(bottom)
    return _deal(words, trees, first).groupBy("cell").applyInArrow(_search, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """Groups the spellings of words in ``words`` (word; one row for each time it occurs).

    Words of at least ``shortest`` code points that occur ``least`` times count.
    Two are near if one inserted, deleted or replaced code point makes one the
    other. The form of a word is the most frequent word near it (ties: the
    first in code-point order) if that occurs ``ratio`` times as often, which
    must be above 1. Returns word, form, root (the last form of forms; the word
    itself without any), n, n_near and form_n; form and form_n are null where
    there is no form. Null words are no words; other columns are ignored.
    """
    counted = cut_lineage(words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    found = cut_lineage(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")))
    roots = to_roots(found.filter("form is not null").select(F.col("word").alias("node"), F.col("form").alias("label")))
    return found.join(roots.withColumnRenamed("node", "word"), "word", "left").select(
        "word", "form", F.coalesce("label", "word").alias("root"), "n", "n_near", "form_n")
