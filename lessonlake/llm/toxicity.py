"""Toxicity of texts: a support vector machine over sentences with a string kernel that tolerates slips and disguise.

Two words are alike by the subsequences of three letters that they share, where
letters in between may be skipped at a discount, so "idxiot" is still close to
"idiot". Sentences are alike by their words. The kernel is reduced to its
values at a few landmark words (Nyström's method), which makes the machine
linear: every word of a text gets a margin of its own. A text is scored by the
share of its words whose margin is that of an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lessonlake.llm.tables import slices
from lessonlake.sources.storage import cut_lineage

SLICE_BYTES = 2_000_000
#: A subsequence spans at most five letters; each skipped letter costs this factor. The start of a word is a letter too.
SPAN, SKIP = 5, 0.6
#: Subsequences are told apart by a hash of so many bits.
BITS = 18
#: A higher power of the word kernel counts only close likeness.
POWER = 4
LONGEST_WORD, END = 24, "\x01"
SPELT_OUT = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")
#: So many words or sentences are compared with the landmarks at once.
CHUNK = 2000
#: A word is an insult from one of these shares of the strongest landmark's margin on; the documents decide which.
LEVELS = np.linspace(0.12, 0.3, 10)


def _words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Each word's place in the list of distinct ones, that list, and each word's text; sentences end with a mark.

    Punctuation inside words and blanks between single letters are dropped. A
    run of more than 24 letters counts as several words.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spelt = pc.match_substring_regex(texts, r"(?:^|\s)(?:[\pL\pN]\s){3}").to_numpy(zero_copy_only=False)
    if spelt.any():
        texts = pa.array([SPELT_OUT.sub(lambda m: re.sub(r"\s", "", m[0]), t) if s else t
                          for t, s in zip(texts.to_pylist(), spelt)], pa.large_string())
    texts = pc.replace_substring_regex(texts, r"[.!?]+(?:\s|$)", f" {END} ")
    texts = pc.replace_substring_regex(texts, rf"[^\pL\pN\s{END}]", "")
    texts = pc.replace_substring_regex(texts, rf"([\pL\pN]{{{LONGEST_WORD}}})", r"\1 ")
    split = pc.utf8_split_whitespace(texts)
    found = split.flatten().filter(pc.not_equal(split.flatten(), "")).dictionary_encode()
    owner = pc.list_parent_indices(split).filter(pc.not_equal(split.flatten(), ""))
    return found.indices.to_numpy(), found.dictionary.to_pylist(), owner.to_numpy()


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences as (word, hash, weight), and the length of each word's vector of weights."""
    letters = np.frombuffer("".join("^" + w for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    parts = []
    for last in range(2, SPAN):
        at = np.flatnonzero(left > last)
        for middle in range(1, last):
            mixed = (letters[at] * np.uint64(0x9E3779B1) + letters[at + middle]) * np.uint64(0x85EBCA77) + letters[at + last]
            mixed = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BITS)
            parts.append((owner[at], mixed.astype(np.int64), np.full(len(at), SKIP ** (last - 2))))
    of, found, weight = map(np.concatenate, zip(*parts))
    return of, found, weight, np.sqrt(np.bincount(of, weight * weight, minlength=len(words))) + 1e-9


@dataclass
class Kernel:
    """The likeness of words to the landmarks, as a table over subsequences."""

    landmarks: list[str]

    def __post_init__(self) -> None:
        of, found, weight, size = _subsequences(self.landmarks)
        known = np.unique(found)
        self.place = np.full(1 << BITS, -1, np.int32)
        self.place[known] = np.arange(len(known))
        self.table = np.zeros((len(known), len(self.landmarks)), np.float32)
        np.add.at(self.table, (self.place[found], of), weight / size[of])

    def likeness(self, words: list[str]) -> np.ndarray:
        """The kernel of each word with each landmark."""
        result = np.zeros((len(words), len(self.landmarks)), np.float32)
        for start in range(0, len(words), CHUNK):
            of, found, weight, size = _subsequences(words[start:start + CHUNK])
            some = np.flatnonzero(self.place[found] >= 0)
            some = some[np.argsort(of[some], kind="stable")]
            if len(some):
                first = np.flatnonzero(np.diff(of[some], prepend=-1))
                sums = np.add.reduceat(self.table[self.place[found[some]]] * weight[some, None].astype(np.float32), first)
                own = of[some[first]]
                result[start + own] = sums / size[own, None]
        return result ** POWER


@dataclass
class ToxicityModel:
    """The margin of every landmark's likeness, the margin from which a word is an insult, and what their share says."""

    kernel: Kernel
    margins: np.ndarray
    insult: float = 0.0
    slope: float = 0.0
    offset: float = -20.0

    def most(self, words: list[str]) -> np.ndarray:
        """No less than each word's margin, from two sums over its subsequences instead of one for each landmark."""
        of, found, weight, size = _subsequences(words)
        place = self.kernel.place[found]
        of, weight, place = of[place >= 0], weight[place >= 0], place[place >= 0]
        closest = np.bincount(of, weight * self.kernel.table.max(1)[place], minlength=len(words)) / size
        added = np.bincount(of, weight * (self.kernel.table @ np.maximum(self.margins, 0))[place], minlength=len(words))
        return np.minimum(closest, 1) ** (POWER - 1) * added / size

    def insults(self, words: list[str], levels: np.ndarray) -> np.ndarray:
        """For each word and level, whether the word's margin reaches it."""
        found = np.zeros((len(words), len(levels)), bool)
        likely = np.concatenate([np.zeros(0, np.int64), *(i + np.flatnonzero(self.most(words[i:i + CHUNK]) >= 0.999 * levels[0])
                                                          for i in range(0, len(words), CHUNK))])
        if len(likely):
            found[likely] = (self.kernel.likeness([words[i] for i in likely]) @ self.margins)[:, None] >= levels
        return found

    def shares(self, texts: pa.Array, levels: np.ndarray) -> np.ndarray:
        """For each text and level, the insults among its words; a few clean words are added to every text."""
        at, words, owner = _words(texts)
        found = self.insults(words, levels)[at]
        hits = np.stack([np.bincount(owner[found[:, k]], minlength=len(texts)) for k in range(len(levels))], 1)
        return hits / (np.bincount(owner, minlength=len(texts)) + 10)[:, None]


def _landmarks(docs: DataFrame, most: int) -> list[str]:
    """The words that most set the documents labelled 1 apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            at, words, owner = _words(batch.column("text"))
            pairs = np.unique(owner * len(words) + at) if len(at) else np.zeros(0, np.int64)
            toxic = batch.column("label").to_numpy()[pairs // max(len(words), 1)] == 1
            at = pairs % max(len(words), 1)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                              "bad": np.bincount(at[toxic], minlength=len(words)),
                                              "good": np.bincount(at[~toxic], minlength=len(words))})

    bad, good = docs.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    apart = (F.col("bad") / bad - F.col("good") / good) / F.sqrt(F.col("bad") + F.col("good") + 1)
    rows = (docs.select("text", "label").mapInArrow(count, "word string, bad long, good long").filter(F.length("word") > 2)
            .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .withColumn("apart", apart).filter("apart > 0").orderBy(F.desc("apart"), "word").limit(most).collect())
    return [r["word"] for r in rows]


def _sentences(docs: DataFrame, kernel: Kernel, map_to: np.ndarray) -> DataFrame:
    """(label, features) of every sentence; it has the label of its document."""
    sent = docs.sparkSession.sparkContext.broadcast((kernel, map_to))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel, map_to = sent.value
        for batch in slices(batches, "text", SLICE_BYTES // 2):
            at, words, owner = _words(batch.column("text"))
            if len(at):
                ends = np.array([w == END for w in words])[at]
                first = np.flatnonzero((np.diff(owner, prepend=-1) > 0) | np.concatenate([[False], ends[:-1]]))
                likeness, label = kernel.likeness(words) @ map_to, batch.column("label").to_numpy()[owner[first]]
                for some in range(0, len(first), CHUNK):
                    stop = first[some + CHUNK] if some + CHUNK < len(first) else len(at)
                    sums = np.add.reduceat(likeness[at[first[some]:stop]], first[some:some + CHUNK] - first[some])
                    values = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel().astype(np.float32)), sums.shape[1])
                    yield pa.RecordBatch.from_pydict({"label": label[some:some + CHUNK].astype(np.float64),
                                                      "features": values.cast(pa.list_(pa.float32()))})

    return docs.select("text", "label").mapInArrow(features, "label double, features array<float>")


def _likelihood(share: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """A logistic curve over the shares, fitted by Newton steps: its loss, slope and offset."""
    x, curve = np.stack([share * 100, np.ones(len(share))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, x.T @ (toxic - p) - 0.01 * curve), -5, 5)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ curve, -30, 30))), 1e-9, 1 - 1e-9)
    return -float(np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))), curve[0] * 100, curve[1]


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2000, landmarks: int = 128) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``per_label`` documents of each label are read, chosen by a hash of
    doc_id. Rows with a null teach nothing. Returns None unless there are texts
    with both labels and a word that tells them apart.
    """
    known = labels.filter("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.filter(F.col("label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    read = cut_lineage(docs.filter("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))
    if read.select("label").distinct().count() < 2:
        return None
    words = _landmarks(read, landmarks)
    if not words:
        return None
    kernel = Kernel(words)
    values, vectors = np.linalg.eigh(kernel.likeness(words).astype(np.float64))
    map_to = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)
    sentences = cut_lineage(_sentences(read, kernel, map_to))
    bad, good = sentences.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    weighed = sentences.select("label", array_to_vector("features").alias("features"),
                               F.when(F.col("label") == 1, good / max(bad, 1)).otherwise(1.0).alias("weight"))
    machine = LinearSVC(maxIter=30, regParam=0.001, standardization=False, weightCol="weight").fit(weighed)
    model = ToxicityModel(kernel, map_to @ machine.coefficients.toArray())

    levels = LEVELS * max(float((kernel.likeness(words) @ model.margins).max()), 1e-6)
    sent = docs.sparkSession.sparkContext.broadcast((model, levels))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, levels = sent.value
        for batch in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "shares": list(
                model.shares(batch.column("text"), levels))})

    found = read.select("text", "label").mapInArrow(shares, "label int, shares array<double>").toPandas()
    toxic, share = found["label"].to_numpy(np.float64), np.stack(found["shares"])
    (_, model.slope, model.offset), model.insult = min(
        ((_likelihood(share[:, k], toxic), level) for k, level in enumerate(levels)), key=lambda f: f[0][0])
    return model


def predict(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with toxicity, from 0 to 1, by the whole text.

    A null or empty text has no insult and scores as low as any; without a
    model every text has 0. A column that is named toxicity already is
    replaced; all others stay as they are.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, "text", SLICE_BYTES):
            share = model.shares(batch.column("text"), np.array([model.insult]))[:, 0]
            value = 1 / (1 + np.exp(-np.clip(model.slope * share + model.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
