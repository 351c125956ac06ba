"""Language identification by prediction by partial matching over bytes.

For each language a context tree holds how often each byte followed each
context of up to three bytes. A byte that a context has not seen costs an
escape and is coded by the next shorter context. With frozen counts the exact
code length of a text under every language is a sum of table entries, and the
language with the shortest code is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlake.llm.tables import slices

ORDER = 3
SLICE_BYTES = 500_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _bytes_and_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, the three bytes before each as one number, and where each text begins."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]]
    at = at - at[0]
    context, before = np.zeros(len(data), np.int32), data
    for k in range(ORDER):
        before = np.concatenate([[10], before[:-1]]).astype(np.uint8)[:len(data)]
        before[at[:-1][at[:-1] < len(data)]] = 10
        context |= before.astype(np.int32) << (8 * k)
    return data, context, at


@dataclass
class LanguageModel:
    """Frozen context trees: the contexts kept, shortest first, and the bits of each byte there in each language."""

    languages: list[str]
    contexts: list[np.ndarray]
    bits: np.ndarray

    @cached_property
    def place(self) -> np.ndarray:
        """Of every three bytes, the longest context that is kept."""
        place, node = np.zeros(1 << (8 * ORDER), np.uint16), 1
        for order, own in enumerate(self.contexts, 1):
            place.reshape(-1, 1 << (8 * order))[:, own] = np.arange(node, node + len(own))
            node += len(own)
        return place

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "place"}

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text under each language."""
        data, context, at = _bytes_and_contexts(texts)
        total = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(at[1:] > at[:-1])
        if len(some):
            bits = self.bits[self.place[context].astype(np.int32) * 256 + data]
            total[some] = np.add.reduceat(bits, at[some], axis=0, dtype=np.float64)
        return total


def fit(labelled: DataFrame, per_language: int = 1000, most_contexts: int = 4096) -> LanguageModel:
    """Learn the context trees from text and lang of ``labelled`` (doc_id, text, lang).

    At most ``per_language`` documents of each language are read, chosen by a
    hash of doc_id. The ``most_contexts`` most frequent contexts stay, at least
    half of them of three bytes however many languages there are; the model
    takes 1 KB for each context and language. Rows with a null lang or text
    teach nothing; without any others the model knows no language.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= per_language).select("doc_id").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, context, at = _bytes_and_contexts(batch.column("text"))
            grams = (context.astype(np.int64) << 8) | data
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in sorted(set(langs)):
                own = [grams[at[i]:at[i + 1]] for i in np.flatnonzero(langs == lang)]
                gram, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})

    found = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
             .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .toPandas())
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], [], np.zeros((0, 0), np.float32))
    lang = np.searchsorted(languages, found["lang"].to_numpy(str))
    context, byte, n = found["gram"].to_numpy() >> 8, found["gram"].to_numpy() & 255, found["n"].to_numpy()
    contexts, below, shorter = [], np.full((1, 256, len(languages)), 1 / 256), np.zeros(1, np.int64)
    levels = []
    for order in range(ORDER + 1):
        own, of = np.unique(context & ((1 << (8 * order)) - 1), return_inverse=True)
        often = np.bincount(of, n)
        room = (most_contexts if order == ORDER else most_contexts // 2) - sum(map(len, levels))
        kept = np.sort(np.argsort(-often, kind="stable")[:max(1, room)])
        new = np.full(len(own), -1)
        new[kept] = np.arange(len(kept))
        use = new[of] >= 0
        counts = np.zeros((len(kept), 256, len(languages)), np.float32)
        np.add.at(counts, (new[of][use], byte[use], lang[use]), n[use])
        if order:
            shorter = np.searchsorted(contexts[-1], own[kept] & ((1 << (8 * (order - 1))) - 1)) if order > 1 else 0 * kept
            if order > 1:
                shorter = np.minimum(shorter, len(contexts[-1]) - 1)
                known = contexts[-1][shorter] == own[kept] & ((1 << (8 * (order - 1))) - 1)
                kept, counts, shorter = kept[known], counts[known], shorter[known]
        seen, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        escape = np.where(seen > 0, kinds / np.maximum(seen + kinds, 1), 1)
        below = np.where(counts > 0, counts / np.maximum(seen + kinds, 1), escape * below[shorter]).astype(np.float32)
        levels.append(below)
        contexts.append(own[kept])
    bits = -np.log2(np.concatenate(levels)).reshape(-1, len(languages)).astype(np.float32)
    return LanguageModel([str(x) for x in languages], contexts[1:], bits)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, the share of the predicted language in the likelihood of the text.

    Whole texts count. A null or empty text, or one without any letter, gets
    ``und`` with score 0, and so does every text if the model knows no
    language. Ties go to the first language in order. Columns that are named
    lang_pred or score already are replaced; all others stay as they are.
    """
    docs = docs.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, "text", SLICE_BYTES):
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            names, share = np.full(len(known), "und", object), np.zeros(len(known))
            if known.any():
                bits = model.code_lengths(batch.column("text"))
                best = bits.argmin(1)
                share = np.where(known, 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1), 0)
                names[known] = np.array(model.languages, object)[best[known]]
            kept = batch.drop_columns(["_letters"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(share)],
                                             [*kept.schema.names, "lang_pred", "score"])

    schema = docs.drop("_letters").schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(score, schema)
