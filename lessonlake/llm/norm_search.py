"""Exact search for the largest inner products in buckets of vectors of similar length.

Buckets hold vectors of falling length. The longest vectors give every query a
score that its best matches must reach. For each further bucket this score,
divided by the lengths, becomes a threshold on the cosine. A query for which
no vector of the bucket can reach it skips the bucket. If the threshold is
high, only vectors whose leading coordinate lies in the range that it allows
are multiplied out; if it is low, those that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.llm.vector_blocks import best_of, meet, pack_blocks, ranked, unpack
from lessonlake.sources.storage import cut_lineage

#: Cosine from which the range of one coordinate excludes more vectors than their length does.
HIGH_COSINE = 0.8
QUERIES_AT_ONCE = 256
FOUND = "query_id long, vec_id long, score long"


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in doubles while those hold every sum exactly, else in 64-bit integers."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _search(query_ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors of a bucket with a score of at least ``reach``."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.sqrt((queries * queries).sum(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where((reach > 0) & (own > 0), reach / own, 0) * (1 - 1e-9)
    cosine = needed / max(lengths[0], 1e-300)
    enough = np.searchsorted(-lengths, -needed, side="right")
    by_length = np.flatnonzero((cosine < HIGH_COSINE) & (enough > 0))
    for start in range(0, len(by_length), QUERIES_AT_ONCE):
        some = by_length[start:start + QUERIES_AT_ONCE]
        scores = products(queries[some], vectors[:enough[some].max()])
        for q, row in zip(some, scores, strict=True):
            yield _best(query_ids[q], reach[q], ids[:len(row)], row, k)
    for q in np.flatnonzero((cosine >= HIGH_COSINE) & (enough > 0)):
        lead = int(np.abs(queries[q]).argmax())
        turn, most = np.arccos(np.clip(queries[q, lead] / own[q], -1, 1)), np.arccos(min(1, cosine[q]))
        share = vectors[:enough[q], lead] / lengths[:enough[q]]
        near = np.flatnonzero((share >= np.cos(min(np.pi, turn + most)) - 1e-9)
                              & (share <= np.cos(max(0, turn - most)) + 1e-9))
        yield _best(query_ids[q], reach[q], ids[near], products(queries[q:q + 1], vectors[near])[0], k)


def _best(query: int, reach: float, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    fit = np.flatnonzero((scores >= reach) & (ids != query))
    top = fit[best_of(ids[fit], scores[fit], k)]
    return np.full(len(top), query), ids[top], scores[top]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    Both tables have vec_id and vector, an array<double> of whole numbers; a
    query's own vec_id is no match for it. Returns query_id, rank (from 1, ties
    to the smaller vec_id), vec_id and score; a query with fewer candidates
    gets them all. Only vectors of equal dimension are compared. Scores must
    fit into 64 bits. vec_id must not be null; null vectors must be left out.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    buckets = cut_lineage(pack_blocks(vectors.select("vec_id", "vector", length.alias("_l"))
                                      .repartitionByRange(F.desc("_l"), "vec_id").sortWithinPartitions(F.desc("_l"))))
    longest = (buckets.groupBy("dim").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("top"))
               .select("dim", F.col("top.ids").alias("top_ids"), F.col("top.vectors").alias("top_vectors")))
    asked = pack_blocks(queries).drop("longest").join(longest, "dim")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            query_ids, own = unpack(row["ids"], row["vectors"], row["dim"])
            ids, near = unpack(row["top_ids"], row["top_vectors"], row["dim"])
            least = np.full(len(query_ids), -np.inf)
            place = {q: i for i, q in enumerate(query_ids.tolist())}
            for query, _, scores in _search(query_ids, own, least.copy(), ids, near, k):
                if len(scores) == k:
                    least[place[query[0]]] = scores[-1]
            size = np.maximum(np.sqrt((own * own).sum(1)), 1e-300)
            yield pa.RecordBatch.from_pydict({
                "query_ids": [row["ids"]], "queries": [row["vectors"]], "qdim": pa.array([row["dim"]], pa.int32()),
                "reach": [least.tobytes()], "needed": [float((np.maximum(least, 0) / size).min() * (1 - 1e-9))]})

    asked = cut_lineage(asked.mapInArrow(reach, "query_ids binary, queries binary, qdim int, reach binary, needed double"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            query_ids, own = unpack(row["query_ids"], row["queries"], row["dim"])
            found = list(_search(query_ids, own, np.frombuffer(row["reach"]), *unpack(row["ids"], row["vectors"], row["dim"]), k))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])

    return ranked(meet(buckets, asked).filter("longest >= needed").mapInArrow(search, FOUND), k)
