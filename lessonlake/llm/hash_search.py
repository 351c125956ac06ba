"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become codes of a few hundred bits, the signs after rotations that are
learned from a sample. Codes are cut into substrings of eight bits, and each
block of vectors has an index from the values of every substring to its
members. If two codes differ in at most r bits, one of m substrings differs in
at most r / m, so probing all values that near in every index retrieves each
code within the radius. What it retrieves is ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.llm.vector_blocks import best_of, meet, pack_blocks, ranked, unpack
from lessonlake.sources.storage import cut_lineage

VALUES = np.arange(256, dtype=np.uint8)


@dataclass
class Codes:
    """Rotations that turn vectors into codes, and the radius within which neighbours are sought."""

    turn: np.ndarray
    centre: np.ndarray
    longest: float
    radius: int = 0

    def signs(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes. An extra coordinate makes all candidates equally long, so angles follow products."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.packbits((np.column_stack([vectors, rest]) - self.centre) @ self.turn > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, bits: int = 256, k: int = 20, recall: float = 0.97,
                rounds: int = 15, seed: int = 5) -> Codes:
    """Fit rotations whose signs lose least of the sample, and the radius that holds ``recall`` of its neighbours.

    Each rotation is turned in rounds towards the corners that its signs name.
    In all rows neighbours are nearer than in a sample, so the radius is on the
    safe side.
    """
    random = np.random.default_rng(seed)
    dim = sample.shape[1] + 1
    codes = Codes(np.zeros((dim, 0)), np.zeros(dim), longest)
    rest = np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))
    whole = np.column_stack([sample, rest])
    codes.centre = np.append(np.zeros(dim - 1), rest.mean())
    turns = []
    while sum(t.shape[1] for t in turns) < bits:
        turn = np.linalg.qr(random.normal(size=(dim, dim)))[0]
        for _ in range(rounds):
            corner = np.where((whole - codes.centre) @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd((whole - codes.centre).T @ corner)
            turn = left @ right
        turns.append(turn)
    codes.turn = np.hstack(turns)[:, :bits]
    asked = sample[:200]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    far = np.bitwise_count(codes.signs(asked, query=True)[:, None] ^ codes.signs(sample)[near]).sum(2)
    codes.radius = int(np.quantile(far, recall)) if far.size else bits
    return codes


def words(codes: np.ndarray) -> np.ndarray:
    """Codes as columns of 64-bit words, the last one filled up with zeros: fewer parts to compare than bytes."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64).T)


class Index:
    """Members of a block by each value that a substring of a query's code may have, as bit sets.

    The set of a value holds all members whose own substring is near enough to
    it, so a query looks up one set for each of its substrings.
    """

    def __init__(self, codes: np.ndarray):
        self.substrings, self.words = codes.T, words(codes)
        self.reach, self.members = -1, []

    def _gather(self, reach: int) -> None:
        """Make the sets for substrings that differ in at most ``reach`` bits."""
        self.reach = reach
        self.members = [np.packbits(np.bitwise_count(own ^ VALUES[:, None]) <= reach, axis=1) for own in self.substrings]

    def within(self, query: np.ndarray, radius: int, least: int) -> np.ndarray:
        """All members within the radius of a query's code, or the ``least`` nearest if those are more."""
        if self.reach != radius // len(self.substrings):
            self._gather(radius // len(self.substrings))
        size, asked = self.words.shape[1], words(query[None])
        found = np.bitwise_or.reduce([members[value] for value, members in zip(query, self.members, strict=True)])
        place = np.flatnonzero(np.unpackbits(found, count=size))
        far = np.bitwise_count(self.words.take(place, axis=1) ^ asked).sum(0, dtype=np.int32)
        near = place[far <= radius]
        if len(near) >= min(least, size):
            return near
        far = np.bitwise_count(self.words ^ asked).sum(0, dtype=np.int32)
        return np.flatnonzero(far <= np.partition(far, min(least, size) - 1)[min(least, size) - 1])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 4000, bits: int = 256) -> DataFrame:
    """About the ``k`` vectors with the largest inner product with each query.

    Both tables have vec_id and vector (array<double>); a query's own vec_id is
    no match for it. Returns query_id, rank (from 1, ties to the smaller
    vec_id), vec_id and score, the exact product; a query with fewer candidates
    gets them all. Codes are learned from ``sample_rows`` vectors chosen by a
    hash of vec_id; every vector is indexed. Only vectors of equal dimension are
    compared. vec_id must not be null; null vectors must be left out.
    """
    blocks = cut_lineage(pack_blocks(vectors))
    longest = {r["dim"]: r["l"] for r in blocks.groupBy("dim").agg(F.max("longest").alias("l")).collect()}
    learned = {}
    for dim, most in longest.items():
        rows = vectors.filter(F.size("vector") == dim).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
        learned[dim] = learn_codes(np.array([r["vector"] for r in rows.select("vector").collect()]), most, bits, k)
    sent = vectors.sparkSession.sparkContext.broadcast(learned)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            codes = sent.value[row["dim"]]
            ids, own = unpack(row["ids"], row["vectors"], row["dim"])
            query_ids, asked = unpack(row["query_ids"], row["queries"], row["dim"])
            index, found = Index(codes.signs(own)), []
            for query, vector, code in zip(query_ids, asked, codes.signs(asked, query=True), strict=True):
                near = index.within(code, codes.radius, k + 1)
                near = near[ids[near] != query]
                scores = own[near] @ vector
                top = best_of(ids[near], scores, k)
                found.append((np.full(len(top), query), ids[near[top]], scores[top]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             ["query_id", "vec_id", "score"])

    asked = cut_lineage(pack_blocks(queries)).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                                                     F.col("dim").alias("qdim"))
    return ranked(meet(blocks, asked).mapInArrow(search, "query_id long, vec_id long, score double"), k)
