"""Vectors packed into blocks, so that a query set can meet all rows block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000
BLOCK = "ids binary, vectors binary, dim int, longest double"


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Rows of (vec_id, vector array<double>) in blocks of one dimension, with the length of the longest vector."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            vectors = batch.column("vector")
            dims = np.diff(vectors.offsets.to_numpy())
            flat, ends = vectors.flatten().to_numpy(), np.cumsum(dims)
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                step = max(1, BLOCK_BYTES // (8 * int(dim)))
                for k in range(0, len(own), step):
                    some = own[k:k + step]
                    block = flat[(ends[some] - dim)[:, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[some].tobytes()]), pa.array([block.tobytes()]), pa.array([dim], pa.int32()),
                         pa.array([float(np.sqrt((block * block).sum(1)).max())])], BLOCK.replace(",", "").split()[::2])

    return rows.select("vec_id", "vector").mapInArrow(pack, BLOCK)


def meet(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of vectors with every block of queries (qdim) of its dimension, spread evenly over tasks.

    The vectors are dealt out once; the queries, which are fewer, go to each of
    as many parts as the session has shuffle partitions, or blocks if those are
    fewer.
    """
    parts = max(1, min(blocks.count(), int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    everywhere = queries.withColumn("qpart", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return placed.repartition(parts, "dim", "part").join(
        everywhere, F.expr("dim = qdim and part = qpart")).drop("part", "qpart")


def unpack(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a block."""
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, dim)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= bound)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all blocks for each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
