"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlake.llm import hash_search, norm_search, vector_blocks


def _frame(spark, vectors, first=0):
    rows = [(i + first, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def _best(vectors, queries, k):
    """(query, rank, vec_id, score) by comparing each query with every other vector."""
    found = []
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q and len(v) == len(vectors[q]))
        found += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_exact_search_finds_the_largest_products(spark, spread):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(700, 12)) * np.exp(spread * random.normal(size=(700, 1)))
    vectors = [np.floor(200 * v) for v in [*vectors, *vectors[:40], *[vectors[5]] * 30, np.zeros(12)]]
    frame = _frame(spark, vectors)
    found = norm_search.top_products(frame, frame.filter("vec_id % 50 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == _best(vectors, range(0, len(vectors), 50), 10)


def test_high_cosine_buckets_lose_nothing():
    random = np.random.default_rng(4)
    vectors = np.floor(1000 * np.abs(random.normal(1, 0.05, size=(400, 6))))
    ids = np.arange(400)
    for q in range(20):
        exact = norm_search.products(vectors[q:q + 1], vectors)[0]
        bound = float(np.sort(exact[ids != q])[-7])
        (_, near, scores), = norm_search._search(ids[q:q + 1], vectors[q:q + 1], np.array([bound]), ids, vectors, 7)
        order = sorted((-s, i) for i, s in enumerate(exact) if i != q)[:7]
        assert list(zip(-scores, near, strict=True)) == order


def test_large_products_stay_exact():
    a = np.array([[2.0**30 + 1, 3.0]])
    assert norm_search.products(a, a)[0, 0] == (2**30 + 1) ** 2 + 9


def test_few_candidates_other_dimensions_and_empty_tables(spark):
    frame = _frame(spark, [[1, 2], [3, 4], [1, 1, 1], [0, 0]])
    for search in (norm_search.top_products, hash_search.nearest):
        found = {tuple(r)[:3] for r in search(frame, frame.filter("vec_id in (0, 2)"), 5).collect()}
        assert found == {(0, 1, 1), (0, 2, 3)}
        assert search(frame.limit(0), frame.limit(0), 5).count() == 0


def test_vectors_with_missing_or_endless_parts_take_no_part(spark):
    frame = _frame(spark, [[1, 2], None, [None, 1], [float("nan"), 1], [float("inf"), 1], []])
    assert [r[0] for r in frame.filter(vector_blocks.usable(F.col("vector"))).collect()] == [0]


def test_hash_search_recall_and_scores(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:130] = vectors[7]
    frame = _frame(spark, vectors)
    found = hash_search.nearest(frame, frame.filter("vec_id % 100 = 0"), 20, sample_rows=1500).collect()
    exact = _best(vectors, range(0, 6000, 100), 20)
    assert len(found) == len(exact)
    assert len({(r[0], r[2]) for r in found} & {(q, i) for q, _, i, _ in exact}) >= 0.9 * len(exact)
    assert all(abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-12 for r in found)


def test_index_retrieves_every_code_within_the_radius():
    random = np.random.default_rng(9)
    codes = random.integers(0, 256, (500, 4), dtype=np.uint8)
    index = hash_search.Index(codes)
    for query in codes[:40]:
        far = np.bitwise_count(codes ^ query).sum(1)
        assert index.within(query, 11, 1).tolist() == np.flatnonzero(far <= 11).tolist()


def test_index_looks_up_one_set_for_each_substring():
    codes = np.random.default_rng(10).integers(0, 256, (300, 12), dtype=np.uint8)
    index = hash_search.Index(codes)
    for radius in (30, 5):
        index.within(codes[0], radius, 1)
        for own, members in zip(codes.T, index.members, strict=True):
            for value in (0, 77, 255):
                near = np.bitwise_count(own ^ np.uint8(value)) <= radius // 12
                assert np.unpackbits(members[value], count=300).astype(bool).tolist() == near.tolist()


def test_index_gives_the_nearest_codes_if_few_are_within_the_radius():
    codes = np.random.default_rng(11).integers(0, 256, (300, 12), dtype=np.uint8)
    codes[40:44] = codes[0]
    for own, least in ((codes, 9), (codes[:5], 9), (codes[:1], 1)):
        far = np.bitwise_count(own ^ codes[0]).sum(1)
        bound = np.sort(far)[min(least, len(own)) - 1]
        assert hash_search.Index(own).within(codes[0], 2, least).tolist() == np.flatnonzero(far <= bound).tolist()
