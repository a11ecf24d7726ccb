"""Vector searches against brute force, with ties, copies and vectors that take no part."""

import numpy as np
import pytest

from chatframes.llm.nearest_vectors import nearest_vectors
from chatframes.llm.top_products import top_inner_products


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    found = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    found += [(400 + i, found[7][1]) for i in range(60)]
    return found


ODD = [(1000, None), (1010, [0.0] * 8), (1020, [1.0, None] + [0.0] * 6), (1030, [float("nan")] * 8),
       (1040, [float("inf")] * 8), (None, [1.0] * 8)]


def _table(spark, rows):
    frame = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, rank int, score double")
    return frame.repartition(3)


@pytest.mark.parametrize("tile", [50, 4096])
def test_nearest(spark, vectors, tile):
    ids, m = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    expected = {}
    for q in ids[ids % 10 == 0]:
        cosine = unit @ unit[q]
        cosine[q] = -2
        expected[int(q)] = ids[np.lexsort((ids, -cosine.round(12)))[:5]].tolist()
    got = {}
    for r in nearest_vectors(_table(spark, vectors + ODD), k=5, every=10, tile=tile).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == expected


@pytest.mark.parametrize("tile", [50, 8192])
def test_top_products(spark, vectors, tile):
    rows = vectors + ODD[1:2]
    ids, m = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = m @ m[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:10]
        expected += [(int(ids[at]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    got = top_inner_products(_table(spark, vectors + ODD), k=10, every=10, tile=tile).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_none_and_few(spark):
    few = [(0, [1.0, 2.0]), (1, [2.0, 1.0])]
    for search in (nearest_vectors, top_inner_products):
        assert search(_table(spark, [])).count() == 0
        assert [(r.query_id, r.vec_id) for r in search(_table(spark, few)).collect()] == [(0, 1)]
