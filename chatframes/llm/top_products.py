"""Exact top-k by inner product, with block-at-a-time pruning.

Vectors are read as documents over terms: component i is the weight of term i. A tile's
documents lie in blocks of neighbouring ids. Each block keeps the extremes of every term's
weight, whose products with the query's weights add up to a bound on any score inside.
Blocks are opened from the highest bound down and scored through their own rows (the
forward index), until no bound reaches the k-th best score.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm import vector_tiles


def top_products(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int,
                 rows: int = 128) -> list[tuple]:
    """The k largest inner products of each query, as (query id, candidate id, product); `c_ids` ascend."""
    # doubles hold whole numbers exactly up to 2**53; beyond, Python's integers do
    most = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, q.shape[1])
    if most >= 2 ** 53:
        q, c = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (q, c))
    cuts = np.arange(0, len(c), rows)
    high, low = np.maximum.reduceat(c, cuts), np.minimum.reduceat(c, cuts)
    zero = q * 0
    bounds = np.maximum(q, zero) @ high.T + np.minimum(q, zero) @ low.T
    out = []
    for i, query in enumerate(q):
        best: list[tuple] = []  # a heap with the worst kept pair on top
        for block in np.argsort(-bounds[i], kind="stable"):
            if len(best) == k and bounds[i][block] < best[0][0]:
                break
            part = slice(cuts[block], cuts[block] + rows)
            scores, ids = c[part] @ query, c_ids[part]
            if len(best) == k:
                hopeful = scores >= best[0][0]
                scores, ids = scores[hopeful], ids[hopeful]
            for pair in zip(scores.tolist(), (-ids).tolist()):
                if -pair[1] != q_ids[i]:
                    if len(best) < k:
                        heapq.heappush(best, pair)
                    else:
                        heapq.heappushpop(best, pair)
        out += [(int(q_ids[i]), -v, int(s)) for s, v in best]
    return out


def top_inner_products(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding", tile: int = 8192) -> DataFrame:
    """For each vector whose id is divisible by `every`, the k others of largest integer inner product.

    Components count as floor(scale * x). Returns `query_id`, `rank` (from 1), `vec_id` and
    `score` (long), ties to the smaller id; fewer than k rows where there are fewer others. Vectors
    that are null or hold a null or non-finite component take no part, nor do rows without an id.
    Vectors are compared with those of equal length. Rows that repeat an id count once. A product
    that no long can hold ends the job with an error. Other columns are ignored.
    """
    whole = (vector_tiles.usable(vectors, id_col, vector_col, zero=True)
             .withColumn("v", F.transform("v", lambda x: F.rint(x * scale) - F.when(F.rint(x * scale) > x * scale, 1.0)
                                          .otherwise(0.0))))
    return vector_tiles.best_pairs(whole, every, k, "long", tile, lambda *cell: top_products(*cell, k))
