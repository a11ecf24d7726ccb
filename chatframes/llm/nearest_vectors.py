"""Nearest neighbours by cosine: int8 products with error bounds first, doubles for what survives."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame

from chatframes.llm import vector_tiles

#: Whole-number products up to this many dimensions are exact in single precision (127 * 127 * 1024 < 2**24).
_EXACT_DIMS = 1024


def _quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the step of each, and the length of what rounding took away."""
    step = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(units - codes * step[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for d in range(0, a.shape[1], _EXACT_DIMS):
        total += a[:, d:d + _EXACT_DIMS].astype(np.float32) @ b[:, d:d + _EXACT_DIMS].astype(np.float32).T
    return total


def _first_of_equals(vectors: np.ndarray, most: int) -> np.ndarray:
    """Marks the first `most` of each group of equal rows; later ones lose every tie against them."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.reshape(-1)
    order = np.argsort(group, kind="stable")
    start = np.searchsorted(group[order], group[order])
    keep = np.zeros(len(vectors), dtype=bool)
    keep[order[np.arange(len(order)) - start < most]] = True
    return keep


def nearest(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> list[tuple]:
    """The k largest cosines of each query, as (query id, candidate id, cosine); `c_ids` ascend."""
    keep = _first_of_equals(c, k + 1)
    c_ids, c = c_ids[keep], c[keep]
    # scaled first, so that neither tiny nor huge components lose their squares
    q, c = (x / np.abs(x).max(axis=1, keepdims=True) for x in (q, c))
    q_norm, c_norm = (np.sqrt((x * x).sum(axis=1)) for x in (q, c))
    q_code, q_step, q_lost = _quantised(q / q_norm[:, None])
    c_code, c_step, c_lost = _quantised(c / c_norm[:, None])
    close = _products(q_code, c_code) * q_step[:, None] * c_step
    # |u.v - u'.v'| <= |u| |v - v'| + |u - u'| |v'|, and a quantised vector is at most 1 + its loss long
    error = c_lost + q_lost[:, None] * (1 + c_lost) + 1e-9
    own = q_ids[:, None] == c_ids
    least = np.where(own, -np.inf, close - error)
    bar = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(q), -np.inf)
    left = (close + error >= bar[:, None]) & ~own
    out = []
    for i in np.flatnonzero(left.any(axis=1)):
        j = np.flatnonzero(left[i])
        cosine = (q[i] * c[j]).sum(axis=1) / (q_norm[i] * c_norm[j])
        best = heapq.nsmallest(k, zip((-cosine).tolist(), c_ids[j].tolist()))
        out += [(int(q_ids[i]), v, -s) for s, v in best]
    return out


def nearest_vectors(vectors: DataFrame, k: int = 5, every: int = 50, id_col: str = "vec_id",
                    vector_col: str = "embedding", tile: int = 4096) -> DataFrame:
    """For each vector whose id is divisible by `every`, the k others of largest cosine.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, ties to the smaller id; fewer than k
    rows where there are fewer others. The search is exact: int8 products only rule out pairs
    that their error bound keeps below the k-th best. Vectors that are null, zero, or hold a null
    or non-finite component take no part, nor do rows without an id. Vectors are compared with
    those of equal length. Rows that repeat an id count once. Other columns are ignored.
    """
    return vector_tiles.best_pairs(vector_tiles.usable(vectors, id_col, vector_col, zero=False), every, k, "double",
                                   tile, lambda *cell: nearest(*cell, k))
