"""Drawing the documents that look most like a target text collection.

Word runs are hashed into a fixed number of buckets. What a bucket tells for or against the
target is one number, so a document's weight is a sum over an array. Adding Gumbel noise to
the weights makes the highest scores a draw without replacement, in proportion to importance.

The lowest score drawn is found without sorting all of them. Each task reports the median of
its scores. The median of those, weighted by how many scores each task still has, has at least
a quarter of all scores on either side, so each pass discards that much or more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.llm.storage import id_key, id_value, in_parts, stored
from chatframes.operators.ordering import number_rows
from chatframes.session import materialize

#: Lower case for A to Z, a space for every other ASCII byte that is no digit or letter.
_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
#: What orders the scores: the highest first, then the smallest id, then the row.
_KEY = ["below", "doc", "row"]
#: So few scores are sorted on the spot.
_FEW = 4096


def _buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of up to `longest` words."""
    words = text.translate(_WORDS).split()
    runs = [crc32(w) for w in words]
    for n in range(2, longest + 1):
        runs += [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
    return len(words), np.array(runs, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                total += np.bincount(_buckets(text, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = (texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
              .mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    result = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.collect():  # at most one row for each bucket
        result[bucket] = n
    return result


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target than in the raw texts."""
    n, s_all, t_all = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise, drawn from a hash so that reruns agree."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle one of a task's keys, and how many it has."""
    keys = [np.column_stack([batch.column(k).to_numpy() for k in _KEY]) for batch in batches if batch.num_rows]
    if keys:
        keys = np.concatenate(keys)
        middle = keys[np.lexsort(keys.T[::-1])[(len(keys) - 1) // 2]]
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (*middle, len(keys))], [*_KEY, "n"])


def _key(values: tuple | None = None) -> Column:
    return F.struct(*(_KEY if values is None else [F.lit(v).cast("long").alias(k) for k, v in zip(_KEY, values)]))


def nth_key(keys: DataFrame, n: int) -> tuple | None:
    """The n-th smallest of distinct keys, or None if there are fewer or n is 0."""
    while n > 0:
        medians = sorted(map(tuple, keys.mapInArrow(_medians, "below long, doc long, row long, n long").collect()))
        left = sum(m[-1] for m in medians)
        if left < n:
            return None
        if left <= _FEW:
            return tuple(sorted(map(tuple, keys.collect()))[n - 1])
        reached = np.cumsum([m[-1] for m in medians])
        pivot = medians[int(np.searchsorted(reached, left / 2))][:-1]
        upto = keys.where(_key() <= _key(pivot)).count()
        if upto == n:
            return pivot
        if upto > n:
            keys = materialize(keys.where(_key() < _key(pivot)))
        else:
            keys, n = materialize(keys.where(_key() > _key(pivot))), n - upto
    return None


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, by likeness to the `target` texts.

    Words are runs of digits, letters A to Z in either case, and characters beyond ASCII. Runs of up to
    `longest` words are weighed.

    Returns one row for each row of `docs`: `doc_id`, `n_features` (word runs), `weight`, `score` and
    `rank`, from 1 for the highest score on, null where the document isn't drawn. Ties go to the smaller id; a
    null id counts as the smallest. Repeated rows count each on their own. A null or empty text has no words and weight 0. An
    empty table gives an empty result, an empty target is one without words, and other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, text_col))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            columns = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words, found = _buckets(text, longest, buckets)
                weight = int(gains[found].sum())
                columns.append((len(found), weight, weight + _noise(seed, doc_id), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*columns))],
                ["doc_id", "n_features", "weight", "score", "n_words"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    scored = stored(texts.mapInArrow(weighed, "doc_id long, n_features long, weight long, score long, n_words long")
                    .withColumn("row", F.monotonically_increasing_id()), "scores")
    keys = (scored.where(F.col("n_words") >= min_words)
            .select((-F.col("score")).alias("below"), id_key(F.col("doc_id")).alias("doc"), "row"))
    last = nth_key(keys, keys.count() * percent // 100)
    drawn = keys.where(_key() <= _key(last)) if last else keys.limit(0)
    return (scored.join(number_rows(drawn, _KEY, "rank").select("row", "rank"), "row", "left")
            .select("doc_id", "n_features", "weight", "score", "rank"))
