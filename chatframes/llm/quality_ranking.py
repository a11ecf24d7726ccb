"""A quality score for documents, learnt from pairs by the Bradley-Terry model.

In each pair a good document beats a bad one with a probability that depends on the
difference of their scores. Scores are linear in a few figures about the text, so
learning is logistic regression on differences of these figures, without an intercept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.rolling import word_bounds, word_codes
from chatframes.llm.storage import stored

#: Labelled documents that are paired with each other, about.
BLOCK = 10_000
#: Pairs that are formed in a block, about, if it has so many.
PAIRS = 100_000

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "stop": b".!?", "comma": b",;:", "quote": b"\"'()-", "line": b"\n", "space": b" \t"}


def text_figures(text: str) -> np.ndarray:
    """Figures that tell running prose from repetition, shouting, symbols and lists."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    n = max(1, len(data))
    counts = np.bincount(data, minlength=256)
    shares = [counts[list(c)].sum() / n for c in _CLASSES.values()]
    other = counts[:128].sum() / n - sum(shares)
    start, end = word_bounds(data)
    words, lengths = word_codes(data, lower=True), end - start
    m = max(1, len(words))
    same = np.unique(words, return_counts=True)[1]
    # distinct words grow slower than the text, so their number is taken against its root
    figures = [*shares, other, counts[ord("!")] / m, lengths.mean() / 10 if len(lengths) else 0, lengths.std() / 10 if
               len(lengths) else 0, len(same) / m, np.log1p(len(same)) - 0.75 * np.log1p(len(words)),
               same.max(initial=0) / m, (words[1:] == words[:-1]).mean() if len(words) > 1 else 0, np.log1p(m) / 10,
               float(m < 20)]
    return np.concatenate([figures, np.sqrt(np.maximum(figures, 0))])


@dataclass(frozen=True)
class Ranking:
    """What turns a text's figures into a score from 0 to 1."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float
    passing: float

    def scores(self, figures: np.ndarray) -> np.ndarray:
        """`passing` where a raw score lies on the threshold, and more above it."""
        raw = (figures - self.centre) @ self.weights - self.threshold + np.log(self.passing / (1 - self.passing))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _sum_over(blocks: DataFrame, figure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what `figure` makes of the good and the bad documents of each block; a task sends one short array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.to_pylist():
                part = figure(*(np.frombuffer(block[kind], np.float32).reshape(-1, block["width"]).astype(float)
                                for kind in ("good", "bad")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["total"])

    return np.sum([r["total"] for r in blocks.mapInArrow(run, "total array<double>").collect()], axis=0)


def _pairs(good: np.ndarray, bad: np.ndarray) -> Iterator[np.ndarray]:
    """Differences of pairs of a good and a bad document; each document of the block is in some of them."""
    fewer, more = sorted((len(good), len(bad)))
    places = np.arange(more)
    for shift in range(min(fewer, math.ceil(PAIRS / max(1, more)))):
        yield good[places % len(good)] - bad[(places + shift) % len(bad)]


def _quantile(blocks: DataFrame, weights: np.ndarray, kinds: np.ndarray, share: float) -> float:
    """The raw score below which this share of all documents lies. `kinds`: the shares of good and bad ones."""
    low, high = -1000.0, 1000.0
    for _ in range(3):  # each time within one step of the last scale
        edges = np.linspace(low, high, 1001)
        counts = _sum_over(blocks, lambda good, bad: np.concatenate([
            np.bincount(np.searchsorted(edges, x @ weights), minlength=1002) for x in (good, bad)])).reshape(2, -1)
        below = np.cumsum(kinds @ (counts / counts.sum(axis=1, keepdims=True)))
        place = min(max(int(np.searchsorted(below, share)), 1), 1000)
        low, high = edges[place - 1], edges[place]
    return float(high)


def learn(blocks: DataFrame, sizes: np.ndarray, passing: float, penalty: float = 1e-3) -> Ranking:
    """Fit the ranking to pairs of a good and a bad document, by Newton's method with one short job for each step.

    `blocks` come from :func:`_in_blocks`, and `sizes` are the numbers of good and bad documents. The threshold is the
    quantile of all scores below which the share of bad documents lies.
    """
    sums = _sum_over(blocks, lambda *both: np.stack([[np.full(x.shape[1], len(x)), x.sum(axis=0), (x * x).sum(axis=0)] for x in both]))
    kinds, half = sizes / sizes.sum(), 0.5 / sizes.sum()
    n, total, squares = sums.reshape(2, 3, -1).transpose(1, 0, 2)
    centre = kinds @ (total / n)
    spread = np.sqrt(np.maximum(kinds @ (squares / n) - centre ** 2, 0)) + 1e-6
    width = len(centre)
    w = np.zeros(width)

    def slope_and_curve(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        out = np.zeros((width + 2, width))
        for ahead in _pairs(good / spread, bad / spread):
            p = 1 / (1 + np.exp(np.clip(ahead @ w, -30, 30)))  # how likely the bad one wins
            out += np.vstack([np.full(width, len(ahead)), -ahead.T @ p, (ahead * (p * (1 - p))[:, None]).T @ ahead])
        return out

    for _ in range(30):
        pairs, slope, *curve = _sum_over(blocks, slope_and_curve).reshape(-1, width)
        step = np.linalg.solve(np.array(curve) / pairs + penalty * np.eye(width), slope / pairs + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    weights = w / spread
    below, above = (_quantile(blocks, weights, kinds, kinds[1] + side) for side in (-half, half))  # two neighbouring scores
    return Ranking(centre, weights, below + kinds[0] * (above - below) - float(centre @ weights), passing)


def _in_blocks(rows: DataFrame, sizes: dict[bool, int]) -> DataFrame:
    """Labelled figures dealt at random to blocks of some thousand, one row each, that all hold both kinds.

    Where one kind is too scarce for that, each of its documents goes to several blocks.
    """
    number, scarce = math.ceil(sum(sizes.values()) / BLOCK), sizes[True] < sizes[False]
    copies = math.ceil(number * 32 / min(sizes.values())) if number > 1 else 1
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("good") == scarce, copies).otherwise(1)))
    dealt = rows.select("good", "figures", "_id", copy.alias("copy")).withColumn("place", F.xxhash64("_id", "copy"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(good, figures) for batch in batches for good, figures in zip(*(c.to_pylist() for c in batch.columns))]
        if rows:
            kinds = {kind: np.array([f for good, f in rows if good == wanted], np.float32)
                     for kind, wanted in (("good", True), ("bad", False))}
            yield pa.RecordBatch.from_pylist([{**{k: x.tobytes() for k, x in kinds.items()}, "width": len(rows[0][1])}])

    return (dealt.repartitionById(number, F.pmod("place", F.lit(number)).cast("int")).sortWithinPartitions("place", "_id")
            .select("good", "figures").mapInArrow(pack, "good binary, bad binary, width long"))


def fit_ranking(docs: DataFrame, labels: DataFrame, label_col: str = "quality", passing: float = 0.7,
                id_col: str = "doc_id", text_col: str = "text") -> Ranking:
    """Learn from all labelled documents (1 good, 0 bad). Rows with a null id or label are left out.

    Without both kinds of documents nothing can be learnt, and every text gets the passing score.
    """
    marks = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("good")).dropna()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # figures are far shorter than texts, so they are what meets the labels
    rows = stored(_figures(texts, ["_id"]).join(marks, "_id"), "labelled-figures")
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        width = len(text_figures(""))
        return Ranking(np.zeros(width), np.zeros(width), 0.0, passing)
    return learn(stored(_in_blocks(rows, sizes), "labelled-blocks"), np.array([sizes[True], sizes[False]]), passing)


def _figures(texts: DataFrame, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_figures(t.as_py() or "").tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(rows, pa.list_(pa.float32()))],
                                             [*keep, "figures"])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.mapInArrow(run, f"{kinds}, figures array<float>")


def score_documents(docs: DataFrame, ranking: Ranking, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """Add `score_col`, from 0 to 1, to every row; a null text is scored as an empty one.

    Only the text counts. All rows and other columns stay; a column that has the new one's name is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                figures = np.stack([text_figures(t.as_py() or "") for t in batch.column(text_col)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranking.scores(figures))],
                                                 [*batch.schema.names, score_col])

    rest = docs.drop(score_col)
    return rest.mapInArrow(run, rest.limit(0).withColumn(score_col, F.lit(0.0)).schema)
