"""Grouping misspelt words with the spelling that they most likely stand for.

Two words are near if one edit turns one into the other: a character inserted, deleted or replaced.
To find such pairs without comparing all words, letters are first hashed to a few symbols. In
that small alphabet, all one-edit neighbours of a word can be written out. Near words stay at
most one edit apart when reduced, so each pair meets where a neighbour of one is the other's
reduced form. Pairs that meet are then compared as they are spelt.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.rolling import mixed
from chatframes.llm.storage import in_parts, stored
from chatframes.session import materialize

_BASE = 0x9E3779B97F4A7C15
#: A task passes its counts on when it has this many different words.
_COUNTED = 200_000


def count_words(docs: DataFrame, min_chars: int = 7, text_col: str = "text") -> DataFrame:
    """`word` and `n`: how often each run of Latin letters with at least `min_chars` occurs, A to Z in lower case."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                              ["word", "n"])
        total = Counter()
        for batch in in_parts(batches):
            for text in batch.column(0).to_pylist():
                total.update(runs.findall(text.lower().decode()))  # lower() of bytes leaves accented letters alone
            if len(total) >= _COUNTED:
                yield passed_on()
                total = Counter()
        yield passed_on()

    return (docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
            .mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _codes(words: list[str], symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of reduced words: whose they are, the code, and whether it is the word's own.

    With `neighbours` come those made by deleting a symbol or replacing it with a higher one. An
    insertion is a deletion from the other word and a lower symbol a higher one there, so each pair meets once.
    """
    of_letter = (mixed(np.arange(256, dtype=np.uint64) + np.uint64(1)) % np.uint64(symbols)).astype(np.uint64)
    lengths, found = np.array([len(w) for w in words]), []
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words[i] for i in which).encode("latin-1"), np.uint8).reshape(len(which), length)
        symbol = of_letter[letters] + np.uint64(1)
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, _BASE, dtype=np.uint64)]))
        upto = np.cumsum(symbol * power, axis=1)
        own = upto[:, -1]
        found.append((which, own, True))
        if not neighbours:
            continue
        for higher in range(2, symbols + 1):
            word, at = np.nonzero(symbol < higher)
            found.append((which[word], own[word] + (np.uint64(higher) - symbol[word, at]) * power[at], False))
        # of equal symbols in a row, only the last is deleted, as the others give the same
        word, at = np.nonzero(np.column_stack([symbol[:, 1:] != symbol[:, :-1], np.full(len(which), True)]))
        after = (own[word] - upto[word, at]) * np.uint64(pow(_BASE, -1, 2 ** 64))
        found.append((which[word], upto[word, at] - symbol[word, at] * power[at] + after, False))
    return (np.concatenate([w for w, _, _ in found]), np.concatenate([c for _, c, _ in found]).view(np.int64),
            np.concatenate([np.full(len(w), own) for w, _, own in found]))


def _coded(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 5000):
            which, codes, own = _codes(batch.column("word").to_pylist(), symbols, neighbours)
            columns = [batch.column(c).take(pa.array(which)) for c in ("word", "n")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes), pa.array(own)], ["word", "n", "code", "own"])

    return words.mapInArrow(coded, "word string, n long, code long, own boolean")


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """All pairs of words that one edit sets apart, each once: `word`, `n`, `near`, `near_n`."""
    reduced = _coded(words, symbols, False).select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (_coded(words, symbols, True).join(reduced, "code")
            .where((~F.col("own") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`: where following forms ends. Each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """Every word with the more common word that it is most likely a misspelling of.

    Words are runs of Latin letters (A to Z in lower case) with at least `min_chars` characters and
    `min_count` occurrences. A word's form is the most common of its near words (of equally
    common ones the first in code point order), if that is at least `ratio` (more than 1) times as common.

    Returns one row for each word: `word`, `n`, `n_near` (near words), `form` and `form_n` (null
    where there is none) and `root`, the word that following forms ends at. Null and empty texts have no words,
    repeated rows count each on their own, an empty table gives an empty result, and other columns are ignored.
    """
    words = stored(count_words(docs, min_chars, text_col).where(F.col("n") >= min_count), "words")
    # with so many symbols there are at least as many reduced words as words, however short they are
    symbols = max(2, math.ceil(max(1, words.count()) ** (1 / min_chars)))
    pairs = near_words(words, symbols)
    both = F.explode(F.array(F.struct("word", F.col("near").alias("form"), F.col("near_n").alias("form_n")),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("form"), F.col("n").alias("form_n"))))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = (pairs.select(both.alias("pair")).select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), best))
    common = -F.col("best.order") >= ratio * F.col("n")
    judged = stored(words.join(near, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(common, F.col("best.form")).alias("form"),
                            F.when(common, -F.col("best.order")).alias("form_n")), "near-words")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
