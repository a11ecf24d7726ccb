"""Joining documents whose sets of word n-grams are similar, and grouping them.

All sets are sorted by one order of n-grams, frequent ones last. Two sets as similar as asked
share an n-gram near their beginnings, so only these prefixes are indexed. Equal sets count as
one. Candidates meet in two rounds. In the first, each set is tried against a few partners, the
sets that begin closest to it; this joins large groups of near copies at the cost of a few
comparisons for each member. The second tries every other pair that its prefixes allow, unless
the two are in one group already. So no link that changes a group is missed, yet no group is
compared pair by pair.

Comparisons walk a prefix tree. A set's partners are stored in it in the common order, so
partners that begin alike share the count of matches so far, and a branch is left as soon as
its remaining length can't reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm.components import component_labels
from chatframes.llm.rolling import Rolling, word_bounds, word_codes
from chatframes.llm.storage import id_key, id_value, in_parts, stored

#: The most n-grams that are known as frequent. They only set the order, never what is found.
_FREQUENT = 500_000
#: Bits of the filter that tells which sets are needed for comparisons; false hits cost time alone.
_FILTER_BITS = 2 ** 26
#: Sort keys from here on belong to frequent n-grams.
_FIRST_FREQUENT = np.uint64(2 ** 63)
#: Partners that a set is tried against in the first round. All others are left to the second.
_TRIES = 3
#: Partners of one set that are compared in one group.
_PARTNERS = 256


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes; all its words as one if there are fewer than n.

    Texts are hashed together, some at a time, and then cut apart.
    """
    for i in range(0, len(texts), 64):
        some = texts[i:i + 64]
        data = np.frombuffer(b" ".join(some), dtype=np.uint8)
        words = Rolling(word_codes(data, lower=True))
        ends = np.searchsorted(word_bounds(data)[0], np.cumsum([len(t) + 1 for t in some]))
        grams = words.all_of(n, max(0, int(ends[-1]) - n + 1))
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            if end - start >= n:
                yield np.unique(grams[start:end - n + 1])
            else:
                yield words.spans(np.array([start]), end - start) if end > start else grams[:0]


def _set_id(grams: np.ndarray) -> int:
    return int(grams.sum(dtype=np.uint64).view(np.int64))


class _Order:
    """The common order: n-grams by hash, but frequent ones last, the most frequent at the end."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        by_hash = np.argsort(grams)
        self._grams = grams[by_hash]
        rank = np.empty(len(grams), dtype=np.uint64)
        rank[np.lexsort((grams, counts))] = np.arange(len(grams), dtype=np.uint64)
        self._rank = rank[by_hash]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """The grams as sort keys, sorted: half the hash, or above all of these the rank among frequent ones."""
        keys = grams >> np.uint64(1)
        if len(self._grams):
            at = np.minimum(np.searchsorted(self._grams, grams), len(self._grams) - 1)
            known = self._grams[at] == grams
            keys[known] = self._rank[at[known]] + _FIRST_FREQUENT
        keys.sort()
        return keys


def _needed(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many n-grams two sets of these sizes must share."""
    return F.ceil((size_a + size_b) * percent / F.lit(100.0 + percent) - 1e-9)


def _documents(texts: DataFrame, n: int) -> DataFrame:
    """One row for each document with its set's size and id, and rows that count n-grams seen in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 5000):
            sets = list(ngram_sets(batch.column("text").to_pylist(), n))
            ids = [_set_id(s) if len(s) else None for s in sets]
            grams, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            again = counts > 1
            some, none = again.sum(), len(sets)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(batch.column(c).to_pylist() + [None] * some, pa.int64()) for c in ("doc", "hash")),
                 pa.array([*map(len, sets)] + [None] * some, pa.int64()), pa.array(ids + [None] * some, pa.int64()),
                 pa.array([None] * none + grams[again].view(np.int64).tolist(), pa.int64()),
                 pa.array([None] * none + counts[again].tolist(), pa.int64())],
                ["doc", "hash", "size", "set", "gram", "n"])

    return texts.mapInArrow(run, "doc long, hash long, size long, set long, gram long, n long")


def _prefixes(texts: DataFrame, n: int, percent: int, order) -> DataFrame:
    """The beginning of each set, one row for each n-gram: `gram`, `set`, `size`, `cut` (its length), `at`.

    Beginnings that reach into the frequent n-grams are those of common texts, with many sets to
    tell apart. They are indexed as far as the middle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in in_parts(batches):
            parts = []
            for grams in ngram_sets(batch.column("text").to_pylist(), n):
                if len(grams) and (key := _set_id(grams)) not in done:
                    done.add(key)
                    size, keys = len(grams), order.value(grams)
                    cut = size - -(-size * percent // 100) + 1
                    if keys[cut - 1] >= _FIRST_FREQUENT:
                        cut = max(cut, size // 2)
                    parts.append((keys[:cut].view(np.int64), np.full(cut, key), np.full(cut, size), np.full(cut, cut),
                                  np.arange(cut)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in zip(*parts)],
                                                 ["gram", "set", "size", "cut", "at"])

    return texts.select("text").mapInArrow(run, "gram long, set long, size long, cut long, at long")


def _full_sets(texts: DataFrame, wanted: DataFrame, n: int, order) -> DataFrame:
    """`set` and `grams` (in the common order) of at least the wanted sets."""
    bit = F.pmod(F.col("set"), F.lit(_FILTER_BITS))
    words = (wanted.groupBy(F.expr(f"cast(pmod(set, {_FILTER_BITS}) div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(set, {_FILTER_BITS}) % 64 as int))")).alias("bits")))
    bits = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    found = words.toPandas()  # at most a fixed number of words, whatever the number of sets
    bits[found["word"]] = found["bits"]
    table = texts.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in in_parts(batches):
            keys, rows = [], []
            for grams in ngram_sets(batch.column("text").to_pylist(), n):
                if len(grams) and (key := _set_id(grams)) not in done:
                    place = key % _FILTER_BITS
                    if int(table.value[place // 64]) >> (place % 64) & 1:
                        done.add(key)
                        keys.append(key)
                        rows.append(order.value(grams).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(rows, pa.binary())], ["set", "grams"])

    return texts.select("text").mapInArrow(run, "set long, grams binary").dropDuplicates(["set"])


def similar_in_tree(one: np.ndarray, partners: Iterable[tuple[int, np.ndarray]], percent: int) -> list[int]:
    """Which partners are similar to one set, by a walk over the prefix tree of the partners.

    Partners in sorted order visit the tree depth-first; `matches` holds, for each step of the
    current path, how many n-grams it shares with the set so far.
    """
    inside, found = set(one.tolist()), []
    path: list[int] = []
    matches = [0]
    for partner, grams in sorted((p[1].tolist(), p[0]) for p in partners):
        need = -(-percent * (len(one) + len(partner)) // (100 + percent))
        shared = 0
        while shared < len(path) and shared < len(partner) and path[shared] == partner[shared]:
            shared += 1
        del path[shared:], matches[shared + 1:]
        size = len(partner)
        while len(path) < size and matches[-1] + size - len(path) >= need:
            gram = partner[len(path)]
            path.append(gram)
            matches.append(matches[-1] + (gram in inside))
        if len(path) == size and matches[-1] >= need:
            found.append(grams)
    return found


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int, order) -> DataFrame:
    """Those of the candidate pairs `a`, `b` that are similar."""
    sets = stored(_full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("set")), n, order), "ngram-sets")
    part = F.pmod(F.xxhash64("b"), F.ceil(F.count("*").over(Window.partitionBy("a")) / _PARTNERS))
    pairs = pairs.withColumn("part", part)
    partners = pairs.join(sets.withColumnRenamed("set", "b"), "b")
    ones = (pairs.select("a", "part").distinct().join(sets.withColumnRenamed("set", "a"), "a")
            .select(F.col("a").alias("one"), F.col("part").alias("slot"), F.col("grams").alias("own")))

    def compare(one: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(others):
            return pd.DataFrame({"a": [], "b": []})
        rows = ((b, np.frombuffer(g, dtype=np.uint64)) for b, g in zip(others["b"].tolist(), others["grams"]))
        found = similar_in_tree(np.frombuffer(one["own"][0], dtype=np.uint64), rows, percent)
        return pd.DataFrame({"a": [one["one"][0]] * len(found), "b": found})

    return ones.groupBy("one", "slot").cogroup(partners.groupBy("a", "part")).applyInPandas(compare, "a long, b long")


def group_similar(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    Words are runs without ASCII white space, with A-Z in lower case. A document's set holds its
    distinct n-grams, or all its words as one if it has fewer. Documents link when their sets share
    at least `percent` of their union; `component_id` is the smallest id that links lead to. A text
    that is null or has no words has an empty set and links with nothing. Repeated rows link like
    other equal documents, a null id counts as the smallest, an empty table gives an empty result,
    and other columns are ignored.
    """
    return (_grouped(docs, n, percent, id_col, text_col)
            .select(id_value(F.col("doc")).alias("doc_id"), F.col("size").alias("n_shingles"),
                    id_value(F.col("least.doc")).alias("component_id")))


def _hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def _grouped(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """`doc`, `hash` (of the text) and `size` of each row, and `least`: the smallest `doc` and `hash` of its group."""
    spark = docs.sparkSession
    texts = docs.select(id_key(F.col(id_col)).alias("doc"), _hash(text_col).alias("hash"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    first = stored(_documents(texts, n), "document-sets")
    frequent = (first.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).where("n >= 4")
                .orderBy(F.desc("n"), "gram").limit(_FREQUENT).toPandas())
    order = spark.sparkContext.broadcast(_Order(frequent["gram"].to_numpy(np.int64).view(np.uint64),
                                                frequent["n"].to_numpy()))

    of_gram = Window.partitionBy("gram")
    before = F.row_number().over(Window.partitionBy("set").orderBy("at")) - 1
    index = stored(_prefixes(texts, n, percent, order)
                   .withColumn("differ", F.min("set").over(of_gram) != F.max("set").over(of_gram))
                   .where("differ").drop("differ").dropDuplicates(["gram", "set"]).withColumn("before", before),
                   "shared-prefixes")

    def may_link(a: str, b: str) -> Column:
        """Whether two sets with an n-gram in common at these places can still be similar.

        What comes before can match only where other sets hold it too, what follows may match in full.
        """
        most = (F.least(f"{a}.before", f"{b}.before")
                + F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at")))
        return most >= _needed(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)

    hubs = index.groupBy("gram").agg(F.min(F.struct("at", "set", "size", "cut", "before")).alias("hub")).select("gram", "hub.*")
    stars = index.alias("y").join(hubs.alias("x"), "gram").where("x.set != y.set").where(may_link("x", "y"))
    nearest = (stars.groupBy(F.col("x.set").alias("a"), F.col("y.set").alias("b")).agg(F.count("*").alias("shared"))
               .where("shared > 1")
               .withColumn("try", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("shared"), F.desc("a"))))
               .where(F.col("try") <= _TRIES).select("a", "b"))
    links = stored(_links(stored(nearest, "first-pairs"), texts, n, percent, order), "first-links")

    labels = component_labels(links)
    labelled = stored(index.join(labels, index["set"] == labels["node"], "left")
                      .select(*index.columns, F.coalesce("label", "set").alias("label")), "labelled-prefixes")
    # of each n-gram's sets, those outside the group of the first one meet all others
    main = (labelled.groupBy("gram").agg(F.min(F.struct("at", "set", "label"))["label"].alias("main"),
                                         F.min("label").alias("low"), F.max("label").alias("high"))
            .where("low != high").select("gram", "main"))
    mixed_grams = labelled.join(main, "gram")
    need = _needed(F.col("x.size"), F.col("y.size"), percent)
    # what similar sets share begins where both have as much left as they must share
    begins = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) >= need
    # and they share this much within their beginnings, whichever ends first
    least = need - F.greatest(F.col("x.size") - F.col("x.cut"), F.col("y.size") - F.col("y.cut"))
    rest = (mixed_grams.where("label != main").alias("x").join(mixed_grams.alias("y"), "gram")
            .where("x.label != y.label and (y.label = y.main or x.set < y.set)").where(begins)
            .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"), least.alias("least"))
            .distinct())
    beginnings = mixed_grams.groupBy("set").agg(F.collect_list("gram").alias("grams"))
    likely = (rest.join(beginnings.select(F.col("set").alias("a"), F.col("grams").alias("grams_a")), "a")
              .join(beginnings.select(F.col("set").alias("b"), F.col("grams").alias("grams_b")), "b")
              .where(F.size(F.array_intersect("grams_a", "grams_b")) >= F.col("least")).select("a", "b"))
    more = _links(stored(likely, "further-pairs"), texts, n, percent, order)
    labels = component_labels(links.unionByName(more))

    documents = first.where("size is not null").select("doc", "hash", "size", "set")
    members = documents.where("set is not null").join(labels, F.col("set") == F.col("node"), "left")
    members = members.withColumn("group", F.coalesce("label", "set"))
    row = F.struct("doc", "hash")
    least = members.groupBy("group").agg(F.min(row).alias("least"))
    return (members.join(least, "group").select("doc", "hash", "size", "least")
            .unionByName(documents.where("set is null").select("doc", "hash", "size", row.alias("least"))))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows that share both id and text count as one. Of different texts with the smallest id, one stays.
    """
    # longer than all of the table's own column names, so free
    key, digest, empty = (f"{max(docs.columns, key=len)}_{name}" for name in ("key", "hash", "empty"))
    kept = (_grouped(docs, n, percent, id_col, text_col)
            .select(F.col("least.doc").alias(key), F.col("least.hash").alias(digest)).distinct())
    return (docs.withColumn(key, id_key(F.col(id_col))).withColumn(digest, _hash(text_col))
            .withColumn(empty, F.col(text_col).isNull()).join(kept, [key, digest], "left_semi")
            .dropDuplicates([key, digest, empty]).select(*docs.columns))
