"""Finding stretches of text that occur more than once, without comparing documents in pairs.

A window is `length` consecutive units (bytes or words) of one document. Windows are
dealt into blocks: the smallest hash among the short grams at a window's start marks
an anchor, and neighbouring windows with one anchor form a block. The choice depends
only on text inside the window, so copies of a window get the same anchor wherever
they stand. There are about `2 / stride` blocks for each unit of text, and most of
them drop out once the text behind their anchor proves to be unique. Only what is
left is looked up window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm.rolling import Rolling, byte_codes, mixed, window_minima, word_codes
from chatframes.llm.storage import id_key, stored

#: A block's place is its first window's start times this, plus its number of further windows.
PLACE = 1024
#: Stands for the number of further windows where a document has no whole window left.
TAIL = PLACE - 1
#: What tells the texts apart: the id, and a number for texts that share one.
KEY = ["doc", "version"]
#: Ids are dealt into so many groups to note where some id has several texts.
_ID_GROUPS = 1 << 16
#: A group is large if it holds over one in so many rows, so there are fewer large groups than this.
_LARGE = 10_000


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc`, `version` and `text` of each row; equal keys mean equal texts.

    `version` is a hash of the text where an id may have several texts, as null often has.
    Elsewhere it is 0, which takes next to no room in the tables made from the texts.
    """
    texts = docs.select(id_key(F.col(id_col)).alias("doc"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    group = F.pmod(F.hash("doc"), F.lit(_ID_GROUPS))
    several = stored(texts.select("doc", F.xxhash64("text").alias("hash")).groupBy("doc")
                     .agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high")
                     .select(group.alias("group")).distinct(), "shared-ids")
    return (texts.withColumn("group", group)
            .join(F.broadcast(several.withColumn("several", F.lit(True))), "group", "left")
            .select("doc", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0)).alias("version"), "text"))


def with_copies(texts: DataFrame) -> DataFrame:
    """Add `first` and `copies`, the smallest id and the number of documents with this very text.

    Both are null where the text is unique. Later steps look into one document of each
    text, so a text that a third of all documents share costs no more than any other.
    """
    digests = texts.select(*KEY, F.unhex(F.md5("text")).alias("digest"))
    shared = (digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1"))
    known = digests.join(shared, "digest").select(*KEY, "first", "copies").dropDuplicates(KEY)
    return texts.join(known, KEY, "left")


def one_of_each(texts: DataFrame) -> DataFrame:
    return texts.where(F.col("first").isNull() | (F.col("first") == F.col("doc")))


def _codes(text: bytes, unit: str, lane: int) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return byte_codes(data, lane) if unit == "byte" else word_codes(data, lane)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def blocks(texts: DataFrame, unit: str, length: int, stride: int, gram: int, probe: int) -> DataFrame:
    """One row for each block: `doc`, `version`, `nth` in its document, `place`, `rank`, `whole`.

    `rank` identifies the `probe` units behind the anchor, `whole` all the text that
    the block's windows cover, with the anchor's position in it.
    """

    def of_document(text: bytes):
        codes = _codes(text, unit, 0)
        n = len(codes)
        if n < length:
            return None
        rolling = Rolling(codes)
        anchors = window_minima(rolling.all_of(gram, n - gram + 1), stride)
        cut = np.flatnonzero(np.diff(anchors)) + 1
        low, high = np.append(0, cut), np.append(cut, len(anchors)) - 1
        anchor = anchors[low]
        fits = anchor + probe <= n
        low, high, anchor = low[fits], high[fits], anchor[fits]
        full = low <= n - length
        high = np.where(full, np.minimum(high, n - length), low)
        covered = np.where(full, high + length - low, 0)
        whole = mixed(rolling.spans(low, covered) + ((anchor - low) * PLACE + high - low).astype(np.uint64))
        place = low * PLACE + np.where(full, high - low, TAIL)
        return np.arange(len(low)), place, rolling.spans(anchor, probe), whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = [], []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in KEY), batch.column("text")):
                if (found := of_document(text.as_py())) is not None:
                    parts.append(found)
                    keys.append(np.tile(np.array(key, dtype=np.int64)[:, None], len(found[0])))
            if parts:
                nth, place, rank, whole = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, np.concatenate(keys, axis=1)), pa.array(nth), pa.array(place), _signed(rank),
                     _signed(whole)], [*KEY, "nth", "place", "rank", "whole"])

    return texts.select(*KEY, "text").mapInArrow(
        run, "doc long, version long, nth long, place long, rank long, whole long")


def windows(texts: DataFrame, places: DataFrame, unit: str, length: int) -> DataFrame:
    """The single windows of the given blocks: `doc`, `version`, `start`, and a 96-bit identity in `a` and `b`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *key, text, at in zip(*(batch.column(c).to_pylist() for c in KEY), batch.column("text"),
                                      batch.column("places")):
                low, more = np.divmod(np.unique(at.values.to_numpy(zero_copy_only=False)), PLACE)
                start = np.repeat(low - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
                a, b = (Rolling(_codes(text.as_py(), unit, lane), lane).spans(start, length) for lane in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(start), k, dtype=np.int64)) for k in key), pa.array(start), _signed(a),
                     _signed(b >> np.uint64(32))],
                    [*KEY, "start", "a", "b"])

    wanted = places.groupBy(*KEY).agg(F.collect_list("place").alias("places"))
    return (texts.select(*KEY, "text").join(wanted, KEY)
            .mapInArrow(run, "doc long, version long, start long, a long, b long"))


def with_totals(rows: DataFrame, keys: list[str], table: DataFrame | None = None, **totals: Column) -> DataFrame:
    """Add totals over all rows with the same keys, as a window does, but with no task for all rows of a large group.

    Large groups are summed up where their rows lie, and their totals go to every task. Only small groups are
    brought together. `table` is a written table to find the large groups in; it needs the same groups as `rows`.
    """
    table = rows if table is None else table
    at_least = table.count() // _LARGE
    large = table.groupBy(*keys).agg(F.count("*").alias("size")).where(F.col("size") > at_least).drop("size")
    large = stored(table.join(F.broadcast(large), keys).groupBy(*keys)
                   .agg(F.lit(True).alias("large"), *(t.alias(f"all_{n}") for n, t in totals.items())), "large-groups")
    apart = F.when(F.col("large"), F.xxhash64(*KEY, "place"))
    group = Window.partitionBy(*keys, "apart")
    return (rows.join(F.broadcast(large), keys, "left").withColumn("apart", apart)
            .select("*", *(t.over(group).alias(f"own_{n}") for n, t in totals.items()))
            .select(*rows.columns, *(F.when(F.col("large"), F.col(f"all_{n}")).otherwise(F.col(f"own_{n}")).alias(n)
                                     for n in totals)))


def with_texts(found: DataFrame, table: DataFrame) -> DataFrame:
    """Add to each block what is known of all blocks with its rank and text: their number `same`, and the `least` one."""
    return with_totals(found, ["rank", "whole"], table, same=F.count("*"), least=F.min(F.struct(*KEY, "place")))


def merged_spans(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of units that these windows cover."""
    low, more = np.divmod(np.sort(places), PLACE)
    end = np.maximum.accumulate(low + more + length) if len(low) else low
    new = np.append(True, low[1:] > end[:-1]) if len(low) else np.zeros(0, dtype=bool)
    return low[new], end[np.append(new[1:], True)] if len(low) else end
