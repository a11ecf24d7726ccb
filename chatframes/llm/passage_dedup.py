"""Removing passages copied from an earlier document, by relative Lempel-Ziv parsing.

Relative Lempel-Ziv writes a text as factors, each copied from a reference. Here the
reference is the corpus itself: every block of text behind an anchor (see `repeats`) is
indexed under the smallest document id that holds it. Parsing a document takes one lookup
for each of its blocks, made as a join, and a factor grows over neighbouring blocks while
the index knows an earlier holder. Where a factor begins or ends, or blocks share only part
of their text, single windows are looked up, so that no copied word is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm import repeats
from chatframes.llm.storage import id_value, stored


def remove_copied_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Cut every word covered by `length` consecutive words that a document with a smaller id holds too.

    Returns one row for each row of `docs`: `doc_id`, `n_words`, `kept` (the remaining words,
    joined by single spaces) and `spans` (first and end word of each longest removed run).
    Words are runs without ASCII white space, compared as they are; passages are judged on the
    input. A null text has no words. A null id counts as the smallest. Rows that repeat an id
    don't count as earlier than each other. An empty table gives an empty result, and other
    columns are ignored.
    """
    stride = length * 8 // 25
    texts = repeats.with_copies(repeats.keyed_texts(docs, id_col, text_col))
    distinct = repeats.one_of_each(texts)
    blocks = stored(repeats.blocks(distinct, "word", length, stride, gram=min(3, length - stride), probe=length - stride)
                    .select(*repeats.KEY, "place", "rank", "whole")
                    .where(F.expr(f"place % {repeats.PLACE} != {repeats.TAIL}")), "blocks")
    index = repeats.with_totals(blocks, ["rank"], first=F.min("doc"), last=F.max("doc"), low=F.min("whole"),
                                high=F.max("whole"))
    index = stored(repeats.with_texts(index.where("first < last"), blocks), "index")
    inner = index.where("least.doc < doc").select(*repeats.KEY, "place")
    # the first document with a text speaks for its copies. It may hold a block several times; each is open, unless no
    # earlier document can have any of it
    is_open = ((F.col("low") != F.col("high")) & (F.col("least.doc") == F.col("doc"))
               & ((F.col("doc") != F.col("first")) | (F.col("least") == F.struct(*repeats.KEY, "place"))))
    edges = repeats.windows(distinct, index.where(is_open).select(*repeats.KEY, "place"), "word", length)
    outer = (edges.withColumn("first", F.min("doc").over(Window.partitionBy("a", "b"))).where("first < doc")
             .select(*repeats.KEY, (F.col("start") * repeats.PLACE).alias("place")))
    factors = inner.unionByName(outer).groupBy(*repeats.KEY).agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept, spans = [], [], []
            for doc, text, first, places in zip(batch.column("doc").to_pylist(), batch.column("text"),
                                                batch.column("first").to_pylist(), batch.column("places")):
                words = text.as_py().split()
                low, high = [], []
                if first is not None and first < doc:
                    if len(words) >= length:
                        low, high = [0], [len(words)]
                elif places.is_valid:
                    low, high = (x.tolist() for x in repeats.merged_spans(
                        places.values.to_numpy(zero_copy_only=False), length))
                counts.append(len(words))
                kept.append(b" ".join(w for a, b in zip([0, *high], [*low, len(words)]) for w in words[a:b]))
                spans.append([{"start": a, "end": b} for a, b in zip(low, high)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc", "n_words", "kept", "spans"])

    return (texts.select(*repeats.KEY, "text", "first").join(factors, repeats.KEY, "left")
            .mapInArrow(cut, "doc long, n_words long, kept binary, spans array<struct<start: long, end: long>>")
            .select(id_value(F.col("doc")).alias("doc_id"), "n_words", F.col("kept").cast("string").alias("kept"),
                    "spans"))
