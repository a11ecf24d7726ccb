"""Removing byte strings that a corpus holds more than once, by distributed prefix doubling.

Suffixes are sorted by ranks of growing reach, as in the construction of a suffix array:
the rank of the text behind a position, paired with the rank some positions further on,
gives a rank that reaches further. Spark sorts the ranks of all documents together. A
position leaves as soon as its rank is unique, so later rounds see repeated text alone.
Positions are anchors chosen by content (see `repeats`), not every byte, which keeps the
sorted table smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm import repeats
from chatframes.llm.storage import id_value, stored


def doubled(ranks: DataFrame, length: int, stride: int, probe: int) -> DataFrame:
    """Positions whose following text is repeated, as far as ranks can tell within `length` bytes.

    Each round pairs a position's rank with the rank `step` positions further on. It ends
    when a further round could look beyond the shortest string that counts. `low` and `high` tell
    whether the windows of all positions with one rank cover the same text.
    """
    step, order = 1, Window.partitionBy(*repeats.KEY).orderBy("nth")
    while 2 * step * stride + probe <= length:
        ranks = stored(repeats.with_totals(ranks, ["rank"], shared=F.count("*")).where("shared > 1").drop("shared")
                       .withColumn("next", F.lead("rank", step).over(order))
                       .withColumn("last", F.lead("nth", step).over(order))
                       .where(F.col("last") == F.col("nth") + step)  # else a unique position lay between them
                       .withColumn("rank", F.xxhash64("rank", "next")).drop("next", "last"), "ranks")
        step *= 2
    ranks = ranks.where(F.expr(f"place % {repeats.PLACE} != {repeats.TAIL}"))
    found = repeats.with_totals(ranks, ["rank"], low=F.min("whole"), high=F.max("whole"), shared=F.count("*"))
    return repeats.with_texts(found.where("shared > 1"), ranks)


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a `length`-byte string that also starts anywhere else.

    Returns one row for each row of `docs`: `doc_id`, `kept` (binary, the remaining bytes)
    and `spans` (start and end of each longest removed run). Strings are judged on the
    input, lie within one document, and may overlap their own copy. A null text counts as
    empty, a null id is kept as null, and an empty table gives an empty result. Repeated
    rows are copies of each other like any two documents. Other columns are ignored.
    """
    stride = length * 8 // 25
    probe = length - 2 * stride
    texts = repeats.with_copies(repeats.keyed_texts(docs, id_col, text_col))
    distinct = repeats.one_of_each(texts)
    blocks = repeats.blocks(distinct, "byte", length, stride, gram=min(16, probe), probe=probe)
    found = stored(doubled(stored(blocks, "blocks"), length, stride, probe), "repeated-blocks")

    whole = found.where("same > 1").select(*repeats.KEY, "place")
    # the first block of each text speaks for its copies; nothing is open where all blocks of a rank cover one text
    is_open = (F.col("low") != F.col("high")) & (F.col("least") == F.struct(*repeats.KEY, "place"))
    single = repeats.windows(distinct, found.where(is_open).select(*repeats.KEY, "place"), "byte", length)
    again = (single.withColumn("shared", F.count("*").over(Window.partitionBy("a", "b"))).where("shared > 1")
             .select(*repeats.KEY, (F.col("start") * repeats.PLACE).alias("place")))
    marks = whole.unionByName(again).groupBy(*repeats.KEY).agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, copies, places in zip(batch.column("text"), batch.column("copies").to_pylist(),
                                            batch.column("places")):
                text = text.as_py()
                if copies and len(text) >= length:
                    low, high = [0], [len(text)]
                elif places.is_valid:
                    low, high = (x.tolist() for x in repeats.merged_spans(
                        places.values.to_numpy(zero_copy_only=False), length))
                else:
                    low, high = [], []
                kept.append(b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)])))
                spans.append([{"start": a, "end": b} for a, b in zip(low, high)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc", "kept", "spans"])

    return (texts.select(*repeats.KEY, "text", "copies").join(marks, repeats.KEY, "left")
            .mapInArrow(cut, "doc long, kept binary, spans array<struct<start: long, end: long>>")
            .select(id_value(F.col("doc")).alias("doc_id"), "kept", "spans"))
