"""Dropping lines that many documents hold, such as menus and licence notes.

Lines are compared by 128-bit hashes. The hashes that several documents hold are dealt into
shards of bounded size. Each shard has a minimal perfect hash (see `perfect_hash`), which gives
a line its place in plain arrays: a fingerprint to recognise it by, how many documents hold it,
and the largest id among them. Documents look their lines up in these arrays, so lines are never
joined as text. A common line costs one array entry, however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm import perfect_hash, repeats
from chatframes.llm.storage import id_value, stored

#: Lines in one shard, and lines of documents that one task looks up in it at a time.
_SHARD = 1 << 17


def _hashed_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """`line` (from 0), the hash halves `a` and `b`, and whether it is the document's first such line."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, first, digests = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                seen = set()
                for number, line in enumerate(text.split(b"\n")):
                    key = line.strip().lower()  # of bytes, so only ASCII spaces and letters count
                    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
                        continue
                    digest = blake2b(key, digest_size=16).digest()
                    rows.append(row)
                    lines.append(number)
                    first.append(digest not in seen)
                    digests.append(digest)
                    seen.add(digest)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            keys = [batch.column(k).take(pa.array(rows, pa.int64())) for k in repeats.KEY]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(lines, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(first, pa.bool_())], [*repeats.KEY, "line", "a", "b", "first"])

    return texts.mapInArrow(hashed, "doc long, version long, line int, a long, b long, first boolean")


def _built(lines: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard."""
    a, b = (lines[half].to_numpy().view(np.uint64) for half in "ab")
    bitmaps, numbers = perfect_hash.build(a, b)
    order = np.argsort(numbers)
    return pd.DataFrame({"shard": lines["shard"].iloc[:1], "bitmaps": [bitmaps], "fingerprints": [b[order].tobytes()],
                         "holders": [lines["holders"].to_numpy()[order].tobytes()],
                         "last": [lines["last"].to_numpy()[order].tobytes()]})


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Drop each line that at least `min_docs` documents hold, but in the one with the largest id.

    Lines end at line feeds. They are compared without ASCII white space at both ends and with A to Z
    in lower case, and only those with at least `min_chars` code points then count.

    Returns one row for each row of `docs`: `doc_id`, `n_lines` (before dropping), `n_dropped` and
    `kept`, the other lines as they were. A null or empty text is one empty line. Each row counts as a
    document, also where ids repeat; then all rows with the largest id keep the line. A null id counts as the
    smallest. An empty table gives an empty result, and other columns are ignored.
    """
    texts = repeats.keyed_texts(docs, id_col, text_col)
    lines = stored(_hashed_lines(texts, min_chars), "hashed-lines")
    common = stored(lines.where("first").groupBy("a", "b")
                    .agg(F.count("*").alias("holders"), F.max("doc").alias("last")).where(F.col("holders") >= min_docs),
                    "common-lines")
    shards = math.ceil(common.count() / _SHARD) or 1
    turns = math.ceil(lines.count() / shards / _SHARD) or 1
    shard = F.pmod("a", F.lit(shards)).alias("shard")
    index = (common.select("*", shard).groupBy("shard")
             .applyInPandas(_built, "shard long, bitmaps binary, fingerprints binary, holders binary, last binary"))

    def probed(asked: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        if not len(arrays) or not len(asked):
            return asked[[*repeats.KEY, "line"]].iloc[:0]
        found = arrays.iloc[0]
        fingerprints = np.frombuffer(found["fingerprints"], np.uint64)
        a, b = (asked[half].to_numpy().view(np.uint64) for half in "ab")
        at = perfect_hash.find(found["bitmaps"], len(fingerprints), a, b)
        drop = ((at >= 0) & (fingerprints[at] == b) & (np.frombuffer(found["holders"], np.int64)[at] >= min_docs)
                & (np.frombuffer(found["last"], np.int64)[at] != asked["doc"].to_numpy()))
        return asked.loc[drop, [*repeats.KEY, "line"]]

    turn = F.pmod(F.xxhash64("doc", "line"), F.lit(turns)).alias("turn")
    dropped = (lines.select(*repeats.KEY, "line", "a", "b", shard, turn).groupBy("shard", "turn")
               .cogroup(index.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
                        .groupBy("shard", "turn"))
               .applyInPandas(probed, "doc long, version long, line int")
               .groupBy(*repeats.KEY).agg(F.collect_set("line").alias("lines")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
                lines, drop = text.split(b"\n"), set(drop or ())
                total.append(len(lines))
                gone.append(len(drop))
                kept.append(b"\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                ["doc", "n_lines", "n_dropped", "kept"])

    return (texts.join(dropped, repeats.KEY, "left")
            .mapInArrow(cut, "doc long, n_lines long, n_dropped long, kept binary")
            .select(id_value(F.col("doc")).alias("doc_id"), "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept")))
