"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate between 0 and `most` copies. Of all rates that bring each
source to its target, entropy balancing takes those closest to an even rate. They follow
from one number for each source, which tilts the odds of a copy exponentially with a
document's size. Newton's method finds that number as the minimum of a convex function;
each iteration is one aggregation over the sources' size histograms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.llm.storage import stored
from chatframes.session import materialize

#: Documents of a source that are rounded together; a larger source is dealt into more groups.
_GROUP = 5000


def _targets(sources: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Add `target` to the sources: by weight, at most `most` times their size, the excess dealt anew."""
    ordered = (sources.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
               .map(lambda x: (*x[0], float(weights[x[1] % len(weights)]))))
    sources = materialize(sources.sparkSession.createDataFrame(
        ordered, "source string, documents long, source_size long, weight double"))
    cap = F.col("source_size") * most
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        above = F.col("weight") * level > cap
        full, free = sources.agg(F.sum(F.when(above, cap).otherwise(0.0)),
                                 F.sum(F.when(~above, F.col("weight")).otherwise(0.0))).first()
        before, level = level, (total - full) / free if free else level
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _tilts(sources: DataFrame, histogram: DataFrame, most: float) -> DataFrame:
    """Add `tilt` to the sources: the number that makes the expected size meet the target."""
    unit = F.greatest(F.lit(1.0), F.col("source_size") / F.col("documents"))
    start = F.when(F.col("target") >= F.col("source_size") * most, float("inf")).otherwise(0.0)
    tilts = materialize(sources.withColumn("unit", unit).withColumn("tilt", start)
                        .withColumn("low", F.lit(-1e6)).withColumn("high", F.lit(1e6)))
    rate = most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("unit")))
    words = F.col("n") * F.col("size")
    for _ in range(100):
        # the dual's first and second derivative; sources without a solution inside the limits are left out
        slopes = (tilts.where("tilt < double('inf') and source_size > 0").alias("t")
                  .join(histogram, tilts["source"].eqNullSafe(histogram["key"]))
                  .groupBy("key").agg(F.sum(words * rate).alias("reached"),
                                      F.sum(words * rate * (1 - rate / most) * F.col("size") / F.col("unit"))
                                      .alias("slope")))
        moved = tilts.join(slopes, tilts["source"].eqNullSafe(slopes["key"]), "left")
        short = F.col("reached") < F.col("target")
        moved = (moved.withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(F.col("reached") > F.col("target"), F.col("tilt")).otherwise(F.col("high")))
                 .withColumn("step", F.col("tilt") + F.try_divide(F.col("target") - F.col("reached"), F.col("slope")))
                 # a step out of the known bracket goes to its middle instead
                 .withColumn("next", F.when(F.col("step").between(F.col("low"), F.col("high")), F.col("step"))
                             .otherwise((F.col("low") + F.col("high")) / 2)))
        moved = materialize(moved.withColumn("off", F.abs(F.col("reached") - F.col("target")) / F.col("source_size"))
                            .withColumn("tilt", F.when(F.col("off") > 1e-6, F.col("next")).otherwise(F.col("tilt")))
                            .select(*tilts.columns, "off"))
        tilts = moved.drop("off")
        if (moved.agg(F.max("off")).first()[0] or 0.0) <= 1e-6:
            return tilts
    return tilts


def _row(id_col: str, source_col: str, text_col: str) -> Column:
    """What tells rows apart, also where ids are null or repeated: a digest of id, source and text."""
    parts = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return F.unhex(F.md5(F.to_json(parts)))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), most: int = 2,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often to take each document, so that sources reach target sizes.

    Sizes count words (runs without ASCII white space; a null text has none). In code point order,
    null last, sources have the given weights in turn, and share `share` times the size of all. No
    source exceeds `most` times its size; what is over goes to the others by weight.

    Returns one row for each row of `docs`: `doc_id`, `size`, `source_size`, `target` (of its source),
    `copies` (0 to `most`) and `taken` (copies * size). Rates are rounded from the largest document
    down, and what rounding leaves over passes to the next, so a source misses its target by little
    more than a small document. Repeated rows count each on their own, ids may be null, an empty
    table gives an empty result, and other columns are ignored. Reruns agree.
    """
    return _decided(docs, share, weights, most, id_col, source_col, text_col).drop("row")


def _decided(docs: DataFrame, share: float, weights: Sequence[float], most: int, id_col: str, source_col: str,
             text_col: str) -> DataFrame:
    """The columns of `mix_sources`, and `row` to find the row of `docs` by."""
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                               .cast("long").alias("size"), _row(id_col, source_col, text_col).alias("row")),
                   "document-sizes")
    histogram = materialize(sizes.groupBy(F.col("source").alias("key"), "size").agg(F.count("*").alias("n")))
    sources = histogram.groupBy(F.col("key").alias("source")).agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = _tilts(_targets(sources, share, weights, most), histogram, most)

    rate = F.when(F.col("tilt") == float("inf"), float(most)).otherwise(
        most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("unit"))))
    group = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / _GROUP))
    rated = (sizes.join(tilts.withColumnRenamed("source", "key"), F.col("source").eqNullSafe(F.col("key")))
             .select("doc_id", "row", "source", "size", "source_size", "target", rate.alias("rate"), group.alias("part")))

    def rounded(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "doc_id", "row"], ascending=False)
        copies, left = [], 0.0
        for size, r in zip(part["size"].tolist(), part["rate"].tolist()):
            left += size * r
            n = min(most, max(0, round(left / size))) if size else round(r)
            left -= n * size
            copies.append(n)
        return part.assign(copies=copies, taken=part["size"] * copies)[
            ["doc_id", "size", "source_size", "target", "copies", "taken", "row"]]

    kind = sizes.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("source", "part").applyInPandas(
        rounded, f"doc_id {kind}, size long, source_size long, target double, copies int, taken long, row binary")


def take_mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), most: int = 2,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: each row of `docs` as often as `mix_sources` takes it, with the same columns."""
    copies = (_decided(docs, share, weights, most, id_col, source_col, text_col)
              .groupBy(F.col("row").alias("_row")).agg(F.sort_array(F.collect_list("copies")).alias("_copies")))
    # rows alike in id, source and text share out their decisions
    turn = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (docs.withColumn("_row", _row(id_col, source_col, text_col)).join(copies, "_row").withColumn("_turn", turn)
            .withColumn("_n", F.explode(F.array_repeat(F.lit(0), F.element_at("_copies", F.col("_turn")))))
            .select(*docs.columns))
