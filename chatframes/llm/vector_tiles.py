"""Pairing a set of query vectors with all vectors of a table, tile by tile.

Queries form the rows and candidates the columns of a grid. Each cell meets in one group
of bounded size, whatever the table's, and returns its best pairs for each query; Spark
then ranks those. Runs of neighbouring ids stay together in a column.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring ids that always share a column.
RUN = 256


def usable(vectors: DataFrame, id_col: str, vector_col: str, zero: bool) -> DataFrame:
    """Vectors as doubles, without those that are null, hold a null or non-finite component or, unless
    `zero`, have no direction."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    out = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite)
    return out if zero else out.where(F.exists("v", lambda x: x != 0))


def best_pairs(vectors: DataFrame, every: int, k: int, score_type: str, tile: int,
               best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """The k best candidates of each query: `query_id`, `rank`, `vec_id`, `score`.

    Queries are the rows whose id is divisible by `every`. `best` takes the ids and vectors of
    a cell's queries and candidates and returns (query id, candidate id, score) tuples.
    """
    sizes = vectors.agg(F.count("*"), F.count_if(F.col("id") % every == 0)).first()
    columns, rows = (max(1, ceil(n / tile)) for n in sizes)
    dealt = vectors.withColumn("dims", F.size("v"))
    run = F.floor(F.col("id") / RUN)
    cells = ["dims", "row", "column"]
    queries = (dealt.where(F.col("id") % every == 0).withColumn("row", F.pmod(F.xxhash64("id"), F.lit(rows)))
               .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)).cast("array<long>"))))
    candidates = (dealt.withColumn("column", F.pmod(F.xxhash64(run), F.lit(columns)))
                  .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)).cast("array<long>"))))

    def cell(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(c):
            q, c = q.drop_duplicates("id"), c.drop_duplicates("id").sort_values("id")
            found = best(q["id"].to_numpy(), np.stack(q["v"]), c["id"].to_numpy(), np.stack(c["v"]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # an explicit number of partitions, since small tiles may hold much work
    tasks = min(rows * columns, 100_000)
    pairs = (queries.repartition(tasks, *cells).groupBy(*cells)
             .cogroup(candidates.repartition(tasks, *cells).groupBy(*cells))
             .applyInPandas(cell, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
