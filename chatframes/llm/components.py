"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.session import materialize


def component_labels(links: DataFrame) -> DataFrame:
    """`node`, `label`: the smallest node reachable, for every node of the links `a`, `b`.

    Each iteration replaces a node's neighbours by links to the smallest of them, first among its
    larger ones, then among its smaller ones, until every node points at its smallest. The
    number of iterations grows with the logarithm of the graph's size, and no node's
    neighbours are ever gathered in one place.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        after = materialize(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        same = after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty()
        links = after
        if same:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("label"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()))
