"""Exact per-key ordering that does not funnel a hot key into one task.

A window ``row_number() OVER (PARTITION BY chat_id ORDER BY id)`` sorts every
row of a chat in one task. One chat can hold a large share of all messages,
so ranks are computed in two passes instead:

1. rows are cut into (key, bucket) slices, where the bucket is a coarse
   function of the sort order (an id range, a time range);
2. a small table of slice sizes gives each slice its offset, a running sum
   over the key's buckets;
3. each row's rank is its offset plus its rank inside its slice.

Slices are sorted in parallel, and only the slice-size table (one row per
key and bucket) is windowed by key. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.session import materialize

# Default slice width for id-ordered ranks: ids per bucket.
ID_BUCKET = 1 << 20
# Default slice width for time-ordered ranks: one day, in microseconds.
TIME_BUCKET_MICROS = 86_400 * 1_000_000
#: Rows of one key that share a task where each is joined to what is known of the key.
ROWS_TOGETHER = 20_000


def id_bucket(col: Column, width: int = ID_BUCKET) -> Column:
    return F.floor(col / F.lit(width)).cast("bigint")


def time_bucket(col: Column, width_micros: int = TIME_BUCKET_MICROS) -> Column:
    return F.floor(F.unix_micros(col.cast("timestamp")) / F.lit(width_micros)).cast("bigint")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                out: str = "pos", base: int = 0, with_count: str | None = None) -> DataFrame:
    """Add ``out``, the rank of each row within ``keys`` by ``order``, starting at ``base``.

    ``bucket`` must not decrease along ``order`` within a key (for example, a
    range of the first order column). Ties in ``order`` get distinct ranks in an
    arbitrary order, like ``row_number``. ``with_count`` adds the key's row count.
    """
    keys = list(keys)
    b = "__bucket"
    sliced = df.withColumn(b, bucket)
    sizes = sliced.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    wk = Window.partitionBy(*keys).orderBy(b)
    offsets = sizes.withColumn(
        "__off", F.coalesce(F.sum("__n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if with_count:
        offsets = offsets.withColumn(with_count, F.sum("__n").over(Window.partitionBy(*keys)))
    ws = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = sliced.withColumn("__r", F.row_number().over(ws))
    cols = [*keys, b, "__off"] + ([with_count] if with_count else [])
    return (ranked.join(offsets.select(*cols), [*keys, b], "inner")
            .withColumn(out, (F.col("__off") + F.col("__r") - 1 + base).cast("int"))
            .drop(b, "__off", "__r"))


def join_spread(rows: DataFrame, table: DataFrame, sizes: DataFrame, key: str, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``table``, with one row for each ``key``, to ``rows``, so that a task gets about ROWS_TOGETHER rows of a key.

    ``sizes`` (``key``, n) tells how many rows a key has. The few that have more are cut into slices by a hash of the
    columns ``by``, and their row of the table goes to each slice.
    """
    large = F.broadcast(sizes.where(F.col("n") > ROWS_TOGETHER).select(key, F.ceil(F.col("n") / ROWS_TOGETHER).alias("__slices")))
    slices = F.coalesce("__slices", F.lit(1).cast("bigint"))
    rows = rows.join(large, key, "left").withColumn("__slice", F.pmod(F.xxhash64(*by), slices)).drop("__slices")
    table = (table.join(large, key, "left").withColumn("__slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)))
             .drop("__slices"))
    return rows.join(table, [key, "__slice"], how).drop("__slice")


def _before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str,
            summary: Callable[[str], Column]) -> DataFrame:
    """Add a summary of the rows before within ``keys``: ``__earlier`` of other slices, ``__inside`` of the row's own.

    Works like :func:`rank_within`: slices are summed up in parallel, and only the table of their totals by key.
    """
    keys, sliced = list(keys), df.withColumn("__bucket", bucket)
    before = (Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, "__bucket").agg(summary(value).alias("__total"))
    earlier = totals.select(*keys, "__bucket", summary("__total").over(
        Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(*before)).alias("__earlier"))
    inside = summary(value).over(Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(*before))
    return sliced.withColumn("__inside", inside).join(earlier, [*keys, "__bucket"]).drop("__bucket")


def total_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str,
                 out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows that come before within ``keys`` by ``order`` (0 for the first)."""
    total = F.coalesce("__earlier", F.lit(0)) + F.coalesce("__inside", F.lit(0))
    return _before(df, keys, order, bucket, value, F.sum).withColumn(out, total).drop("__inside", "__earlier")


def highest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str,
                   out: str) -> DataFrame:
    """Add ``out``, the highest ``value`` of the rows that come before within ``keys`` by ``order`` (null for the first)."""
    highest = F.greatest("__earlier", "__inside")
    return _before(df, keys, order, bucket, value, F.max).withColumn(out, highest).drop("__inside", "__earlier")


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str, base: int = 1) -> DataFrame:
    """Add ``out``, each row's number in the table sorted by ``order``, starting at ``base``.

    Spark sorts by ranges that it samples from the rows, so however the values lie, each task
    gets its share. A row's number is its place in its range plus the sizes of the ranges before.
    """
    placed = materialize(df.sort(*order).withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))  # one row for each task
    return (placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
            .withColumn(out, F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + base)
            .drop("__part", "__place", "__before"))
