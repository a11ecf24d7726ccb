"""Shared helpers of the corpus operators: intermediate tables and document keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.session import checkpoint_dir

#: Stands in for a null document id, so that joins on the id keep such rows.
NULL_ID = -(2 ** 63)


#: Lets Spark delete a query's shuffle files when it ends, not when the driver happens to collect garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then read files that every executor sees, so a lost executor costs
    no more than its own tasks. Parquet keeps these tables far smaller than a
    checkpoint of raw rows.
    """
    path, conf = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}", df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")  # later steps read the files written here
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NULL_ID))


def id_value(key: Column) -> Column:
    return F.when(key != NULL_ID, key)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what is made of only some texts is in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
