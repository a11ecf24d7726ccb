"""Session settings the jobs are designed for, and results that later steps reuse.

The jobs never create a session themselves; callers pass one in. These are the
settings recommended for them: adaptive execution (runtime join selection,
partition coalescing and skew-join splitting), Arrow for the pandas UDFs, UTC
session time so that naive timestamps never shift, and ANSI mode as shipped.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for results that several steps reuse.

    It is the one the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A local session without one gets a fresh
    temporary folder; on a cluster that would not be shared, so it is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            named = tempfile.mkdtemp(prefix="chatframes-")
        sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def write_long_rows(spark: SparkSession) -> None:
    """Let Parquet files be written from rows of many megabytes, from here on in this session.

    The writer looks at the size of what it holds only every hundred rows or more, by default. It then looks after each one.
    """
    for unit in ("page", "block"):
        for bound in ("min", "max"):
            spark.conf.set(f"parquet.{unit}.size.row.check.{bound}", "1")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once, in the shared checkpoint folder, for the steps that reuse it.

    Nothing before it runs again, neither for a second use nor after a lost
    executor. Jobs that call remote services rely on this.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
