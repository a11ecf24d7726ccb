"""Load the service's single-file SQLite databases, many deployments at once.

Each deployment keeps its five tables in one SQLite file. Spark lists the
files with the ``binaryFile`` source; a ``mapInPandas`` task opens each file
and streams one table's rows out in chunks, tagged with the file's path. Files
are the unit of parallelism, so the job spreads over as many tasks as there
are files. Files on a mounted file system are read in place, whatever their
size. From other storage they come as bytes and are opened in memory
(``sqlite3`` ``deserialize``), so there a file must stay under the 2 GB that a
binary cell can hold.

Integer ids are unique only within one file, so rows are keyed by
``(source_file, id)`` downstream. Values come back as SQLite stored them:
owner ids in the two config tables are declared INTEGER, so an owner string
such as ``'007'`` is read back as ``'7'``.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatframes.sources.tables import STORE_SCHEMAS

_CHUNK = 10_000

# The state of one table in one file.
PRESENT, ABSENT, UNREADABLE = "present", "absent", "unreadable"


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """path and content of each file. The content is null if all files are mounted, where tasks open them by their path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    mounted = all(path(p).getFileSystem(conf).getUri().getScheme() == "file" for p in ([paths] if isinstance(paths, str) else paths))
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", F.lit(None).cast("binary").alias("content") if mounted else "content")


def _opened(path: str, content: bytes | None) -> sqlite3.Connection:
    if content is None:
        return sqlite3.connect(f"file:{quote(path.removeprefix('file:'))}?mode=ro&immutable=1", uri=True)
    con = sqlite3.connect(":memory:")
    con.deserialize(content)
    return con


def _has_table(con: sqlite3.Connection, table: str) -> bool:
    row = con.execute("SELECT count(*) FROM sqlite_master WHERE type = 'table' AND name = ?", (table,)).fetchone()
    return bool(row[0])


#: SQLite keeps any value in any column. Those that fit the declared type, by type; others are read as null.
_FITS = {
    T.LongType(): "CAST(CAST({0} AS INTEGER) AS TEXT) = CAST({0} AS TEXT)",
    T.TimestampNTZType(): "({0} GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*' AND julianday({0}) IS NOT NULL)",
}


def _fitting(f: T.StructField) -> str:
    """SQL for a column's value, or null where it doesn't fit."""
    name = f'"{f.name}"'
    return f"CASE WHEN {_FITS[f.dataType].format(name)} THEN {name} END" if f.dataType in _FITS else name


def _unfit(schema: T.StructType) -> str:
    """SQL for the number of values in a table that don't fit."""
    return " + ".join(["0", *(f'count("{f.name}") - count({_fitting(f)})' for f in schema.fields if f.dataType in _FITS)])


def _typed(rows: list[tuple], schema: T.StructType, source: str) -> pd.DataFrame:
    """Rows as SQLite returned them, converted column by column to the table's declared types."""
    pdf = pd.DataFrame(rows, columns=[f.name for f in schema.fields], dtype=object)
    for f in schema.fields:
        col = pdf[f.name]
        if isinstance(f.dataType, T.LongType):
            pdf[f.name] = pd.array([None if v is None else int(v) for v in col], dtype="Int64")
        elif isinstance(f.dataType, T.TimestampNTZType):
            pdf[f.name] = pd.to_datetime(col, format="ISO8601", errors="coerce")
        else:
            pdf[f.name] = pd.Series([None if v is None else str(v) for v in col], dtype=object)
    pdf["source_file"] = source
    return pdf


def read_store_table(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """One stored table from every file under ``paths``, with a ``source_file`` column.

    A file without the table contributes no rows, as the service creates
    absent tables empty; a file that is not a SQLite database is skipped here
    and reported by :func:`file_manifest`.
    """
    schema = STORE_SCHEMAS[table]
    out = T.StructType(schema.fields + [T.StructField("source_file", T.StringType(), False)])
    cols = ", ".join(map(_fitting, schema.fields))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                con = None
                try:
                    con = _opened(path, content)
                    cur = con.execute(f'SELECT {cols} FROM "{table}" ORDER BY rowid') \
                        if _has_table(con, table) else None
                except sqlite3.DatabaseError:
                    cur = None
                while cur is not None and (rows := cur.fetchmany(_CHUNK)):
                    yield _typed(rows, schema, path)
                if con:
                    con.close()

    return _files(spark, paths).mapInPandas(load, out)


def read_store_tables(spark: SparkSession, paths: str | list[str]) -> dict[str, DataFrame]:
    """All five stored tables from the files under ``paths``; each is read only when used."""
    return {name: read_store_table(spark, paths, name) for name in STORE_SCHEMAS}


def file_manifest(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """For every file and stored table: whether the table is there, its row count by SQLite, and how many values don't fit."""
    out = T.StructType([T.StructField("source_file", T.StringType(), False),
                        T.StructField("table", T.StringType(), False),
                        T.StructField("state", T.StringType(), False),
                        T.StructField("stored_rows", T.LongType(), True),
                        T.StructField("unfit_values", T.LongType(), True)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            recs = []
            for path, content in zip(batch["path"], batch["content"]):
                con = None
                try:
                    con = _opened(path, content)
                    found = []
                    for table, schema in STORE_SCHEMAS.items():
                        if _has_table(con, table):
                            n, unfit = con.execute(f'SELECT count(*), {_unfit(schema)} FROM "{table}"').fetchone()
                            found.append((path, table, PRESENT, n, int(unfit)))
                        else:
                            found.append((path, table, ABSENT, 0, 0))
                    recs.extend(found)
                except sqlite3.DatabaseError:
                    recs.extend((path, table, UNREADABLE, None, None) for table in STORE_SCHEMAS)
                if con:
                    con.close()
            yield pd.DataFrame.from_records(recs, columns=out.fieldNames())

    return _files(spark, paths).mapInPandas(scan, out)


def ingest_report(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows loaded per file and table, beside SQLite's own count and the table's state in the file.

    The loaded counts come from the typed rows the readers produce, so a
    mismatch with ``stored_rows`` flags rows lost in loading. ``unfit_values`` counts the values
    that were read as null, as they are no integer or no time where the table declares one.
    """
    loaded = None
    for name, df in read_store_tables(spark, paths).items():
        counts = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows")) \
            .withColumn("table", F.lit(name))
        loaded = counts if loaded is None else loaded.unionByName(counts)
    return (file_manifest(spark, paths)
            .join(loaded, ["source_file", "table"], "left")
            .select("source_file", "table", "state", "stored_rows",
                    F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"), "unfit_values"))


def write_store_tables(spark: SparkSession, paths: str | list[str], out_root: str) -> None:
    """Load every file under ``paths`` and write the five tables as Parquet under ``out_root``."""
    for name, df in read_store_tables(spark, paths).items():
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}.parquet")
