"""Fixed schemas and readers for the service's tables.

Every table is read with its declared schema, never inferred, so that a
column changing type in a new file fails loudly instead of silently
re-typing a job. Timestamps are naive wall-clock values (TIMESTAMP_NTZ).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The five tables the service stores.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "llm_configs": _schema(("id", _L), ("user_id", _S), ("name", _S), ("base_url", _S),
                           ("api_key", _S), ("model", _S), ("folder_id", _S)),
    "mcp_configs": _schema(("id", _L), ("user_id", _S), ("name", _S), ("url", _S), ("token", _S)),
    "chats": _schema(("id", _S), ("user_id", _S), ("created_at", _TS)),
    "messages": _schema(("id", _L), ("chat_id", _S), ("role", _S), ("content", _S),
                        ("tool_call_id", _S), ("created_at", _TS)),
    "chat_mcp": _schema(("chat_id", _S), ("mcp_id", _L)),
}

# The request log and the recorded traffic to tool servers and model endpoints.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "api_requests": _schema(("request_id", _L), ("ts", _TS), ("method", _S), ("route", _S),
                            ("chat_id", _S), ("mcp_id_raw", _S), ("x_api_key", _S),
                            ("x_user_id", _S), ("body", _S)),
    "catalog_responses": _schema(("mcp_id", _L), ("fetched_at", _TS), ("http_status", _I), ("body", _S)),
    "agent_runs": _schema(("run_id", _L), ("request_id", _L), ("chat_id", _S), ("started_at", _TS),
                          ("user_message", _S)),
    "completions": _schema(("run_id", _L), ("iteration", _I), ("received_at", _TS),
                           ("response_json", _S), ("error", _S)),
    "tool_responses": _schema(("run_id", _L), ("iteration", _I), ("call_idx", _I),
                              ("tool_call_id", _S), ("mcp_id", _L), ("attempt", _I),
                              ("http_status", _I), ("body", _S), ("error", _S)),
    "model_replies": _schema(("request_id", _L), ("iteration", _I), ("response_json", _S), ("error", _S)),
    "tool_replies": _schema(("mcp_id", _L), ("tool_name", _S), ("http_status", _I), ("body", _S), ("error", _S)),
}

SCHEMAS: dict[str, T.StructType] = {**STORE_SCHEMAS, **LOG_SCHEMAS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy, schema-fixed access to the tables under one folder.

    ``Tables(spark, root).messages`` reads ``<root>/messages.parquet``. A store
    table that does not exist reads as empty, as the service creates absent
    tables at start-up; a missing log table is an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def exists(self, name: str) -> bool:
        path = table_path(self.root, name)
        if "://" not in path:
            return os.path.exists(path)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in STORE_SCHEMAS and not self.exists(name):
                self._cache[name] = empty_table(self.spark, name)
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
