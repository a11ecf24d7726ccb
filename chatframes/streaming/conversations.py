"""Send-message requests answered as they arrive, with each chat's transcript kept as streaming state.

The state starts from the stored transcripts. Each turn is sent what the one before it left, whichever
batch that was in, and the checkpoint holds the state, so a query that is stopped goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chatframes.functions.pyvalues import allow_long_integers
from chatframes.operators import access, agent, prompts
from chatframes.operators.turns import save_replayed_turns
from chatframes.plans.remote_jobs import live_tools, with_keys
from chatframes.sources import remote
from chatframes.sources.tables import Tables
from chatframes.streaming.sources import read_stream, written

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"


#: Groups that the chats are dealt to. Python is called once for each group, not for each chat.
CHAT_GROUPS = 1024


class Conversations(StatefulProcessor):
    """Runs the arriving turns of a group of chats. Its state is, by chat, the transcript as JSON text and when the last turn took effect."""

    def __init__(self, transport, rules: agent.Rules = agent.Rules()):
        self.transport, self.rules = transport, rules

    def init(self, handle) -> None:
        allow_long_integers()
        self.state = handle.getMapState("conversations", "chat_id string", "said string, last timestamp_ntz")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.updateValue((initialState["chat_id"],), (initialState["said"], None))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        in_order = sorted(rows, key=lambda r: (r["chat_id"], r["ts"], r["request_id"]))
        for chat, turns in groupby(in_order, key=lambda r: r["chat_id"]):
            said, last = self.state.getValue((chat,)) if self.state.containsKey((chat,)) else ("", None)
            said = said.encode()
            for row in turns:
                result = agent.run_turn(row.asDict(), said, row["tools"] or "", row["servers"], self.transport, self.rules)
                last = row["ts"] if last is None or row["ts"] > last else last + timedelta(microseconds=1)
                if result["added"]:
                    said = agent.after_saving(said, result["added"], self.rules)
                yield Row(request_id=result["request_id"], chat_id=chat, ts=last, outcome=result["outcome"],
                          iterations=result["iterations"], executed_calls=result["executed_calls"], answer=result["answer"],
                          added=[Row(role=m["role"], content=m["content"]) for m in result["added"]])
            self.state.updateValue((chat,), (said.decode(), last))

    def close(self) -> None:
        pass


def start_messages(spark: SparkSession, log_root: str, store_root: str, run: str, token: str | None, transport=None,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Answer arriving send requests; one row per admitted request, ever, goes to ``<run>/out``.

    Requests of one batch run by (ts, request_id) within a chat, later batches after earlier ones. ``ts`` is when a
    turn took effect: its request's time, or just after the turn before it if the request came late. A request
    is judged, and its chat's tools are read, against the store and the servers as they are when the query starts.
    """
    t, transport = Tables(spark, store_root), transport or remote.HttpTransport()
    requests = read_stream(spark, log_root, "api_requests", files_per_batch)
    judged = access.judge_requests(requests, t.chats, t.llm_configs, t.mcp_configs, token, "POST", access.R_MESSAGES)
    turns = with_keys(t, access.admit_turns(judged).where(F.col("outcome") == "ok"))
    toolsets, servers = live_tools(t, t.chats.select(F.col("id").alias("chat_id")), transport)
    offers = prompts.tool_texts(toolsets).join(servers, "chat_id", "left")
    dealt_to = F.pmod(F.xxhash64("chat_id"), F.lit(CHAT_GROUPS)).alias("dealt_to")
    turns = turns.join(offers, "chat_id", "left").select(
        dealt_to, "chat_id", "request_id", "ts", "message", "model_uri", "base_url", "api_key", "folder_id", "tools", "servers")
    stored = prompts.transcript_texts(t.messages).select(dealt_to, "chat_id", "said")
    answers = turns.groupBy("dealt_to").transformWithState(
        Conversations(transport), agent.RESULT, "append", "none", initialState=stored.groupBy("dealt_to"))
    writer = (answers.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # What this kind of state needs, and as many partitions of it as there are tasks for calls: each batch opens and saves
    # the state of each partition, however little it holds. A query keeps the settings that it started with.
    needed = {_PROVIDER: _ROCKSDB, _PARTITIONS: str(remote.call_tasks(t.chats, None))}
    before = {name: spark.conf.get(name) for name in needed}
    try:
        for name, value in needed.items():
            spark.conf.set(name, value)
        return writer.start(f"{run}/out")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def answers_so_far(spark: SparkSession, run: str) -> DataFrame:
    if not written(spark, f"{run}/out"):
        return spark.createDataFrame([], agent.RESULT)
    return spark.read.schema(agent.RESULT).parquet(f"{run}/out")


def messages_so_far(spark: SparkSession, store_root: str, run: str) -> DataFrame:
    """The messages table with all turns that the stream has saved."""
    messages = Tables(spark, store_root).messages
    history = prompts.collect_history(messages, keep=("id", "tool_call_id", "created_at"))
    return (save_replayed_turns(messages, history, agent.added_rows(answers_so_far(spark, run)))
            .select(*messages.columns))
