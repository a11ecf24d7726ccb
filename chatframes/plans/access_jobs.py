"""Request-log jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` files. ``token`` is the API
token the service was configured with when the log was recorded; ``None``
means it had none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.operators import access, ordering
from chatframes.sources.tables import Tables

# API token configured on the recorded deployment.
AUTH_TOKEN = "srv-7c1e0b5a2f"


def judged_requests(t: Tables, token: str | None = AUTH_TOKEN, method: str | None = None,
                    route: str | None = None) -> DataFrame:
    return access.judge_requests(t.api_requests, t.chats, t.llm_configs, t.mcp_configs, token, method, route)


def classify_auth(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    return access.classify_auth(Tables(spark, root).api_requests, token)


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return access.validate_payloads(Tables(spark, root).api_requests)


def request_outcomes(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    return access.request_outcomes(judged_requests(Tables(spark, root), token))


def admit_turns(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    return access.admit_turns(judged_requests(Tables(spark, root), token, "POST", access.R_MESSAGES)).drop("ts")


def check_links(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    return access.check_links(judged_requests(Tables(spark, root), token, "POST", access.R_LINK))


def list_llm_configs(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    return access.list_owned(t.api_requests, t.llm_configs, access.R_LLM,
                             ["id", "user_id", "name", "base_url", "model", "folder_id"], token)


def list_chats(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    return access.list_owned(t.api_requests, t.chats, access.R_CHATS, ["id", "user_id", "created_at"], token)


def list_mcp_configs(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    return access.list_owned(t.api_requests, t.mcp_configs, access.R_MCP,
                             ["id", "user_id", "name", "url"], token)


def first_llm_config(spark: SparkSession, root: str) -> DataFrame:
    return access.first_llm_config(Tables(spark, root).llm_configs)


def shadowed_llm_configs(spark: SparkSession, root: str) -> DataFrame:
    return access.shadowed_llm_configs(Tables(spark, root).llm_configs)


def foreign_chat_attempts(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    return access.foreign_chat_attempts(t.api_requests, t.chats, token)


def turn_waves(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    """Admitted send requests ranked within their chat by (ts, request_id): the wave they run in."""
    t = Tables(spark, root)
    ok = access.admit_turns(judged_requests(t, token, "POST", access.R_MESSAGES)).filter(F.col("outcome") == "ok") \
        .select("request_id", "chat_id", "ts")
    ranked = ordering.rank_within(ok, ["chat_id"], ["ts", "request_id"], ordering.time_bucket(F.col("ts")),
                                  out="wave", base=1)
    return ranked.select("request_id", "chat_id", "ts", F.col("wave").cast("int"))


def hourly_request_outcomes(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    judged = judged_requests(Tables(spark, root), token)
    return (judged.groupBy(F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"),
                           "route", "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


def approx_active_users_daily(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    """Approximate distinct authenticated callers per day and route (HyperLogLog++, 1% error)."""
    t = Tables(spark, root)
    req = access.dedup_requests(t.api_requests.select("request_id", "ts", "route", "x_api_key", "x_user_id"))
    ok = req.filter(access.auth_outcome(F.col("x_api_key"), F.col("x_user_id"), F.col("route"), token) == "ok")
    return (ok.groupBy(F.to_date("ts").alias("day"), "route")
            .agg(F.approx_count_distinct("x_user_id", 0.01).cast("double").alias("users")))


def chat_activity(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    """Per chat: requests naming it, admitted sends, recorded runs, stored messages, last request time.

    Every count is a keyed aggregate reduced map-side before it meets the chats
    table, so a hot chat costs one pre-aggregated row per task in each shuffle.
    """
    t = Tables(spark, root)
    req = access.dedup_requests(t.api_requests.select("request_id", "ts", "chat_id")) \
        .filter(F.col("chat_id").isNotNull())
    reqs = req.groupBy("chat_id").agg(F.count(F.lit(1)).alias("requests"),
                                      F.max("ts").alias("last_request_ts"))
    sends = (access.admit_turns(judged_requests(t, token, "POST", access.R_MESSAGES)).filter(F.col("outcome") == "ok")
             .groupBy("chat_id").agg(F.count(F.lit(1)).alias("sends_ok")))
    runs = t.agent_runs.groupBy("chat_id").agg(F.count(F.lit(1)).alias("runs"))
    msgs = t.messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("stored_messages"))
    out = t.chats.select(F.col("id").alias("chat_id"))
    for part in (reqs, sends, runs, msgs):
        out = out.join(part, "chat_id", "left")
    return out.select("chat_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("requests", "sends_ok", "runs", "stored_messages")],
                      "last_request_ts")


def chat_history(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    """Answer every authenticated history request: the owned chat's messages in order, or history_no_chat.

    A request on an owned chat without messages, or on a chat it does not own,
    gives one row with null pos, role and content.
    """
    from chatframes.operators.prompts import collect_history

    t = Tables(spark, root)
    reqs = (judged_requests(t, token, "GET", access.R_CHAT)
            .filter((F.col("method") == "GET") & (F.col("route") == access.R_CHAT) & (F.col("auth") == "ok"))
            .select("request_id", "chat_id", "outcome"))
    hist = collect_history(t.messages).select("chat_id", "pos", "role", "content")
    owned = reqs.filter(F.col("outcome") == "ok")
    rows = owned.join(hist, "chat_id", "inner").select("request_id", "pos", "role", "content", "outcome")
    empty = (owned.join(hist.select("chat_id").distinct(), "chat_id", "left_anti")
             .unionByName(reqs.filter(F.col("outcome") != "ok"))
             .select("request_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("role"),
                     F.lit(None).cast("string").alias("content"), "outcome"))
    return rows.unionByName(empty)
