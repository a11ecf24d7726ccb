"""Store, transcript and audit jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

Jobs named after a change to the store (adding configs, creating chats,
linking servers, deleting chats, saving turns) write the changed tables to
``target`` (see :class:`chatframes.sources.sinks.Store`) and return what they
wrote. Run again on the same target, they add nothing a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.operators import access, audits, merge, prompts, store, traces, turns
from chatframes.plans.access_jobs import AUTH_TOKEN, judged_requests
from chatframes.plans.tool_jobs import toolsets
from chatframes.plans.trace_jobs import steps
from chatframes.session import materialize, write_long_rows
from chatframes.sources.sinks import Store
from chatframes.sources.tables import STORE_SCHEMAS, Tables

DEFAULT_DELETE_USERS = ("1042",)


def open_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sizes of the five stored tables, read with fixed schemas; absent ones are created empty in ``target``."""
    opened = Store(spark, root, target)
    opened.create_absent()
    parts = []
    for name in STORE_SCHEMAS:
        df = opened.read(name)
        key = F.struct("chat_id", "mcp_id") if name == "chat_mcp" else F.col("id")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)


def admitted_turns(t: Tables, token: str | None = AUTH_TOKEN) -> DataFrame:
    return access.admit_turns(judged_requests(t, token, "POST", access.R_MESSAGES)).filter(F.col("outcome") == "ok")


def history(t: Tables) -> DataFrame:
    return prompts.collect_history(t.messages)


def collect_history(spark: SparkSession, root: str) -> DataFrame:
    return history(Tables(spark, root)).drop("n")


def prompt_rows(t: Tables, token: str | None = AUTH_TOKEN) -> DataFrame:
    return prompts.build_prompts(admitted_turns(t, token), history(t), sizes=prompts.chat_sizes(t.messages))


def build_prompts(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    return prompt_rows(Tables(spark, root), token)


def build_llm_requests(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    t = Tables(spark, root)
    write_long_rows(spark)  # a request holds its chat's whole transcript
    # three steps start from the admitted turns: judge the log once
    return prompts.build_llm_requests(materialize(admitted_turns(t, token)), t.messages, toolsets(t))


def _add_rows(spark: SparkSession, root: str, target: str | None, token: str | None, table: str, route: str,
              new_rows: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Append a row to a stored table for each accepted request that hasn't one yet; all rows added so far.

    The added rows are saved with their request ids in the same change as the
    table, so a job that is run again knows which requests are done.
    """
    opened = Store(spark, root, target)
    requests = judged_requests(opened.base, token, "POST", route)
    done, stored = opened.saved(f"{table}_added"), opened.read(table)
    if done is not None:
        requests = requests.join(done.select("request_id"), "request_id", "left_anti")
    new = materialize(new_rows(requests, stored))
    opened.save(added={table: new.drop("request_id"), f"{table}_added": new})
    return opened.saved(f"{table}_added")


def add_llm_configs(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN,
                    target: str | None = None) -> DataFrame:
    return _add_rows(spark, root, target, token, "llm_configs", access.R_LLM, store.add_llm_configs)


def add_mcp_configs(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN,
                    target: str | None = None) -> DataFrame:
    return _add_rows(spark, root, target, token, "mcp_configs", access.R_MCP, store.add_mcp_configs)


def create_chats(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN,
                 target: str | None = None) -> DataFrame:
    return _add_rows(spark, root, target, token, "chats", access.R_CHATS,
                     lambda requests, _: store.create_chats(requests))


def link_servers(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN,
                 target: str | None = None) -> DataFrame:
    """The chat_mcp table with every accepted link in it."""
    opened = Store(spark, root, target)
    pairs = judged_requests(opened.base, token, "POST", access.R_LINK).filter(F.col("outcome") == "ok")
    opened.save(added={"chat_mcp": store.new_links(opened.read("chat_mcp"), pairs)})
    return opened.read("chat_mcp")


def delete_chats(spark: SparkSession, root: str, users=DEFAULT_DELETE_USERS, target: str | None = None) -> DataFrame:
    """Row counts of chats, messages and chat_mcp before and after deleting the users' chats."""
    opened = Store(spark, root, target)
    before = {name: opened.read(name) for name in ("chats", "messages", "chat_mcp")}
    opened.save(store.delete_chats(*before.values(), list(users)))
    parts = [table.agg(F.count(F.lit(1)).alias("rows_before"))
             .join(opened.read(name).agg(F.count(F.lit(1)).alias("rows_after")))
             .select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
             for name, table in before.items()]
    return reduce(DataFrame.unionByName, parts)


def replay_rows(t: Tables) -> DataFrame:
    """Rows each saving run appends, computed once and checkpointed for reuse."""
    s = steps(t)
    ann = materialize(traces.annotate_runs(s))
    outcomes = traces.classify_runs(t.agent_runs, ann)
    external = traces.resolve_external_calls(s, t.tool_responses)
    return materialize(turns.turn_rows(t.agent_runs, outcomes, ann, external))


def replay_turn_transcripts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return turns.replay_turn_transcripts(replay_rows(t), history(t), sizes=prompts.chat_sizes(t.messages))


def save_replayed_turns(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every stored message with its place in its chat, after all saving runs that weren't saved before.

    The written table holds that place as one more column, which readers of the declared ones don't see.
    """
    opened = Store(spark, root, target)
    new, done = replay_rows(opened.base), opened.saved("saved_runs")
    if done is not None:
        new = new.join(done, "run_id", "left_anti")
    runs = new.select("run_id").distinct()
    messages = opened.read("messages")
    history = prompts.collect_history(messages, keep=("id", "tool_call_id", "created_at"))
    opened.save({"messages": turns.save_replayed_turns(messages, history, new),
                 "saved_runs": runs if done is None else done.unionByName(runs)})
    return opened.saved("messages").select("chat_id", "pos", "role", "content", "id")


def repair_transcripts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every message that stays when transcripts are made fit for a strict model provider, with its place.

    ``target`` gets the repaired messages table, and all rows removed so far as ``removed_messages``.
    """
    opened = Store(spark, root, target)
    judged, done = materialize(turns.replayable(opened.read("messages"))), opened.saved("removed_messages")
    removed = judged.filter(~F.col("kept")).drop("kept")
    kept = prompts.collect_history(judged.filter("kept"), keep=("id", "tool_call_id", "created_at")).drop("n")
    opened.save({"messages": kept, "removed_messages": removed if done is None else done.unionByName(removed)})
    return opened.saved("messages").select("chat_id", "pos", "id", "role", "content")


def compact_transcripts(spark: SparkSession, root: str, budget: int = 20_000, target: str | None = None) -> DataFrame:
    """Every message that stays when each chat keeps its newest turns within ``budget`` characters, with its place.

    ``target`` gets the shortened messages table, and the rows taken out in ``archived_messages``.
    """
    opened = Store(spark, root, target)
    judged = materialize(turns.within_budget(opened.read("messages"), budget))
    kept = prompts.collect_history(judged.filter("kept"), keep=("id", "tool_call_id", "created_at")).drop("n")
    opened.save({"messages": kept}, added={"archived_messages": judged.filter("not kept").drop("kept")})
    return opened.saved("messages").select("chat_id", "pos", "id", "role", "content")


def merge_deployments(spark: SparkSession, tables: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Every link between a chat and a tool server in one store made of many, with the server's name, url and owner.

    ``tables`` holds the five stored tables, each with a ``deployment`` column, as loaded by
    :func:`chatframes.sources.sqlite_files.read_store_tables`. ``target`` gets the merged tables;
    the deployment stays in them as one more column.
    """
    opened = Store(spark, None, target)
    opened.save(merge.merge_deployments(tables))
    servers = opened.saved("mcp_configs").select(F.col("id").alias("mcp_id"), "name", "url", "user_id")
    return (opened.saved("chat_mcp").join(servers, "mcp_id", "left")
            .select("deployment", "chat_id", "mcp_id", "name", "url", "user_id"))


def system_prompt_pileup(spark: SparkSession, root: str) -> DataFrame:
    return audits.system_prompt_pileup(Tables(spark, root).messages)


def strict_provider_violations(spark: SparkSession, root: str) -> DataFrame:
    return audits.strict_provider_violations(Tables(spark, root).messages)


def approx_transcript_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_transcript_size_quantiles(Tables(spark, root).messages)


def ambiguous_user_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.ambiguous_user_ids(t.llm_configs, t.mcp_configs, t.chats)


def duplicate_llm_configs(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_llm_configs(Tables(spark, root).llm_configs)


def validate_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.validate_store(t.chats, t.messages, t.chat_mcp, t.mcp_configs)


def validate_traces(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Problems of the recorded runs, replies and tool attempts.

    ``target`` gets the problems, and each of the three tables cut in two: the rows
    that can be replayed under its own name, the others as ``<name>_quarantined``.
    """
    opened = Store(spark, root, target)
    t = opened.base
    problems = materialize(audits.validate_traces(t.agent_runs, t.api_requests, t.completions, t.tool_responses,
                                                  steps(t)))
    opened.save({"trace_problems": problems,
                 **audits.quarantine_traces(t.agent_runs, t.completions, t.tool_responses, problems)})
    return opened.saved("trace_problems")
