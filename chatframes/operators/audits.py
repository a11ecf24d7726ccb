"""Data-quality and growth audits of the stored tables and recorded traces.

All of them are keyed aggregations (reduced map-side before any shuffle) and
anti/semi joins. The one ordered check, the nearest earlier non-tool message
of a chat, is computed per id range and carried across ranges so a hot chat is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions.text import code_points
from chatframes.operators.ordering import id_bucket

_INT64_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def system_prompt_pileup(messages: DataFrame) -> DataFrame:
    """Per chat: messages, system rows, system rows before the first other role, total and longest content."""
    m = messages.select("chat_id", "id", "role", code_points(F.col("content")).alias("__len"))
    first_other = m.groupBy("chat_id").agg(
        F.min(F.when(F.col("role") != "system", F.col("id"))).alias("__first_other"))
    return (m.join(first_other, "chat_id")
            .groupBy("chat_id").agg(
                F.count(F.lit(1)).alias("messages"),
                F.sum((F.col("role") == "system").cast("bigint")).alias("system_rows"),
                F.sum(((F.col("role") == "system")
                       & (F.col("__first_other").isNull() | (F.col("id") < F.col("__first_other"))))
                      .cast("bigint")).alias("leading_system_rows"),
                F.sum("__len").alias("chars"), F.max("__len").alias("max_chars")))


def strict_provider_violations(messages: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Chats whose stored transcript a strict provider would reject on replay.

    A tool row needs a call id and, as its nearest earlier non-tool row, an
    assistant row. The nearest earlier non-tool role is found inside each id
    range first and carried over from earlier ranges of the same chat.
    """
    b = id_bucket(F.col("id")) if bucket_width is None else id_bucket(F.col("id"), bucket_width)
    m = messages.select("chat_id", "id", "role", "tool_call_id").withColumn("__b", b)
    nontool = F.when(F.col("role") != "tool", F.col("role"))
    w_in = Window.partitionBy("chat_id", "__b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("__prev_in", F.last(nontool, ignorenulls=True).over(w_in))
    # Per id range: its last non-tool role (null when it has only tool rows), then the
    # latest such role of the earlier ranges, carried with a running last-non-null.
    ranges = m.groupBy("chat_id", "__b").agg(
        F.max_by(nontool, F.when(F.col("role") != "tool", F.col("id"))).alias("__last"))
    w_b = Window.partitionBy("chat_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("chat_id", "__b", F.last("__last", ignorenulls=True).over(w_b).alias("__carry"))
    tools = m.filter(F.col("role") == "tool").join(ranges, ["chat_id", "__b"], "left")
    prev = F.coalesce(F.col("__prev_in"), F.col("__carry"))
    per_chat = tools.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("tool_rows"),
        F.sum((F.col("tool_call_id").isNull() | (F.col("tool_call_id") == "")).cast("bigint"))
        .alias("tool_rows_without_id"),
        F.sum(F.coalesce(prev != "assistant", F.lit(True)).cast("bigint")).alias("orphan_tool_rows"))
    return per_chat.filter((F.col("tool_rows_without_id") > 0) | (F.col("orphan_tool_rows") > 0))


def approx_transcript_size_quantiles(messages: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-chat transcript size in code points (Greenwald-Khanna sketch)."""
    sizes = messages.groupBy("chat_id").agg(F.sum(code_points(F.col("content"))).alias("chars"))
    approx = sizes.agg(F.percentile_approx(F.col("chars").cast("double"), list(qs), accuracy).alias("__v"))
    return approx.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                                F.col("__v").alias("chars"))).alias("__z")) \
        .select(F.col("__z.q").alias("q"), F.col("__z.chars").cast("double").alias("chars"))


def ambiguous_user_ids(llm_configs: DataFrame, mcp_configs: DataFrame, chats: DataFrame) -> DataFrame:
    """Owner strings that an integer-typed store would merge, such as '7' and '007'."""
    owners = (llm_configs.select("user_id").unionAll(mcp_configs.select("user_id")).unionAll(chats.select("user_id"))
              .filter(F.col("user_id").rlike(_INT64_TEXT))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")))
    owners = owners.withColumn("value", F.regexp_replace("user_id", r"^\s+|\s+$", "").try_cast("bigint")) \
        .filter(F.col("value").isNotNull())
    groups = owners.groupBy("value").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= 2)
    return owners.join(groups, "value", "left_semi").select("value", "user_id", "rows")


def duplicate_llm_configs(llm_configs: DataFrame) -> DataFrame:
    """Configs saved more than once by one owner with identical settings (nulls equal nulls)."""
    keys = ["user_id", "name", "base_url", "api_key", "model", "folder_id"]
    return (llm_configs.groupBy(*keys).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2).select("first_id", "user_id", "name", "model", "copies"))


def validate_store(chats: DataFrame, messages: DataFrame, chat_mcp: DataFrame, mcp_configs: DataFrame) -> DataFrame:
    """One row per referential problem: orphan messages, dangling, foreign or repeated links."""
    chat_ids = chats.select(F.col("id").alias("chat_id"), F.col("user_id").alias("__cu"))
    orphans = (messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("occurrences"))
               .join(chat_ids, "chat_id", "left_anti")
               .select(F.lit("orphan_messages").alias("problem"), "chat_id",
                       F.lit(None).cast("bigint").alias("item_id"), "occurrences"))
    pairs = chat_mcp.groupBy("chat_id", "mcp_id").agg(F.count(F.lit(1)).alias("occurrences"))
    servers = mcp_configs.select(F.col("id").alias("mcp_id"), F.col("user_id").alias("__su"))
    p = pairs.join(chat_ids, "chat_id", "left").join(servers, "mcp_id", "left")
    problem = F.array_compact(F.array(
        F.when(F.col("__cu").isNull(), F.lit("link_no_chat")),
        F.when(F.col("__su").isNull(), F.lit("link_no_server")),
        F.when(F.col("__cu").isNotNull() & F.col("__su").isNotNull() & (F.col("__cu") != F.col("__su")),
               F.lit("link_foreign_server")),
        F.when(F.col("occurrences") > 1, F.lit("link_repeated"))))
    links = p.select(F.explode(problem).alias("problem"), "chat_id", F.col("mcp_id").alias("item_id"), "occurrences")
    return orphans.unionByName(links)


def validate_traces(runs: DataFrame, requests: DataFrame, completions: DataFrame, tool_responses: DataFrame,
                    steps: DataFrame) -> DataFrame:
    """One row per consistency problem in the recorded runs, replies and tool attempts."""
    nulls = {"iteration": F.lit(None).cast("int"), "call_idx": F.lit(None).cast("int")}
    req_ids = requests.select("request_id").distinct()
    no_req = (runs.join(req_ids, "request_id", "left_anti")
              .select(F.lit("run_without_request").alias("problem"), "run_id", nulls["iteration"].alias("iteration"),
                      nulls["call_idx"].alias("call_idx"), F.lit(1).cast("bigint").alias("occurrences")))
    replies = completions.groupBy("run_id", "iteration").agg(F.count(F.lit(1)).alias("occurrences"))
    no_rep = (runs.join(replies.select("run_id"), "run_id", "left_anti")
              .select(F.lit("run_without_replies").alias("problem"), "run_id", nulls["iteration"].alias("iteration"),
                      nulls["call_idx"].alias("call_idx"), F.lit(1).cast("bigint").alias("occurrences")))
    orphan = (replies.join(runs.select("run_id"), "run_id", "left_anti")
              .select(F.lit("reply_without_run").alias("problem"), "run_id", "iteration",
                      nulls["call_idx"].alias("call_idx"), "occurrences"))
    repeated = (replies.filter(F.col("occurrences") > 1)
                .select(F.lit("reply_repeated").alias("problem"), "run_id", "iteration",
                        nulls["call_idx"].alias("call_idx"), "occurrences"))
    calls = steps.filter(F.col("kind") == "call").select("run_id", "iteration", "call_idx")
    attempts = (tool_responses.groupBy("run_id", "iteration", "call_idx").agg(F.count(F.lit(1)).alias("occurrences"))
                .join(calls, ["run_id", "iteration", "call_idx"], "left_anti")
                .select(F.lit("attempt_without_call").alias("problem"), "run_id", "iteration", "call_idx",
                        "occurrences"))
    return no_req.unionByName(no_rep).unionByName(orphan).unionByName(repeated).unionByName(attempts)


def quarantine_traces(runs: DataFrame, completions: DataFrame, tool_responses: DataFrame,
                      problems: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows that :func:`validate_traces` found fault with, and these rows apart.

    Of a reply logged more than once, one copy stays, so that its run can still be replayed.
    """
    tables = {"agent_runs": (runs, ["run_id"], ["run_without_request", "run_without_replies"]),
              "completions": (completions, ["run_id", "iteration"], ["reply_without_run"]),
              "tool_responses": (tool_responses, ["run_id", "iteration", "call_idx"], ["attempt_without_call"])}
    parts = {}
    for name, (table, key, kinds) in tables.items():
        faulty = problems.filter(F.col("problem").isin(kinds)).select(*(F.col(c).alias(f"__{c}") for c in key))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key))
        parts[name] = table.join(faulty, same, "left_anti")
        parts[f"{name}_quarantined"] = table.join(faulty, same, "left_semi")
    # rows that tie in this order are equal, so both tables agree on which copy stays
    copy = F.row_number().over(Window.partitionBy("run_id", "iteration").orderBy(*completions.columns))
    numbered = parts["completions"].withColumn("__copy", copy)
    parts["completions"] = numbered.filter("__copy = 1").drop("__copy")
    parts["completions_quarantined"] = parts["completions_quarantined"].unionByName(
        numbered.filter("__copy > 1").drop("__copy"))
    return parts
