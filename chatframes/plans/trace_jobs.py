"""Trace jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.operators import traces, turns
from chatframes.operators.access import R_MESSAGES
from chatframes.plans.access_jobs import AUTH_TOKEN, judged_requests
from chatframes.session import materialize
from chatframes.sources.tables import Tables


def steps(t: Tables) -> DataFrame:
    return traces.parse_completions(t.completions)


def parse_completions(spark: SparkSession, root: str) -> DataFrame:
    return steps(Tables(spark, root)).select(*traces.STEP_COLUMNS)


def detect_tool_loops(spark: SparkSession, root: str, limit: int = traces.DEFAULT_LOOP_LIMIT) -> DataFrame:
    return traces.detect_tool_loops(steps(Tables(spark, root)), limit)


def cap_iterations(spark: SparkSession, root: str,
                   max_iterations: int = traces.DEFAULT_MAX_ITERATIONS) -> DataFrame:
    return traces.cap_iterations(steps(Tables(spark, root)), max_iterations).select(*traces.STEP_COLUMNS)


def eval_multiply_by_two(spark: SparkSession, root: str) -> DataFrame:
    return traces.eval_builtin(steps(Tables(spark, root)), "multiply_by_two")


def eval_divide(spark: SparkSession, root: str,
                divide_by_zero: str = traces.DEFAULT_DIVIDE_BY_ZERO) -> DataFrame:
    return traces.eval_builtin(steps(Tables(spark, root)), "divide", divide_by_zero)


def resolve_external_calls(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traces.resolve_external_calls(steps(t), t.tool_responses)


def tool_messages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traces.tool_messages(steps(t), t.tool_responses)


def run_classification(t: Tables) -> DataFrame:
    return traces.classify_runs(t.agent_runs, traces.annotate_runs(steps(t)))


def classify_runs(spark: SparkSession, root: str) -> DataFrame:
    return run_classification(Tables(spark, root))


def _behaviour(replies: DataFrame, key: str, side: str) -> DataFrame:
    """How the turns behind these replies go, one row per ``key``, with columns named after ``side``."""
    annotated = materialize(traces.annotate_runs(traces.parse_completions(replies.withColumnRenamed(key, "run_id"))))
    turns = traces.classify_runs(annotated.select("run_id").distinct(), annotated)
    return turns.join(traces.executed_names(annotated), "run_id", "left").select(
        F.col("run_id").alias(key), *[F.col(c).alias(f"{side}_{c}") for c in
                                      ("outcome", "iterations", "executed_calls", "tool_names")])


def backtest_model(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded turn beside the same turn with another model's replies, and the first call that changes.

    A turn without replies on one side is ``incomplete`` there. ``changed_at`` is null if both
    sides executed calls to the same tools in the same order.
    """
    t = Tables(spark, root)
    both = (t.agent_runs.select("run_id", "request_id")
            .join(_behaviour(t.completions, "run_id", "old"), "run_id", "left")
            .join(_behaviour(t.model_replies, "request_id", "new"), "request_id", "left"))
    old, new = (F.coalesce(f"{side}_tool_names", F.array().cast("array<string>")) for side in ("old", "new"))
    sides = [F.coalesce(f"{side}_{c}", F.lit(absent)).alias(f"{side}_{c}")
             for c, absent in (("outcome", "incomplete"), ("iterations", 0), ("executed_calls", 0))
             for side in ("old", "new")]
    return both.select("run_id", *sides, traces.first_difference(old, new).alias("changed_at"))


def run_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    runs = run_classification(t).join(t.agent_runs.select("run_id", "started_at"), "run_id")
    return (runs.groupBy(F.to_date("started_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg(F.col("iterations").cast("double")).alias("avg_iterations"),
                 F.avg(F.col("executed_calls").cast("double")).alias("avg_executed_calls")))


def iteration_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    return (run_classification(Tables(spark, root)).groupBy("outcome", "iterations")
            .agg(F.count(F.lit(1)).alias("runs")))


def loop_prone_tools(spark: SparkSession, root: str) -> DataFrame:
    """Per tool name: runs calling it, runs trapped in a loop on it, and the share."""
    t = Tables(spark, root)
    run_ids = t.agent_runs.select("run_id")
    ann = traces.annotate_runs(steps(t))
    calls = steps(t).filter((F.col("kind") == "call") & F.col("tool_name").isNotNull()) \
        .join(run_ids, "run_id", "left_semi")
    calling = calls.groupBy("tool_name").agg(F.countDistinct("run_id").alias("runs_calling"))
    loops = (ann.filter((F.col("stop") == "loop") & ~F.col("stopped_before"))
             .join(run_ids, "run_id", "left_semi")
             .groupBy("tool_name").agg(F.countDistinct("run_id").alias("loop_runs")))
    return (calling.join(loops, "tool_name", "left")
            .select("tool_name", "runs_calling", F.coalesce("loop_runs", F.lit(0)).alias("loop_runs"))
            .withColumn("loop_share", F.col("loop_runs").cast("double") / F.col("runs_calling")))


def server_failover_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tool server: attempts, timeouts, unoffered tools, unusable bodies, calls decided."""
    t = Tables(spark, root)
    att = t.tool_responses
    rendered = att.withColumn("__r", F.when(F.col("error").isNull(),
                                            traces.render_tool_response(F.col("body"))))
    per = rendered.groupBy("mcp_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("error") == "timeout").cast("int")).alias("timeouts"),
        F.sum((F.col("error") == "tool not offered").cast("int")).alias("not_offered"),
        F.sum((F.col("error").isNull() & ~F.col("__r.decides")).cast("int")).alias("unusable"))
    calls = steps(t).filter(F.col("kind") == "call")
    ext = calls.filter(~F.coalesce(F.col("tool_name").isin(*traces.BUILTIN_TOOLS), F.lit(False)))
    dec = traces.deciding_attempts(att).join(ext.select("run_id", "iteration", "call_idx"),
                                             ["run_id", "iteration", "call_idx"], "left_semi")
    decided = dec.groupBy("mcp_id").agg(F.count(F.lit(1)).alias("decided"),
                                        F.sum((F.col("attempt") == 1).cast("int")).alias("first_try"))
    return (per.join(decided, "mcp_id", "left")
            .select("mcp_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                ("attempts", "timeouts", "not_offered", "unusable", "decided", "first_try")]))


def model_usage(spark: SparkSession, root: str, token: str | None = AUTH_TOKEN) -> DataFrame:
    """Replies, failed replies and token sums per model address and day."""
    t = Tables(spark, root)
    judged = judged_requests(t, token, "POST", R_MESSAGES).select("request_id", "model_uri")
    runs = t.agent_runs.select("run_id", "request_id").join(judged, "request_id", "left")
    replies = traces.dedup_replies(t.completions).join(runs.select("run_id", "model_uri"), "run_id")
    kinds = (steps(t).groupBy("run_id", "iteration")
             .agg(F.max((F.col("kind") == "error").cast("int")).alias("__err")))
    replies = replies.join(kinds, ["run_id", "iteration"], "left")
    return (replies.groupBy("model_uri", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.sum(F.coalesce(F.col("__err"), F.lit(1))).cast("bigint").alias("failed_replies"),
                 F.sum(traces.usage_tokens(F.col("response_json"), "prompt_tokens")).alias("prompt_tokens"),
                 F.sum(traces.usage_tokens(F.col("response_json"), "completion_tokens"))
                 .alias("completion_tokens")))


def lost_turns(spark: SparkSession, root: str) -> DataFrame:
    """The recorded turns that overlapping turns on the same chat overwrote."""
    t = Tables(spark, root)
    outcomes = traces.classify_runs(t.agent_runs, traces.annotate_runs(steps(t)))
    return turns.lost_turns(t.agent_runs, outcomes, t.completions)
