"""Agent traces: model replies become steps, steps become run outcomes.

A *run* is one user turn. The service calls the model up to ten times per
run; each reply either answers or asks for tool calls, which it executes in
order unless a guard stops the run:

* a reply that could not be obtained or read stops the run as ``failed``;
* a reply without tool calls is the answer (``answered``);
* a call whose arguments are not valid JSON, or a built-in call that raises,
  stops the run as ``failed``;
* the third consecutive call to one tool name (across replies) stops the run
  as ``loop`` without running that call;
* after the calls of the tenth reply the run stops as ``max_iterations``.

All of this is evaluated with windows over ``run_id`` ordered by
``(iteration, call_idx)``; one shuffle on ``run_id`` feeds the de-duplication,
every window and the final per-run aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframes.functions.json import parse_single_json
from chatframes.functions.pyvalues import (BUILTIN_TOOLS, DEFAULT_DIVIDE_BY_ZERO, DEFAULT_NO_RESULT,
                                           evaluate_call, render_tool_response)

DEFAULT_LOOP_LIMIT = 3
DEFAULT_MAX_ITERATIONS = 10
DEFAULT_LOOP_TEXT = "ERROR: tool loop detected"
DEFAULT_CAP_TEXT = "ERROR: too many iterations"
DEFAULT_NOT_FOUND = "Tool {name} was not found on any external server"

STEP_COLUMNS = ["run_id", "iteration", "call_idx", "kind", "content", "tool_call_id", "tool_name", "arguments"]


def _run_order() -> Window:
    return Window.partitionBy("run_id").orderBy("iteration", "call_idx")


def dedup_replies(completions: DataFrame) -> DataFrame:
    """One row per (run_id, iteration), hash-partitioned by run_id.

    Repeated replies are identical copies. Partitioning by run_id alone (not the
    pair) lets the per-run windows downstream reuse this single shuffle.
    """
    return completions.repartition("run_id").dropDuplicates(["run_id", "iteration"])


def parse_completions(completions: DataFrame) -> DataFrame:
    """Model replies as steps: one row per requested tool call, or one answer or error row.

    Besides the step columns, ``reply_content`` carries the reply message's
    content on every row of the reply (call rows included).

    A reply is an ``error`` when its ``error`` is set or its JSON is not an
    object whose ``choices`` is a non-empty list with an object ``message`` in
    its first element (a ``tool_calls`` value that is neither a list nor null nor
    empty also makes it unreadable). Only the first choice counts.
    """
    return parse_completions_rows(dedup_replies(completions))


def parse_completions_rows(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`parse_completions` on replies as they are (of a stream, for example), with further columns to ``keep``."""
    r = replies.select("run_id", "iteration", "response_json", "error", *keep)
    r = r.withColumn("__v", parse_single_json(F.col("response_json")))
    r = r.withColumns({
        "__choices": F.try_variant_get(F.col("__v"), "$.choices", "array<variant>"),
        "__msg": F.try_variant_get(F.col("__v"), "$.choices[0].message", "variant"),
    })
    r = r.withColumns({
        "__tc_type": F.schema_of_variant(F.try_variant_get(F.col("__msg"), "$.tool_calls", "variant")),
        "__calls": F.try_variant_get(F.col("__msg"), "$.tool_calls", "array<variant>"),
        "__msg_obj": F.schema_of_variant(F.col("__msg")).startswith("OBJECT"),
    })
    readable = (F.col("error").isNull() & F.schema_of_variant(F.col("__v")).startswith("OBJECT")
                & (F.size(F.col("__choices")) > 0) & F.coalesce(F.col("__msg_obj"), F.lit(False))
                & (F.col("__tc_type").isNull() | F.col("__tc_type").isin("VOID", "OBJECT<>")
                   | (F.try_variant_get(F.col("__msg"), "$.tool_calls", "string") == "")
                   | F.col("__tc_type").startswith("ARRAY")))
    r = r.withColumn("__readable", F.coalesce(readable, F.lit(False)))
    has_calls = F.col("__readable") & (F.coalesce(F.size(F.col("__calls")), F.lit(0)) > 0)
    reply_content = F.when(F.col("__readable"), F.try_variant_get(F.col("__msg"), "$.content", "string"))
    r = r.select("run_id", "iteration", "__readable", reply_content.alias("reply_content"), *keep,
                 F.posexplode_outer(F.when(has_calls, F.col("__calls"))).alias("__pos", "__c"))
    is_call = F.col("__pos").isNotNull()
    of_call = {c: F.try_variant_get(F.col("__c"), path, "string").alias(c) for c, path in
               (("tool_call_id", "$.id"), ("tool_name", "$.function.name"), ("arguments", "$.function.arguments"))}
    return r.select("run_id", "iteration", F.coalesce("__pos", F.lit(0)).cast("int").alias("call_idx"),
                    F.when(is_call, "call").when(F.col("__readable"), "answer").otherwise("error").alias("kind"),
                    F.when(~is_call, F.col("reply_content")).alias("content"), *of_call.values(), "reply_content", *keep)


def with_evaluation(steps: DataFrame, divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> DataFrame:
    """Add args_ok, failed and result (built-in result text) to call rows; null on other rows."""
    ev = evaluate_call(F.col("tool_name"), F.col("arguments"), divide_by_zero)
    is_call = F.col("kind") == "call"
    return (steps.withColumn("__ev", F.when(is_call, ev))
            .withColumns({"args_ok": F.col("__ev.args_ok"), "failed": F.col("__ev.failed"),
                          "result": F.col("__ev.result")})
            .drop("__ev"))


def detect_tool_loops(steps: DataFrame, limit: int = DEFAULT_LOOP_LIMIT) -> DataFrame:
    """Per call row: the length of the current streak of calls to one tool name within its run.

    Answer and error rows are not calls and do not break a streak. A streak is
    the row's position minus the position of the latest call that started a
    new name, so it needs one ordering and running frames, no self-join.
    """
    calls = steps.filter(F.col("kind") == "call")
    w = _run_order()
    prev = F.lag("tool_name").over(w)
    first = F.row_number().over(w) == 1
    calls = calls.withColumns({"__pos": F.row_number().over(w),
                               "__new": first | ~F.col("tool_name").eqNullSafe(prev)})
    start = F.max(F.when(F.col("__new"), F.col("__pos"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (calls.withColumn("streak", (F.col("__pos") - start + 1).cast("int"))
            .select("run_id", "iteration", "call_idx", "tool_name", "streak",
                    (F.col("streak") >= limit).alias("is_loop")))


def cap_iterations(steps: DataFrame, max_iterations: int = DEFAULT_MAX_ITERATIONS) -> DataFrame:
    """Steps of each run's first ``max_iterations`` distinct replies, unchanged."""
    w = Window.partitionBy("run_id").orderBy("iteration")
    return steps.withColumn("__r", F.dense_rank().over(w)).filter(F.col("__r") <= max_iterations).drop("__r")


def annotate_runs(steps: DataFrame, limit: int = DEFAULT_LOOP_LIMIT,
                  max_iterations: int = DEFAULT_MAX_ITERATIONS,
                  divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> DataFrame:
    """Steps the service reads, each with its streak and stopping event.

    Keeps the replies read in order from iteration 1 with no gap, up to
    ``max_iterations``. Adds ``streak``, ``stop`` (the outcome this row stops the
    run with, or null), ``stopped_before`` (an earlier row stopped the run) and
    the evaluation columns of :func:`with_evaluation`.
    """
    s = steps.filter((F.col("iteration") >= 1) & (F.col("iteration") <= max_iterations))
    w = _run_order()
    # A reply is read only when every earlier iteration was: dense rank equals iteration.
    s = s.withColumn("__dr", F.dense_rank().over(Window.partitionBy("run_id").orderBy("iteration")))
    s = s.filter(F.col("__dr") == F.col("iteration")).drop("__dr")
    s = with_evaluation(s, divide_by_zero)
    is_call = F.col("kind") == "call"
    s = s.withColumns({
        "__pos": F.row_number().over(w),
        "__new": ~(is_call & F.lag(is_call, 1, False).over(w)
                   & F.col("tool_name").eqNullSafe(F.lag("tool_name").over(w))),
    })
    start = F.max(F.when(F.col("__new"), F.col("__pos"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    s = s.withColumn("streak", F.when(is_call, (F.col("__pos") - start + 1).cast("int")))
    stop = (F.when(F.col("kind") == "error", "failed")
            .when(F.col("kind") == "answer", "answered")
            .when(~F.col("args_ok"), "failed")
            .when(F.col("streak") >= limit, "loop")
            .when(F.col("tool_name").isin(*BUILTIN_TOOLS) & F.col("failed"), "failed"))
    s = s.withColumn("stop", stop)
    before = F.sum(F.col("stop").isNotNull().cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return s.withColumn("stopped_before", F.coalesce(before, F.lit(0)) > 0).drop("__pos", "__new")


def classify_runs(runs: DataFrame, annotated: DataFrame, max_iterations: int = DEFAULT_MAX_ITERATIONS,
                  loop_text: str = DEFAULT_LOOP_TEXT, cap_text: str = DEFAULT_CAP_TEXT) -> DataFrame:
    """run_id, outcome, iterations, executed_calls, answer for every run in ``runs``.

    Runs without readable replies before a gap are ``incomplete``; with no
    replies at all they have zero iterations and calls.
    """
    live = annotated.filter(~F.col("stopped_before"))
    first_stop = F.min_by(F.struct("stop", "iteration", "content"),
                          F.when(F.col("stop").isNotNull(), F.struct("iteration", "call_idx")))
    per_run = live.groupBy("run_id").agg(
        first_stop.alias("__s"),
        F.max("iteration").alias("__last"),
        F.sum(((F.col("kind") == "call") & F.col("stop").isNull()).cast("int")).alias("__exec"))
    outcome = F.coalesce(F.col("__s.stop"),
                         F.when(F.col("__last") >= max_iterations, F.lit("max_iterations")),
                         F.lit("incomplete"))
    per_run = per_run.select(
        "run_id", outcome.alias("outcome"),
        F.coalesce(F.col("__s.iteration"), F.col("__last")).cast("int").alias("iterations"),
        F.col("__exec").cast("int").alias("executed_calls"),
        F.when(outcome == "answered", F.col("__s.content"))
        .when(outcome == "loop", F.lit(loop_text))
        .when(outcome == "max_iterations", F.lit(cap_text)).alias("answer"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("outcome", F.lit("incomplete")).alias("outcome"),
                    F.coalesce("iterations", F.lit(0)).alias("iterations"),
                    F.coalesce("executed_calls", F.lit(0)).alias("executed_calls"), "answer"))


def executed_names(annotated: DataFrame) -> DataFrame:
    """run_id and tool_names: the names of the calls that each run executed, in order (at most ten replies' calls)."""
    executed = annotated.filter((F.col("kind") == "call") & F.col("stop").isNull() & ~F.col("stopped_before"))
    return (executed.groupBy("run_id")
            .agg(F.array_sort(F.collect_list(F.struct("iteration", "call_idx", "tool_name"))).alias("__c"))
            .select("run_id", F.transform("__c", lambda c: c["tool_name"]).alias("tool_names")))


def first_difference(a: Column, b: Column) -> Column:
    """1-based place of the first element that differs or that only one array has, null if there is none."""
    longest, shortest = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    differing = F.filter(F.sequence(F.lit(1), longest),
                         lambda i: (i > shortest) | ~F.get(a, i - 1).eqNullSafe(F.get(b, i - 1)))
    return F.when(longest > 0, F.get(differing, 0))


def eval_builtin(steps: DataFrame, tool: str, divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> DataFrame:
    """Every recorded call of one built-in tool with its result text, or failed."""
    calls = steps.filter((F.col("kind") == "call") & (F.col("tool_name") == tool))
    ev = with_evaluation(calls, divide_by_zero)
    return ev.select("run_id", "iteration", "call_idx", "result", F.col("failed").cast("boolean"))


def dedup_attempts(tool_responses: DataFrame) -> DataFrame:
    return tool_responses.dropDuplicates(["run_id", "iteration", "call_idx", "attempt"])


def deciding_attempts(tool_responses: DataFrame, no_result: str = DEFAULT_NO_RESULT) -> DataFrame:
    """Per external call: the first attempt whose body is one JSON object, with its result text."""
    att = dedup_attempts(tool_responses).filter(F.col("error").isNull())
    att = att.withColumn("__r", render_tool_response(F.col("body"), no_result)).filter(F.col("__r.decides"))
    return (att.groupBy("run_id", "iteration", "call_idx")
            .agg(F.min_by(F.struct("mcp_id", "attempt", F.col("__r.result").alias("result")),
                          F.col("attempt")).alias("__d"))
            .select("run_id", "iteration", "call_idx", F.col("__d.mcp_id").alias("mcp_id"),
                    F.col("__d.attempt").alias("attempt"), F.col("__d.result").alias("result")))


def resolve_external_calls(steps: DataFrame, tool_responses: DataFrame,
                           not_found: str = DEFAULT_NOT_FOUND, no_result: str = DEFAULT_NO_RESULT) -> DataFrame:
    """Every non-built-in call with the result text the service received and the deciding server."""
    calls = steps.filter((F.col("kind") == "call") & ~F.coalesce(F.col("tool_name").isin(*BUILTIN_TOOLS),
                                                                F.lit(False)))
    dec = deciding_attempts(tool_responses, no_result)
    head, _, tail = not_found.partition("{name}")
    fallback = F.concat(F.lit(head), F.coalesce(F.col("tool_name"), F.lit("None")), F.lit(tail)) \
        if "{name}" in not_found else F.lit(not_found)
    return (calls.join(dec, ["run_id", "iteration", "call_idx"], "left")
            .select("run_id", "iteration", "call_idx", "tool_name", "mcp_id",
                    F.coalesce(F.col("result"), fallback).alias("result")))


def tool_messages(steps: DataFrame, tool_responses: DataFrame,
                  divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO, not_found: str = DEFAULT_NOT_FOUND,
                  no_result: str = DEFAULT_NO_RESULT) -> DataFrame:
    """The tool message the model sees for each call that does not fail."""
    calls = with_evaluation(steps.filter(F.col("kind") == "call"), divide_by_zero)
    ext = resolve_external_calls(steps, tool_responses, not_found, no_result) \
        .select("run_id", "iteration", "call_idx", F.col("result").alias("__ext"))
    builtin = F.coalesce(F.col("tool_name").isin(*BUILTIN_TOOLS), F.lit(False))
    out = calls.filter(F.col("args_ok") & ~(builtin & F.col("failed")))
    out = out.join(ext, ["run_id", "iteration", "call_idx"], "left")
    return out.select("run_id", "iteration", "call_idx", F.lit("tool").alias("role"), "tool_call_id",
                      F.when(builtin, F.col("result")).otherwise(F.col("__ext")).alias("content"))


def usage_tokens(response_json: Column, key: str) -> Column:
    """A usage counter of a reply, 0 when absent or not a number."""
    v = F.try_variant_get(parse_single_json(response_json), f"$.usage.{key}", "bigint")
    return F.coalesce(v, F.lit(0))
