import os

import duckdb
import pytest

from chatframes.operators import traces
from chatframes.plans import trace_jobs
from chatframes.sources.tables import SCHEMAS
from tests.brute_force import classify_run, parse_reply


def _brute_force_runs(root):
    con = duckdb.connect()
    runs = [r[0] for r in con.execute(f"SELECT run_id FROM '{root}/agent_runs.parquet'").fetchall()]
    replies = {}
    for run_id, it, rj, err in con.execute(
            f"SELECT DISTINCT run_id, iteration, response_json, error FROM '{root}/completions.parquet'").fetchall():
        replies.setdefault(run_id, {})[it] = (rj, err)
    return {r: classify_run(replies.get(r, {})) for r in runs}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classify_runs_matches_sequential_rules(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {r.run_id: (r.outcome, r.iterations, r.executed_calls, r.answer)
           for r in trace_jobs.classify_runs(spark, root).collect()}
    want = _brute_force_runs(root)
    assert got == want


def _recorded(root, table, key):
    """A table's replies by iteration, for each key."""
    replies = {}
    for k, it, *reply in duckdb.connect().execute(
            f"SELECT DISTINCT {key}, iteration, response_json, error FROM '{root}/{table}.parquet'").fetchall():
        replies.setdefault(k, {})[it] = tuple(reply)
    return replies


def _executed(replies, n):
    """The tools of a turn's first n calls."""
    parsed = [parse_reply(*replies[i]) for i in sorted(replies) if i > 0]
    return [name for kind, calls in parsed if kind == "calls" for _, name, _ in calls][:n]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_sequential_rules(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    recorded, other = _recorded(root, "completions", "run_id"), _recorded(root, "model_replies", "request_id")
    want = []
    for run_id, request_id in duckdb.connect().execute(
            f"SELECT run_id, request_id FROM '{root}/agent_runs.parquet'").fetchall():
        turns = [recorded.get(run_id, {}), other.get(request_id, {})]
        old, new = (classify_run(t)[:3] for t in turns)
        names = [_executed(t, side[2]) for t, side in zip(turns, (old, new))]
        changed = next((i + 1 for i in range(max(map(len, names))) if names[0][i:i + 1] != names[1][i:i + 1]), None)
        want.append((run_id, *[x for pair in zip(old, new) for x in pair], changed))
    got = [tuple(r) for r in trace_jobs.backtest_model(spark, root).collect()]
    assert len({r[-1] for r in want}) > 2
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _steps(spark, rows):
    """Recorded replies built for the test: (run_id, iteration, response_json, error)."""
    import json
    data = []
    for run_id, it, reply in rows:
        if isinstance(reply, str):
            body = {"choices": [{"message": {"role": "assistant", "content": reply, "tool_calls": None}}]}
        else:
            body = {"choices": [{"message": {"role": "assistant", "content": None, "tool_calls": [
                {"id": f"c{run_id}-{it}-{i}", "type": "function",
                 "function": {"name": n, "arguments": a}} for i, (n, a) in enumerate(reply)]}}]}
        data.append((run_id, it, None, json.dumps(body), None))
    comp = spark.createDataFrame(data, SCHEMAS["completions"])
    return traces.parse_completions(comp)


def _classify(spark, rows, run_ids):
    steps = _steps(spark, rows)
    runs = spark.createDataFrame([(r, r, "c", None, "m") for r in run_ids], SCHEMAS["agent_runs"])
    return {r.run_id: (r.outcome, r.iterations, r.executed_calls)
            for r in traces.classify_runs(runs, traces.annotate_runs(steps)).collect()}


M = ("multiply_by_two", '{"number": 3}')
D = ("divide", '{"a": 4, "b": 2}')


def test_loop_spans_replies_and_is_not_broken_by_other_arguments(spark):
    rows = [(1, 1, [M, M]), (1, 2, [D, M, M]), (1, 3, "done"),
            (2, 1, [M, M, ("multiply_by_two", '{"number": 9}'), D])]
    assert _classify(spark, rows, [1, 2]) == {1: ("answered", 3, 5), 2: ("loop", 1, 2)}


def test_bad_arguments_fail_before_the_streak_check(spark):
    rows = [(1, 1, [M, M, ("multiply_by_two", "{bad")])]
    assert _classify(spark, rows, [1]) == {1: ("failed", 1, 2)}


def test_iteration_cap(spark):
    alt = [M, D]
    answered = [(1, i, [alt[i % 2]]) for i in range(1, 10)] + [(1, 10, "ok")]
    capped = [(2, i, [alt[i % 2]]) for i in range(1, 11)] + [(2, 11, "late")]
    assert _classify(spark, answered + capped, [1, 2]) == {1: ("answered", 10, 9), 2: ("max_iterations", 10, 10)}


def test_gap_and_missing_runs_are_incomplete(spark):
    rows = [(1, 1, [M]), (1, 3, "skipped")]
    assert _classify(spark, rows, [1, 2]) == {1: ("incomplete", 1, 1), 2: ("incomplete", 0, 0)}


def test_detect_tool_loops_ignores_answers(spark):
    rows = [(1, 1, [M, M]), (1, 2, "x"), (1, 3, [M])]
    got = {(r.iteration, r.call_idx): r.streak for r in traces.detect_tool_loops(_steps(spark, rows)).collect()}
    assert got == {(1, 0): 1, (1, 1): 2, (3, 0): 3}


def test_parse_completions_kinds(spark):
    comp = spark.createDataFrame([
        (1, 1, None, None, "timeout"),
        (1, 2, None, '{"choices": []}', None),
        (1, 3, None, '{"choices": [{"message": {"content": "hi", "tool_calls": []}}]}', None),
        (1, 3, None, '{"choices": [{"message": {"content": "hi", "tool_calls": []}}]}', None),
        (1, 4, None, '{"choices": [{"message": {"content": null}}]} trailing', None),
    ], SCHEMAS["completions"])
    got = {(r.iteration, r.kind, r.content) for r in traces.parse_completions(comp).collect()}
    assert got == {(1, "error", None), (2, "error", None), (3, "answer", "hi"), (4, "error", None)}


def test_eval_builtin_results(spark):
    rows = [(1, 1, [("multiply_by_two", a) for a in
                    ('{"number": 10}', '{"number": 10.0}', '{"number": 2.5}', '{"number": "10"}',
                     '{"number": true}', '{"number": null}', "{}", '{"number": [1, "a"]}',
                     '{"number": 1, "number": 123456789012345678901234567890}')])]
    got = {r.call_idx: (r.result, r.failed) for r in
           traces.eval_builtin(_steps(spark, rows), "multiply_by_two").collect()}
    assert got == {0: ("20", False), 1: ("20.0", False), 2: ("5.0", False), 3: ("1010", False),
                   4: ("2", False), 5: (None, True), 6: (None, True), 7: ("[1, 'a', 1, 'a']", False),
                   8: ("246913578024691357802469135780", False)}
    rows = [(1, 1, [("divide", a) for a in ('{"a": 10, "b": 2}', '{"a": 1, "b": 2000}', '{"a": 20000000, "b": 2}',
                                            '{"b": 0}', '{"a": 1, "b": false}', '{"a": "x", "b": 1}',
                                            '{"a": 1, "b": 3e-20}')])]
    got = {r.call_idx: (r.result, r.failed) for r in traces.eval_builtin(_steps(spark, rows), "divide").collect()}
    assert got == {0: ("5.0", False), 1: ("0.0005", False), 2: ("10000000.0", False),
                   3: ("Error: division by zero", False), 4: ("Error: division by zero", False),
                   5: (None, True), 6: ("3.333333333333333e+19", False)}


def test_resolve_external_calls_failover(spark):
    rows = [(1, 1, [("search", "{}"), ("search", "{}"), ("search", "{}"), ("nowhere", "{}")])]
    steps = _steps(spark, rows)
    att = spark.createDataFrame([
        (1, 1, 0, "c", 7, 1, None, None, "timeout"),
        (1, 1, 0, "c", 8, 2, 500, '{"result": 42}', None),
        (1, 1, 1, "c", 7, 1, 200, "not json", None),
        (1, 1, 1, "c", 8, 2, 200, "{}", None),
        (1, 1, 2, "c", 8, 1, 200, '{"result": {"a": true, "b": 2.50}}', None),
    ], SCHEMAS["tool_responses"])
    got = {r.call_idx: (r.mcp_id, r.result) for r in traces.resolve_external_calls(steps, att).collect()}
    assert got == {0: (8, "42"), 1: (8, "No result from MCP"), 2: (8, "{'a': True, 'b': 2.5}"),
                   3: (None, "Tool nowhere was not found on any external server")}
