"""Tool catalogs and reports against plain-Python statements of what they count."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute_force import BROKEN, loads, parse_reply
from chatframes.plans import access_jobs, store_jobs, trace_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def latest_catalogs(root):
    best = {}
    for r in table(root, "catalog_responses"):
        key = (r["fetched_at"], r["http_status"] is not None, r["http_status"] or 0, r["body"] is not None,
               (r["body"] or "").encode())
        if r["mcp_id"] not in best or key > best[r["mcp_id"]][0]:
            best[r["mcp_id"]] = key, r
    return {mcp: r for mcp, (_, r) in best.items()}


def catalog_entries(root):
    """(server, pos) -> entry, name, offered, routable, reason why it can't be reached."""
    out = {}
    for mcp, r in latest_catalogs(root).items():
        body = loads(r["body"])
        entries = body.get("tools") if isinstance(body, dict) else body
        if body is BROKEN or not isinstance(entries, list):
            continue
        named = True
        for pos, e in enumerate(entries):
            name = e.get("name") if isinstance(e, dict) and isinstance(e.get("name"), str) else None
            reason = ("bare_list" if isinstance(body, list) else "no_top_level_name" if name is None
                      else None if named else "after_nameless_entry")
            out[mcp, pos] = e, name, r["http_status"] == 200, reason is None, reason
            named = named and isinstance(e, dict) and "name" in e
    return out


def shown_name(entry, name):
    inner = entry.get("function") if isinstance(entry, dict) else None
    inner = inner.get("name") if isinstance(inner, dict) else None
    return name if name is not None else inner if isinstance(inner, str) else None


def replies(root):
    return {(r["run_id"], r["iteration"]): r for r in table(root, "completions")}


def calls(root):
    """(run, iteration, place) -> tool name."""
    out = {}
    for key, r in replies(root).items():
        kind, found = parse_reply(r["response_json"], r["error"])
        out |= {(*key, i): c[1] for i, c in enumerate(found)} if kind == "calls" else {}
    return out


def test_run_reports(spark, root):
    outcomes = {r.run_id: r for r in trace_jobs.classify_runs(spark, root).collect()}
    runs = {r["run_id"]: r for r in table(root, "agent_runs")}
    assert rows(trace_jobs.iteration_depth_histogram(spark, root)) == Counter(
        (*k, n) for k, n in Counter((r.outcome, r.iterations) for r in outcomes.values()).items())
    days = defaultdict(list)
    for run, r in outcomes.items():
        days[runs[run]["started_at"].date(), r.outcome].append(r)
    got = {(r.day, r.outcome): r[2:] for r in trace_jobs.run_outcome_summary(spark, root).collect()}
    assert got.keys() == days.keys()
    for key, found in days.items():
        n = len(found)
        assert got[key] == pytest.approx((n, sum(r.iterations for r in found) / n, sum(r.executed_calls for r in found) / n))

    kept = defaultdict(set)
    for run, iteration in replies(root):
        kept[run].add(iteration)
    steps = trace_jobs.parse_completions(spark, root)
    assert rows(trace_jobs.cap_iterations(spark, root, 3)) == Counter(
        {r: n for r, n in rows(steps).items() if r[1] in sorted(kept[r[0]])[:3]})

    calling, trapped = defaultdict(set), Counter()
    by_run = defaultdict(list)
    for (run, iteration, place), name in sorted(calls(root).items(), key=lambda c: c[0]):
        by_run[run].append(name)
        if run in runs and name is not None:
            calling[name].add(run)
    for run, r in outcomes.items():
        if r.outcome == "loop":
            trapped[by_run[run][r.executed_calls]] += 1
    assert rows(trace_jobs.loop_prone_tools(spark, root)) == Counter(
        (name, len(found), trapped[name], trapped[name] / len(found)) for name, found in calling.items())


def test_usage(spark, root):
    model = {r.request_id: r.model_uri for r in access_jobs.admit_turns(spark, root).collect() if r.outcome == "ok"}
    runs, want = {r["run_id"]: r["request_id"] for r in table(root, "agent_runs")}, defaultdict(lambda: [0] * 4)
    for (run, _), r in replies(root).items():
        if run in runs:
            reply = loads(r["response_json"])
            usage = reply.get("usage") if isinstance(reply, dict) else None
            usage = usage if isinstance(usage, dict) else {}
            counts = want[model.get(runs[run]), r["received_at"].date()]
            for i, n in enumerate((1, parse_reply(r["response_json"], r["error"])[0] == "error",
                                   usage.get("prompt_tokens") or 0, usage.get("completion_tokens") or 0)):
                counts[i] += n
    assert rows(trace_jobs.model_usage(spark, root)) == Counter((*k, *v) for k, v in want.items())


def test_failover(spark, root):
    decided = {(r.run_id, r.iteration, r.call_idx): r.mcp_id for r in trace_jobs.resolve_external_calls(spark, root).collect()}
    want = defaultdict(lambda: [0] * 6)
    for r in table(root, "tool_responses"):
        counts, body = want[r["mcp_id"]], loads(r["body"])
        mine = decided.get((r["run_id"], r["iteration"], r["call_idx"])) == r["mcp_id"]
        for i, n in enumerate((1, r["error"] == "timeout", r["error"] == "tool not offered",
                               r["error"] is None and not isinstance(body, dict))):
            counts[i] += n
        counts[5] += mine and r["attempt"] == 1
    for mcp in decided.values():
        if mcp is not None:
            want[mcp][4] += 1
    assert rows(trace_jobs.server_failover_stats(spark, root)) == Counter((k, *v) for k, v in want.items())


def test_transcript_reports(spark, root):
    chats = defaultdict(list)
    for r in sorted(table(root, "messages"), key=lambda r: r["id"]):
        chats[r["chat_id"]].append(r)
    want = Counter()
    for chat, found in chats.items():
        before, counts = None, [0, 0, 0]
        for r in found:
            if r["role"] != "tool":
                before = r["role"]
                continue
            counts = [counts[0] + 1, counts[1] + (not r["tool_call_id"]), counts[2] + (before != "assistant")]
        if counts[1] or counts[2]:
            want[chat, *counts] += 1
    assert rows(store_jobs.strict_provider_violations(spark, root)) == want

    sizes = sorted(sum(len(r["content"] or "") for r in found) for found in chats.values())
    for q, chars in store_jobs.approx_transcript_size_quantiles(spark, root).collect():
        low, high = sizes.index(chars), len(sizes) - sizes[::-1].index(chars)
        assert low - 0.01 * len(sizes) - 1 <= q * len(sizes) <= high + 0.01 * len(sizes) + 1

    users = defaultdict(set)
    auth = {r.request_id: r[1] for r in access_jobs.classify_auth(spark, root).select("request_id", "outcome").collect()}
    for r in table(root, "api_requests"):
        if auth[r["request_id"]] == "ok":
            users[r["ts"].date(), r["route"]] |= {r["x_user_id"]} - {None}
    got = {(r.day, r.route): r.users for r in access_jobs.approx_active_users_daily(spark, root).collect()}
    assert got == {k: pytest.approx(len(v), rel=0.05) for k, v in users.items()}
