"""Transcripts that overwrite each other or outgrow the model, against sequential statements."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F
from chatframes.plans import trace_jobs
from tests.brute_force import classify_run


def _fates(runs):
    """runs: (run_id, chat, started_at, saved_at or None). The chat's transcript is replayed save by save."""
    found = {r: (r, chat, saved, "unsaved", None) for r, chat, _, saved in runs}
    for chat in {c for _, c, _, _ in runs}:
        saves = sorted((saved, r, started) for r, c, started, saved in runs if c == chat and saved)
        transcripts = []
        for saved, r, started in saves:
            read = [t for when, t in transcripts if when < started]
            transcripts.append((saved, (read[-1] if read else frozenset()) | {r}))
        for saved, r, _ in saves:
            last = max(i for i, (_, t) in enumerate(transcripts) if r in t)
            lost = last < len(saves) - 1
            found[r] = (r, chat, saved, "lost" if lost else "kept", saves[last + 1][1] if lost else None)
    return sorted(found.values())


def test_lost_turns(spark, sf001):
    query = lambda sql: duckdb.connect().execute(sql).fetchall()
    replies = {}
    for run, i, when, text, error in query(f"SELECT run_id, iteration, received_at, response_json, error FROM '{sf001}/completions.parquet'"):
        replies.setdefault(run, {})[i] = (text, error, when)
    runs = []
    for run, chat, started in query(f"SELECT run_id, chat_id, started_at FROM '{sf001}/agent_runs.parquet'"):
        heard = replies.get(run, {})
        outcome, read, _, _ = classify_run({i: r[:2] for i, r in heard.items()})
        saved = outcome in ("answered", "loop", "max_iterations")
        runs.append((run, chat, started, max(started, heard[read][2]) if saved else None))
    assert sorted(map(tuple, trace_jobs.lost_turns(spark, sf001).collect())) == _fates(runs)


def _spread(rows, key):
    """What each key gets in order, and how many tasks make the rows that repeat a stored message."""
    got, tasks = {}, set()
    for r in rows.select(key, "pos", "content", F.spark_partition_id().alias("task")).collect():
        got.setdefault(r[key], {})[r.pos] = r.content
        tasks |= {r.task} if (r.content or "").startswith("said") else set()
    return {k: [v[i] for i in range(len(v))] for k, v in got.items()}, len(tasks)
