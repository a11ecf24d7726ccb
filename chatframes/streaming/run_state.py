"""The per-run stopping rules applied to the replies a streaming run holds so far."""

from __future__ import annotations

from itertools import groupby

from chatframes.functions.pyvalues import BUILTIN_TOOLS
from chatframes.operators.traces import (DEFAULT_CAP_TEXT, DEFAULT_LOOP_LIMIT, DEFAULT_LOOP_TEXT,
                                         DEFAULT_MAX_ITERATIONS)


def advance_run(steps, limit: int = DEFAULT_LOOP_LIMIT, cap: int = DEFAULT_MAX_ITERATIONS,
                loop_text: str = DEFAULT_LOOP_TEXT, cap_text: str = DEFAULT_CAP_TEXT, closing: bool = False):
    """(outcome, iterations, executed_calls, answer) once the held steps decide the run, else None.

    With ``closing`` no further replies are waited for, so an undecided run is incomplete.

    ``steps`` are ``[iteration, call_idx, kind, content, tool_name, args_ok, failed]``
    sorted by (iteration, call_idx); a reply's rows always arrive together.
    Replies are read from iteration 1 while there is no gap.
    """
    replies = {it: list(rows) for it, rows in groupby(steps, key=lambda s: s[0])}
    last, repeats, executed = None, 0, 0
    for it in range(1, cap + 1):
        rows = replies.get(it)
        if rows is None:
            return ("incomplete", it - 1, executed, None) if closing else None
        kind = rows[0][2]
        if kind == "error":
            return "failed", it, executed, None
        if kind == "answer":
            return "answered", it, executed, rows[0][3]
        for _it, _idx, _kind, _content, name, args_ok, failed in rows:
            if not args_ok:
                return "failed", it, executed, None
            if name == last:
                repeats += 1
            else:
                repeats, last = 1, name
            if repeats >= limit:
                return "loop", it, executed, loop_text
            if name in BUILTIN_TOOLS and failed:
                return "failed", it, executed, None
            executed += 1
    return "max_iterations", cap, executed, cap_text
