"""Plain-Python statements of the service's rules, run row by row on small tables for comparison.

They import nothing from the library that they check.
"""

from __future__ import annotations

import json
import re
import sys

sys.set_int_max_str_digits(0)
BROKEN = object()
BUILTIN = ("multiply_by_two", "divide")


def _refuse(constant):
    raise ValueError(constant)


def loads(text):
    """One JSON value, or BROKEN."""
    try:
        return json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        return BROKEN


def builtin_result(name, args):
    """Result text of a built-in tool, or BROKEN where it raises."""
    try:
        if name == "multiply_by_two":
            return str(args["number"] * 2)
        if args["b"] == 0:
            return "Error: division by zero"
        return str(float(args["a"] / args["b"]))
    except (TypeError, KeyError, OverflowError, IndexError):
        return BROKEN


def parse_reply(response_json, error):
    """('error', None) / ('answer', content) / ('calls', [(id, name, args), ...]) for one reply."""
    if error is not None:
        return "error", None
    v = loads(response_json)
    if not isinstance(v, dict):
        return "error", None
    ch = v.get("choices")
    if not isinstance(ch, list) or not ch or not isinstance(ch[0], dict):
        return "error", None
    msg = ch[0].get("message")
    if not isinstance(msg, dict):
        return "error", None
    tc, c = msg.get("tool_calls"), msg.get("content")
    if tc is None or tc == "" or tc == {} or tc == []:
        return "answer", c if c is None or isinstance(c, str) else json.dumps(c)
    if not isinstance(tc, list):
        return "error", None
    calls = []
    for e in tc:
        e = e if isinstance(e, dict) else {}
        fn = e.get("function") if isinstance(e.get("function"), dict) else {}
        args = fn.get("arguments")
        if args is not None and not isinstance(args, str):
            args = json.dumps(args, separators=(",", ":"))
        name = fn.get("name")
        calls.append((e.get("id"), name if isinstance(name, str) else None, args))
    return "calls", calls


def play_turn(replies: dict[int, tuple], external=lambda name: "", limit=3, cap=10):
    """(outcome, iterations, executed calls, answer) of a turn over replies keyed by iteration, and its rows."""
    last, repeats, executed, rows = None, 0, 0, []
    for it in range(1, cap + 1):
        if it not in replies:
            return ("incomplete", it - 1, executed, None), rows
        kind, body = parse_reply(*replies[it])
        if kind == "error":
            return ("failed", it, executed, None), rows
        if kind == "answer":
            return ("answered", it, executed, body), [*rows, ("assistant", body)]
        message = loads(replies[it][0])["choices"][0]["message"]
        rows.append(("assistant", message.get("content")))
        for _id, name, args in body:
            parsed = loads(args)
            if parsed is BROKEN:
                return ("failed", it, executed, None), rows
            repeats, last = (repeats + 1 if name == last else 1), name
            if repeats >= limit:
                return ("loop", it, executed, "ERROR: tool loop detected"), rows
            result = builtin_result(name, parsed) if name in BUILTIN else external(name)
            if result is BROKEN:
                return ("failed", it, executed, None), rows
            executed += 1
            rows.append(("tool", result))
    return ("max_iterations", cap, executed, "ERROR: too many iterations"), rows


def classify_run(replies: dict[int, tuple]):
    return play_turn(replies)[0]


class Service:
    """The service, answering one request at a time from the tables' rows (dicts), models and tools being given."""

    def __init__(self, tables: dict[str, list[dict]], token: str, prompt: str):
        self.token, self.prompt = token, prompt
        self.llm, self.mcp = ({r["id"]: r for r in tables[n]} for n in ("llm_configs", "mcp_configs"))
        self.chats = {r["id"]: r["user_id"] for r in tables["chats"]}
        self.links = {(r["chat_id"], r["mcp_id"]) for r in tables["chat_mcp"]}
        self.said = {}
        for r in sorted(tables["messages"], key=lambda r: r["id"]):
            self.said.setdefault(r["chat_id"], []).append((r["role"], r["content"]))
        self.replies = {}
        for r in tables["model_replies"]:
            self.replies.setdefault(r["request_id"], {})[r["iteration"]] = (r["response_json"], r["error"])
        self.tools = {(r["mcp_id"], r["tool_name"]): r for r in tables["tool_replies"]}
        self.catalogs = {}
        for r in tables["catalog_responses"]:
            order = (r["fetched_at"], r["http_status"] is not None, r["http_status"] or 0, r["body"] is not None, r["body"] or "")
            if r["mcp_id"] not in self.catalogs or self.catalogs[r["mcp_id"]][0] < order:
                self.catalogs[r["mcp_id"]] = (order, r["body"])

    def _reached(self, server):
        catalog, names = loads(self.catalogs.get(server, (None, None))[1]), []
        for entry in catalog.get("tools") or [] if isinstance(catalog, dict) else []:
            if not isinstance(entry, dict) or "name" not in entry:
                break
            names.append(entry["name"])
        return names

    def call(self, chat, name):
        for server in sorted(m for c, m in self.links if c == chat and m in self.mcp):
            reply = self.tools.get((server, name))
            if name in self._reached(server) and reply and reply["error"] is None:
                body = loads(reply["body"])
                if isinstance(body, dict):
                    return str(body.get("result", "No result from MCP"))
        return f"Tool {name} was not found on any external server"

    def answer(self, r):
        """(outcome, answer, items) of a request."""
        user, post, route = r["x_user_id"], r["method"] == "POST", r["route"]
        if route not in ("/", "/health"):
            if not r["x_api_key"] or not user:
                return "auth_missing", None, None
            if r["x_api_key"] != self.token:
                return "auth_wrong", None, None
        needs = {"/configs/llm": ["name", "base_url", "api_key", "model"], "/mcp-configs": ["name", "url", "token"],
                 "/chats": [], "/chats/{chat_id}/messages": ["message"]}.get(route) if post else None
        if needs is not None:
            body = loads(r["body"])
            optional = {"/configs/llm": "folder_id", "/chats": "name"}.get(route)
            if (not isinstance(body, dict) or not all(isinstance(body.get(k), str) for k in needs)
                    or optional and not isinstance(body.get(optional), (str, type(None)))):
                return "invalid_payload", None, None
        own = r["chat_id"] in self.chats and self.chats[r["chat_id"]] == user
        if post and route in ("/configs/llm", "/mcp-configs"):
            table = self.llm if route == "/configs/llm" else self.mcp
            new = max(table, default=0) + 1
            table[new] = {**body, "id": new, "user_id": user}
        elif post and route == "/chats":
            self.chats[f"new {r['request_id']}"] = user
        elif route == "/chats/{chat_id}/mcp/{mcp_id}":
            if not re.fullmatch(r"\s*[+-]?[0-9]+(_[0-9]+)*\s*", r["mcp_id_raw"] or ""):
                return "link_bad_id", None, None
            server = int(r["mcp_id_raw"])
            if not own or server not in self.mcp or self.mcp[server]["user_id"] != user:
                return "link_not_found", None, None
            self.links.add((r["chat_id"], server))
        elif route == "/chats/{chat_id}/messages" and post:
            if not own:
                return "send_no_chat", None, None
            if not any(c["user_id"] == user for c in self.llm.values()):
                return "no_llm_config", None, None
            (outcome, _, _, answer), rows = play_turn(self.replies.get(r["request_id"], {}), lambda n: self.call(r["chat_id"], n))
            outcome = "failed" if outcome == "incomplete" else outcome
            if outcome != "failed":
                said = self.said.setdefault(r["chat_id"], [])
                said[:] = [("system", self.prompt), *said, ("user", body["message"]), *rows]
            return outcome, answer, None
        elif route == "/chats/{chat_id}":
            return ("ok", None, len(self.said.get(r["chat_id"], []))) if own else ("history_no_chat", None, None)
        elif not post and route == "/chats":
            return "ok", None, sum(u == user for u in self.chats.values())
        elif not post and route in ("/configs/llm", "/mcp-configs"):
            table = self.llm if route == "/configs/llm" else self.mcp
            return "ok", None, sum(c["user_id"] == user for c in table.values())
        return "ok", None, None
