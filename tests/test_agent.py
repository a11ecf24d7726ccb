"""The agent loop with models and tool servers made up for the tests; nothing here opens a port."""

import json
import sys
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import Row
from chatframes.operators.access import R_MESSAGES
from chatframes.plans import store_jobs
from chatframes.plans.access_jobs import AUTH_TOKEN
from chatframes.sources.tables import SCHEMAS, table_path
from chatframes.streaming import conversations

TURNS = ("request_id bigint, chat_id string, ts timestamp_ntz, message string, model_uri string, base_url string, "
         "api_key string, folder_id string")
SERVERS = "chat_id string, servers array<struct<mcp_id:bigint,url:string,token:string,tools:array<string>>>"
T0 = datetime(2026, 1, 1, 9)

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the workers can't import this file


def _reply(content=None, calls=()):
    return 200, json.dumps({"choices": [{"message": {
        "role": "assistant", "content": content,
        "tool_calls": [{"id": f"call-{i}", "type": "function", "function": {"name": n, "arguments": a}}
                       for i, (n, a) in enumerate(calls)] or None}}]})


def _store(spark, root, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(table_path(root, name))


def _request(i, minutes, chat, user, message, key=AUTH_TOKEN):
    return (i, T0 + timedelta(minutes=minutes), "POST", R_MESSAGES, chat, None, key, user, json.dumps({"message": message}))


@pytest.fixture
def store(spark, tmp_path):
    # Chat c1 gets two turns, chat c2 one, and one request carries a wrong service key.
    root = str(tmp_path / "store")
    _store(spark, root, {
        "llm_configs": [(1, "u1", "cfg", "https://model.invalid/v1", "made-up-key", "m", None)],
        "mcp_configs": [(5, "u1", "finder", "https://tools.invalid", "made-up-token")],
        "chats": [("c1", "u1", T0), ("c2", "u1", T0), ("c3", "u1", T0)],
        "chat_mcp": [("c2", 5)],
        "messages": [(1, "c1", "user", "earlier", None, T0), (2, "c1", "assistant", "ok", None, T0),
                     (3, "c3", "user", "untouched", None, T0)],
        "api_requests": [_request(2, 20, "c1", "u1", "second"), _request(1, 10, "c1", "u1", "first"),
                         _request(3, 10, "c2", "u1", "find it"), _request(4, 10, "c2", "u1", "no", "wrong-key")]})
    return root


def _transcripts(messages):
    found = {}
    for r in sorted(messages.collect(), key=lambda r: r.id):
        found.setdefault(r.chat_id, []).append((r.role, r.content))
    return found


class Endpoint:
    """A model that tells how many messages it was sent, and a tool server. Calls are logged; a given one may end the task."""

    def __init__(self, log, fatal=None):
        self.log, self.fatal = log, fatal

    def __call__(self, method, url, headers, body, timeout):
        if method == "GET":
            return 200, json.dumps({"tools": [{"name": "find"}]})
        sent = json.loads(body)
        if "tools.invalid" in url:
            return 200, json.dumps({"result": sent["arguments"]["q"]})
        messages = sent["messages"]
        if messages[-1]["content"] == self.fatal:
            raise SystemExit("made up for the test: the worker dies")
        with open(self.log, "a") as f:
            f.write(f"{headers['Idempotency-Key']}\n")
        if messages[-1]["content"] == "find it":
            assert [t.get("name") for t in sent["tools"]] == [None, None, "find"]
            return _reply(calls=[("find", '{"q": "lost"}')])
        return _reply(f"seen {len(messages)}")


def _check_sent(answers, messages):
    assert {r.request_id: (r.outcome, r.answer) for r in answers.collect()} == {
        1: ("answered", "seen 4"), 2: ("answered", "seen 7"), 3: ("answered", "seen 4")}
    stored = _transcripts(messages)
    prompt = stored["c2"][0]
    assert prompt[0] == "system"
    assert stored == {
        "c1": [prompt, prompt, ("user", "earlier"), ("assistant", "ok"), ("user", "first"), ("assistant", "seen 4"),
               ("user", "second"), ("assistant", "seen 7")],
        "c2": [prompt, ("user", "find it"), ("assistant", None), ("tool", "lost"), ("assistant", "seen 4")],
        "c3": [("user", "untouched")]}


def test_chats_of_a_group_are_answered_together():
    # two chats made up for the test, one of them with a stored transcript
    class Held(dict):
        containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__

    held, processor = Held(), conversations.Conversations(lambda method, url, headers, body, timeout: _reply(f"seen {len(json.loads(body)['messages'])}"))
    processor.init(SimpleNamespace(getMapState=lambda *_: held))
    processor.handleInitialState((0,), Row(dealt_to=0, chat_id="c1", said='{"role": "user", "content": "earlier"}'), None)
    turn = {"message": "go", "model_uri": "m", "base_url": "", "api_key": "made-up-key", "folder_id": None, "tools": None, "servers": None}
    rows = [Row(request_id=i, chat_id=c, ts=T0, **turn) for i, c in ((3, "c1"), (2, "c2"), (1, "c1"))]
    got = {r.request_id: (r.chat_id, r.ts - T0, r.answer) for r in processor.handleInputRows((0,), iter(rows), None)}
    just_after = timedelta(microseconds=1)
    assert got == {1: ("c1", timedelta(0), "seen 3"), 3: ("c1", just_after, "seen 6"), 2: ("c2", timedelta(0), "seen 2")}
    assert {chat: last - T0 for (chat,), (_said, last) in held.items()} == {"c1": just_after, "c2": timedelta(0)}


def test_long_requests_are_written_before_they_fill_the_memory(spark, tmp_path):
    root, said = str(tmp_path / "store"), "".join(map(str, range(5_000)))  # a long message, made up for the test
    _store(spark, root, {
        "llm_configs": [(1, "u1", "cfg", "https://model.invalid/v1", "made-up-key", "m", None)],
        "chats": [("c1", "u1", T0)], "messages": [(1, "c1", "user", said, None, T0)],
        "api_requests": [_request(i, i, "c1", "u1", f"question {i}") for i in range(60)]})
    requests = store_jobs.build_llm_requests(spark, root)
    requests.coalesce(1).write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "requests"))
    [file] = map(pq.ParquetFile, (tmp_path / "requests").glob("*.parquet"))
    assert file.metadata.num_rows == 60 and file.num_row_groups > 1
