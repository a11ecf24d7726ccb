"""Request admission: authentication, body shapes, ownership and route outcomes.

Each function judges a whole request log against the stored tables at once.
Outcome codes name the first failed check (see README for the list). A user
is the exact text of the ``x_user_id`` header, so ``"7"`` and ``"007"`` are
different users and nothing is trimmed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.functions.json import field, parse_single_json
from chatframes.functions.text import model_uri, parse_int_text
from chatframes.session import materialize

# Route templates of the service.
R_HEALTH, R_ROOT = "/health", "/"
R_CHATS = "/chats"
R_CHAT = "/chats/{chat_id}"
R_MESSAGES = "/chats/{chat_id}/messages"
R_LINK = "/chats/{chat_id}/mcp/{mcp_id}"
R_LLM = "/configs/llm"
R_MCP = "/mcp-configs"

PUBLIC_ROUTES = (R_HEALTH, R_ROOT)
DEFAULT_CHAT_NAME = "New chat"

# POST routes whose body has a fixed shape: route -> (kind, required keys, optional keys).
BODY_SHAPES = {
    R_LLM: ("llm_config", ("name", "base_url", "api_key", "model"), ("folder_id",)),
    R_MCP: ("mcp_config", ("name", "url", "token"), ()),
    R_CHATS: ("chat", (), ("name",)),
    R_MESSAGES: ("message", ("message",), ()),
}
PAYLOAD_FIELDS = ("name", "base_url", "api_key", "model", "folder_id", "url", "token", "message")

#: Listing requests of one caller, and rows of one owner, that are joined in one group.
LISTED_TOGETHER = 500
#: Rows that listing requests return, for each task that makes them.
ANSWERS_PER_TASK = 1_000_000


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated deliveries of a request are identical copies."""
    return requests.dropDuplicates(["request_id"])


def auth_outcome(api_key: Column, user_id: Column, route: Column, token: str | None) -> Column:
    """First failed authentication check, or 'ok'. Public routes skip the checks."""
    missing = api_key.isNull() | (api_key == "") | user_id.isNull() | (user_id == "")
    if token is None:
        checks = F.lit("auth_unconfigured")
    else:
        checks = F.when(missing, "auth_missing").when(api_key != F.lit(token), "auth_wrong").otherwise("ok")
    return F.when(route.isin(*PUBLIC_ROUTES), "ok").otherwise(checks)


def classify_auth(requests: DataFrame, token: str | None) -> DataFrame:
    """request_id, outcome: the authentication verdict of every logged request."""
    req = dedup_requests(requests.select("request_id", "route", "x_api_key", "x_user_id"))
    return req.select("request_id", auth_outcome(F.col("x_api_key"), F.col("x_user_id"),
                                                 F.col("route"), token).alias("outcome"))


def with_payload(df: DataFrame, route: Column, body: Column) -> DataFrame:
    """Add kind, valid and the typed body fields of each request.

    ``route`` is null for requests without a body shape. The body is parsed once
    into a VARIANT and each key is read once; later projections only test types.
    """
    df = df.withColumn("__route", route).withColumn("__v", parse_single_json(body))
    df = df.withColumns({f"__f_{f}": field(F.col("__v"), f) for f in PAYLOAD_FIELDS})
    # schema_of_variant gives 'STRING', 'VOID' (JSON null), 'OBJECT<...>' and so on
    df = df.withColumns({"__obj": F.schema_of_variant(F.col("__v")).startswith("OBJECT"),
                         **{f"__k_{f}": F.schema_of_variant(F.col(f"__f_{f}")) for f in PAYLOAD_FIELDS}})
    r = F.col("__route")
    kind = F.lit(None).cast("string")
    valid = F.lit(None).cast("boolean")
    for rt, (k, required, optional) in BODY_SHAPES.items():
        cond = F.col("__obj")
        for key in required:
            cond = cond & F.coalesce(F.col(f"__k_{key}") == "STRING", F.lit(False))
        for key in optional:
            kk = F.col(f"__k_{key}")
            cond = cond & (kk.isNull() | kk.isin("STRING", "VOID"))
        kind = F.when(r == rt, F.lit(k)).otherwise(kind)
        valid = F.when(r == rt, F.coalesce(cond, F.lit(False))).otherwise(valid)
    df = df.withColumns({"kind": kind, "valid": valid})
    values = {}
    for f in PAYLOAD_FIELDS:
        routes = [rt for rt, (_, req, opt) in BODY_SHAPES.items() if f in req or f in opt]
        value = F.when(F.col(f"__k_{f}") == "STRING", F.variant_get(F.col(f"__f_{f}"), "$", "string"))
        if f == "name":
            # the chat shape's name defaults only when the key is absent
            value = F.when((r == R_CHATS) & F.col("__f_name").isNull(), F.lit(DEFAULT_CHAT_NAME)) \
                .otherwise(value)
        values[f] = F.when(F.col("valid") & r.isin(*routes), value)
    df = df.withColumns(values)
    return df.drop("__route", "__v", "__obj", *[f"__f_{f}" for f in PAYLOAD_FIELDS],
                   *[f"__k_{f}" for f in PAYLOAD_FIELDS])


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Typed, checked bodies of the POST requests on routes with a body shape."""
    req = dedup_requests(requests.filter((F.col("method") == "POST")
                                         & F.col("route").isin(*BODY_SHAPES))
                         .select("request_id", "route", "body"))
    return with_payload(req, F.col("route"), F.col("body")).drop("route", "body")


def first_llm_config(llm_configs: DataFrame) -> DataFrame:
    """Per owner, the config the service uses: the one with the lowest id.

    A min-by aggregation, so each owner reduces map-side before the shuffle.
    """
    cols = ["id", "name", "base_url", "model", "folder_id"]
    agg = (llm_configs.groupBy("user_id")
           .agg(F.min_by(F.struct(*cols), F.col("id")).alias("c")))
    return agg.select("user_id", *[F.col(f"c.{c}").alias(c) for c in cols],
                      model_uri(F.col("c.model"), F.col("c.folder_id")).alias("model_uri"))


def shadowed_llm_configs(llm_configs: DataFrame) -> DataFrame:
    """Configs the service never uses because their owner has one with a lower id."""
    used = llm_configs.groupBy("user_id").agg(F.min("id").alias("used_id"))
    return (llm_configs.join(used, "user_id").filter(F.col("id") != F.col("used_id"))
            .select("id", "user_id", "name", "model", "used_id"))


def _spread_key(needed: Column, key: Column, request_id: Column) -> Column:
    """Join key that is ``key`` where a lookup is needed and a per-request filler elsewhere.

    Rows that need no lookup still pass through the left join; giving them
    distinct filler keys (instead of null, which hashes to a single partition)
    keeps them evenly spread. The join condition also tests ``needed``, so a
    filler can never match.
    """
    return F.when(needed, key.cast("string")).otherwise(F.concat(F.lit("\u0000"), request_id.cast("string")))


def judge_requests(requests: DataFrame, chats: DataFrame, llm_configs: DataFrame,
                   mcp_configs: DataFrame, token: str | None, method: str | None = None,
                   route: str | None = None) -> DataFrame:
    """Every request, or those of one method and route, with its outcome and the columns later jobs need.

    Columns: request_id, ts, method, route, chat_id, caller, auth, outcome, the
    payload columns (kind, valid and the body fields), the parsed ``mcp_id`` and
    ``mcp_name`` of link requests, and the attached config of admitted sends
    (config_id, cfg_model, cfg_base_url, cfg_folder_id, model_uri).

    One scan: per-row checks (auth, body, server id) are computed before the
    de-duplicating shuffle, then three left joins look up chat ownership, the
    caller's first config and server ownership. Only rows that need a lookup
    can match; the others carry spread filler keys.
    """
    only = route
    if only:  # copies of a request are alike, so the filter may come first and reach the scan
        requests = requests.filter((F.col("method") == method) & (F.col("route") == only))
    base = requests.select(
        "request_id", "ts", "method", "route", "chat_id", "mcp_id_raw", "body",
        F.col("x_user_id").alias("caller"),
        auth_outcome(F.col("x_api_key"), F.col("x_user_id"), F.col("route"), token).alias("auth"))
    base = with_payload(base, F.when(F.col("method") == "POST", F.col("route")), F.col("body")).drop("body")
    is_get, is_post, route = F.col("method") == "GET", F.col("method") == "POST", F.col("route")
    is_link = is_post & (route == R_LINK)
    base = base.withColumns({
        "mcp_id": F.when(is_link, parse_int_text(F.col("mcp_id_raw"))),
        "early": (F.when(F.col("auth") != "ok", F.col("auth"))
                  .when(F.col("valid") == F.lit(False), F.lit("invalid_payload")))})
    base = dedup_requests(base.drop("mcp_id_raw"))

    pending = F.col("early").isNull()
    needs_chat = pending & ((is_get & (route == R_CHAT)) | (is_post & (route == R_MESSAGES))
                            | (is_link & F.col("mcp_id").isNotNull()))
    needs_cfg = pending & is_post & (route == R_MESSAGES)
    needs_srv = pending & is_link & F.col("mcp_id").isNotNull()
    base = base.withColumns({
        "__need_chat": needs_chat, "__need_cfg": needs_cfg, "__need_srv": needs_srv,
        "__k_chat": _spread_key(needs_chat, F.col("chat_id"), F.col("request_id")),
        "__k_cfg": _spread_key(needs_cfg, F.col("caller"), F.col("request_id")),
        "__k_srv": _spread_key(needs_srv, F.col("mcp_id"), F.col("request_id"))})

    owned = chats.select(F.col("id").alias("__cid"), F.col("user_id").alias("__cuid"))

    def look_up(rows: DataFrame, table: DataFrame, match: Column, *routes: str) -> DataFrame:
        """Left join, or just its empty columns where no wanted request needs the table."""
        if only and only not in routes:
            return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in table.schema})
        return rows.join(table, match, "left")

    j = look_up(base, owned, (F.col("__k_chat") == F.col("__cid")) & (F.col("caller") == F.col("__cuid"))
                & F.col("__need_chat"), R_CHAT, R_MESSAGES, R_LINK)
    cfg = first_llm_config(llm_configs).select(
        F.col("user_id").alias("__uid"), F.col("id").alias("config_id"), F.col("model").alias("cfg_model"),
        F.col("base_url").alias("cfg_base_url"), F.col("folder_id").alias("cfg_folder_id"), "model_uri")
    j = look_up(j, cfg, (F.col("__k_cfg") == F.col("__uid")) & F.col("__need_cfg"), R_MESSAGES)
    servers = mcp_configs.select(F.col("id").cast("string").alias("__sid"),
                                 F.col("user_id").alias("__suid"), F.col("name").alias("__sname"))
    j = look_up(j, servers, (F.col("__k_srv") == F.col("__sid")) & (F.col("caller") == F.col("__suid"))
                & F.col("__need_srv"), R_LINK)

    own_chat = F.col("__cid").isNotNull()
    outcome = (F.when(~pending, F.col("early"))
               .when(is_get & (route == R_CHAT), F.when(own_chat, "ok").otherwise("history_no_chat"))
               .when(is_post & (route == R_MESSAGES),
                     F.when(~own_chat, "send_no_chat").when(F.col("config_id").isNull(), "no_llm_config")
                     .otherwise("ok"))
               .when(is_link, F.when(F.col("mcp_id").isNull(), "link_bad_id")
                     .when(own_chat & F.col("__sid").isNotNull(), "ok").otherwise("link_not_found"))
               .otherwise("ok"))
    j = j.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    j = j.withColumns({"mcp_name": F.when(is_link & ok, F.col("__sname")),
                       **{c: F.when(ok, F.col(c)) for c in
                          ("config_id", "cfg_model", "cfg_base_url", "cfg_folder_id", "model_uri")}})
    return j.drop("early", "__cid", "__cuid", "__uid", "__sid", "__suid", "__sname",
                  *[c for c in j.columns if c.startswith("__need") or c.startswith("__k_")])


def request_outcomes(judged: DataFrame) -> DataFrame:
    return judged.select("request_id", "route", "outcome")


def admit_turns(judged: DataFrame) -> DataFrame:
    """Send requests with their verdict and, when admitted, the config and message."""
    sends = judged.filter((F.col("method") == "POST") & (F.col("route") == R_MESSAGES))
    ok = F.col("outcome") == "ok"
    return sends.select("request_id", "chat_id", F.col("caller").alias("user_id"), "outcome",
                        "config_id", F.col("cfg_model").alias("model"), F.col("cfg_base_url").alias("base_url"),
                        F.col("cfg_folder_id").alias("folder_id"), "model_uri",
                        F.when(ok, F.col("message")).alias("message"), "ts")


def check_links(judged: DataFrame) -> DataFrame:
    """Link requests with the parsed server id, the server name when accepted, and the verdict."""
    return (judged.filter((F.col("method") == "POST") & (F.col("route") == R_LINK))
            .select("request_id", "chat_id", "mcp_id", "mcp_name", "outcome"))


def listing_requests(requests: DataFrame, route: str, token: str | None) -> DataFrame:
    """Authenticated GET requests on one listing route: request_id, caller."""
    req = dedup_requests(requests.filter((F.col("method") == "GET") & (F.col("route") == route))
                         .select("request_id", "route", "x_api_key", "x_user_id"))
    return (req.filter(auth_outcome(F.col("x_api_key"), F.col("x_user_id"), F.col("route"), token) == "ok")
            .select("request_id", F.col("x_user_id").alias("caller")))


def list_owned(requests: DataFrame, table: DataFrame, route: str, columns: list[str],
               token: str | None) -> DataFrame:
    """One row per (listing request, row of ``table`` owned by its caller), secrets left out.

    An owner of many rows who asks often gets their product. So both sides are dealt to groups, each pair of
    groups is joined by itself, and there are as many tasks as the number of answers calls for.
    """
    reqs, rows = listing_requests(requests, route, token), table.select(*columns)

    def groups(df: DataFrame, owner: str, name: str) -> DataFrame:
        size = F.count(F.lit(1))
        return df.groupBy(F.col(owner).alias("__owner")).agg(size.alias(f"{name}_n"), F.ceil(size / LISTED_TOGETHER).alias(name))

    owners = materialize(groups(reqs, "caller", "__asking").join(groups(rows, "user_id", "__owned"), "__owner"))
    answers = owners.agg(F.sum(F.col("__asking_n") * F.col("__owned_n"))).first()[0] or 0
    if answers <= ANSWERS_PER_TASK:
        return reqs.join(rows, reqs.caller == rows.user_id).select("request_id", *columns)
    tasks = max(requests.sparkSession.sparkContext.defaultParallelism, ceil(answers / ANSWERS_PER_TASK))
    keys = ["__owner", "__asking_group", "__owned_group"]

    def dealt(df: DataFrame, owner: str, key: str, own: str, other: str) -> DataFrame:
        """Each row in one of its own side's groups, once for each group of the other side."""
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return (df.join(owners, F.col(owner) == F.col("__owner"))
                .select(*df.columns, "__owner", F.pmod(F.xxhash64(key), F.col(own)).alias(f"{own}_group"), everywhere.alias(f"{other}_group"))
                .repartition(tasks, *keys))

    return (dealt(reqs, "caller", "request_id", "__asking", "__owned")
            .join(dealt(rows, "user_id", "id", "__owned", "__asking"), keys).select("request_id", *columns))


def foreign_chat_attempts(requests: DataFrame, chats: DataFrame, token: str | None) -> DataFrame:
    """Authenticated requests naming an existing chat that another user owns."""
    routes = (R_CHAT, R_MESSAGES, R_LINK)
    req = dedup_requests(requests.filter(F.col("route").isin(*routes) & F.col("chat_id").isNotNull())
                         .select("request_id", "ts", "route", "chat_id", "x_api_key", "x_user_id"))
    req = req.filter(auth_outcome(F.col("x_api_key"), F.col("x_user_id"), F.col("route"), token) == "ok")
    owners = chats.select(F.col("id").alias("chat_id"), F.col("user_id").alias("owner"))
    return (req.join(owners, "chat_id").filter(F.col("x_user_id") != F.col("owner"))
            .select("request_id", "ts", "route", "chat_id", F.col("x_user_id").alias("caller"), "owner"))
