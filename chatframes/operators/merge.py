"""Merging the stores of many deployments into one.

Every deployment numbers its configs, servers and messages from 1, so the ids of two stores
collide. Each deployment's ids are shifted as a block: the new id depends on nothing but the
old one and the deployment. So rows and the links to them are renumbered apart from each other,
no table is sorted, and order within a deployment stays. The shifts are one row for each deployment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframes.operators.store import uuid_from
from chatframes.session import materialize

#: Lookup tables of up to so many short rows go to every task; larger ones are joined by key.
BROADCAST_ROWS = 100_000


def _look_up(table: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return table.join(F.broadcast(lookup) if small else lookup, keys, "left")


def _shifts(ids: DataFrame) -> DataFrame:
    """What to add to the ids of each deployment, so that their ranges follow one another from 1 on."""
    ranges = materialize(ids.groupBy("deployment").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .filter("low is not null"))
    before = Window.orderBy("deployment").rowsBetween(Window.unboundedPreceding, -1)  # one row for each deployment
    return ranges.select("deployment", (F.coalesce(F.sum(F.expr("high - low + 1")).over(before), F.lit(0))
                                        - F.col("low") + 1).alias("shift"))


def _renumbered(table: DataFrame, shifts: DataFrame, col: str) -> DataFrame:
    return _look_up(table, shifts, ["deployment"]).withColumn(col, F.col(col) + F.col("shift")).drop("shift")


def _renamed_chats(uses: DataFrame) -> DataFrame:
    """Chat ids that several deployments use, with a new one for each deployment but the first."""
    shared = (uses.groupBy("chat_id").agg(F.min("deployment").alias("first"), F.max("deployment").alias("last"))
              .filter("first < last"))
    return materialize(uses.join(shared, "chat_id").filter("deployment > first").select("deployment", "chat_id").distinct()
                       .withColumn("renamed", uuid_from(F.col("chat_id"), F.col("deployment"))))


def merge_deployments(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One store made of many: the five stored tables, each row with the `deployment` it came from.

    The given tables have that column too; it must not be null. Ids of model configs, servers and
    messages are unique in the merged tables if they are unique within each deployment, and keep their
    order there. Links follow their server. A link to a server that its deployment lacks leads to none
    afterwards either. Chat ids are random, so they stay, unless two deployments do use the same one: then
    all but the first get a new one, the same in every run. No row is dropped or merged with another,
    and all other values stay, user ids included. Empty tables stay empty.
    """
    servers, links = tables["mcp_configs"], tables["chat_mcp"]
    # links count too: a dangling one must not end up in the range of another deployment
    of_servers = _shifts(servers.select("deployment", "id").unionByName(
        links.select("deployment", F.col("mcp_id").alias("id"))))
    merged = {
        "llm_configs": _renumbered(tables["llm_configs"], _shifts(tables["llm_configs"]), "id"),
        "mcp_configs": _renumbered(servers, of_servers, "id"),
        "chats": tables["chats"],
        "messages": _renumbered(tables["messages"], _shifts(tables["messages"]), "id"),
        "chat_mcp": _renumbered(links, of_servers, "mcp_id"),
    }
    chat_id = {"chats": "id", "messages": "chat_id", "chat_mcp": "chat_id"}
    renamed = _renamed_chats(reduce(DataFrame.unionByName, (
        tables[name].select("deployment", F.col(col).alias("chat_id")).distinct() for name, col in chat_id.items())))
    if not renamed.isEmpty():
        for name, col in chat_id.items():
            merged[name] = (_look_up(merged[name], renamed.withColumnRenamed("chat_id", col), ["deployment", col])
                            .withColumn(col, F.coalesce("renamed", col)).drop("renamed"))
    return {name: table.select("deployment", *[c for c in tables[name].columns if c != "deployment"])
            for name, table in merged.items()}
