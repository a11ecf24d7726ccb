"""First model requests and remote calls, on the given tables and with endpoints made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from chatframes.operators import access


@pytest.mark.parametrize("route, key", [(access.R_CHATS, "string"), (access.R_MCP, "long")])
def test_listings_of_a_busy_owner_are_spread(spark, route, key):
    """One made-up owner of 1,100 rows lists them 1,100 times; another owns one row and asks once."""
    owner = F.when(F.col("id") < 1100, "busy").otherwise("calm").alias("user_id")
    table = spark.range(1101).select(F.col("id").cast(key).alias("id"), owner)
    requests = spark.range(1101).select(F.col("id").alias("request_id"), F.lit("GET").alias("method"), F.lit(route).alias("route"),
                                        F.lit("k").alias("x_api_key"), owner.alias("x_user_id"))
    listed = access.list_owned(requests, table, route, ["id", "user_id"], "k")
    tasks = listed.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("request_id").alias("asked")).collect()
    assert sum(t.n for t in tasks) == 1100 * 1100 + 1 and sum(t.asked for t in tasks) == 1100 * sum(range(1100)) + 1100
    assert max(t.n for t in tasks) < 700_000
