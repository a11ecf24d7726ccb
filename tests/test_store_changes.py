"""Jobs that change the stored tables: what they write, and what a second run adds to it."""

import os

import pytest

from chatframes.plans import store_jobs
from chatframes.sources.tables import STORE_SCHEMAS, Tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _crashed_change(target, number, table):
    """What a job leaves that died while it wrote: data without the marker."""
    table.write.parquet(f"{target}/{number}/llm_configs.parquet")


def test_links_are_a_set_union(spark, sf001, tmp_path):
    target = str(tmp_path / "store")
    first = rows_of(store_jobs.link_servers(spark, sf001, target=target))
    old = rows_of(Tables(spark, sf001).chat_mcp)
    assert len(first) > len(old)
    assert rows_of(store_jobs.link_servers(spark, sf001, target=target)) == first


def test_absent_tables_are_created_empty(spark, tmp_path):
    target = str(tmp_path / "store")
    sizes = store_jobs.open_store(spark, str(tmp_path / "nothing"), target).collect()
    assert {(r.table_name, r.row_count) for r in sizes} == {(name, 0) for name in STORE_SCHEMAS}
    assert {f[:-len(".parquet")] for f in os.listdir(f"{target}/1") if f.endswith(".parquet")
            and not f.startswith(".")} == set(STORE_SCHEMAS)
