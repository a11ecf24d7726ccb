"""Loading SQLite files. All rows are made up for the test."""

import datetime
import sqlite3

from chatframes.sources import sqlite_files


def test_values_that_do_not_fit_are_counted(spark, tmp_path):
    with sqlite3.connect(tmp_path / "one.db") as con:
        con.execute("CREATE TABLE chat_mcp (chat_id VARCHAR, mcp_id INTEGER)")
        con.executemany("INSERT INTO chat_mcp VALUES (?, ?)",
                        [("a", 1), ("b", "2"), ("c", 3.7), ("d", "four"), ("e", None), ("f", 2 ** 62), ("g", -5)])
        con.execute("CREATE TABLE chats (id VARCHAR, user_id VARCHAR, created_at DATETIME)")
        con.executemany("INSERT INTO chats VALUES (?, ?, ?)",
                        [("a", "007", "2026-01-02 03:04:05.000006"), ("b", "7", "soon"), ("c", None, None), ("d", "7", 12)])
    con.close()
    paths = str(tmp_path / "*.db")
    links = sqlite_files.read_store_table(spark, paths, "chat_mcp").collect()
    assert {r.chat_id: r.mcp_id for r in links} == {"a": 1, "b": 2, "c": None, "d": None, "e": None, "f": 2 ** 62, "g": -5}
    chats = {r.id: (r.user_id, r.created_at) for r in sqlite_files.read_store_table(spark, paths, "chats").collect()}
    assert chats == {"a": ("007", datetime.datetime(2026, 1, 2, 3, 4, 5, 6)), "b": ("7", None), "c": (None, None),
                     "d": ("7", None)}
    report = {r.table: (r.state, r.stored_rows, r.loaded_rows, r.unfit_values)
              for r in sqlite_files.ingest_report(spark, paths).collect()}
    assert report["chat_mcp"] == ("present", 7, 7, 2)
    assert report["chats"] == ("present", 4, 4, 2)
    assert report["messages"] == ("absent", 0, 0, 0)


def test_mounted_files_are_not_loaded_whole(spark, tmp_path):
    with sqlite3.connect(tmp_path / "a %41 store?.db") as con:
        con.execute("CREATE TABLE chat_mcp (chat_id VARCHAR, mcp_id INTEGER)")
        con.execute("INSERT INTO chat_mcp VALUES ('a', 1)")
    con.close()
    paths = str(tmp_path / "*.db")
    assert [f.content for f in sqlite_files._files(spark, paths).collect()] == [None]
    assert [(r.chat_id, r.mcp_id) for r in sqlite_files.read_store_table(spark, paths, "chat_mcp").collect()] == [("a", 1)]
