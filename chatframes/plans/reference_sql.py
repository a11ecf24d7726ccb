"""DuckDB statements that state what some jobs return, kept beside the jobs as .sql files.

Each file reads the tables as views named after them; ``_judged.sql`` holds
the outcome of every logged request as common table expressions that other
statements include with ``WITH {judged}``. Tests run the statement
and the Spark job over the same folder and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The statement, with ``{judged}`` replaced by the shared request-outcome CTEs."""
    text = (_DIR / f"{name}.sql").read_text()
    return text.replace("{judged}", (_DIR / "_judged.sql").read_text().strip())
