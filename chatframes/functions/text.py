"""Scalar column expressions shared by the access and reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer text as Python's int() takes it: outer white space, one
# optional sign, ASCII digits with single underscores between them.
_INT_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"


def parse_int_text(raw: Column) -> Column:
    """BIGINT value of integer text in Python's int() syntax, or null.

    Values outside the 64-bit range are null, like malformed text.
    """
    digits = F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), "_", "")
    return F.when(raw.rlike(_INT_TEXT), digits.try_cast("bigint"))


def model_uri(model: Column, folder_id: Column) -> Column:
    """The model address a config is called with: gpt://folder/model when a folder is set."""
    return F.when(folder_id.isNotNull() & (folder_id != ""),
                  F.concat(F.lit("gpt://"), folder_id, F.lit("/"), model)).otherwise(model)


def code_points(text: Column) -> Column:
    """Length in Unicode code points, null counting 0."""
    return F.coalesce(F.char_length(text), F.lit(0)).cast("bigint")
