"""JSON helpers built on Spark's VARIANT type, so parsing stays in the JVM.

``try_parse_json`` alone stops after the first complete value and ignores any
trailing text. Wrapping the text in ``[`` ... ``]`` turns trailing text into a
syntax error (or a second array element). Trailing text that begins with a closing
bracket would end that array early, but can't end an object as well, so a text is
one JSON value exactly when it parses inside both, as the array's one element.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chatframes.functions.pyvalues import without_repeated_keys


@F.pandas_udf(StringType())
def _last_of_repeated_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([without_repeated_keys(t) for t in texts], dtype=object)


def parse_single_json(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value, else SQL null. A repeated key keeps its last value.

    Spark refuses repeated keys unless a session setting allows them. So the few texts that it refuses
    are read a second time, in Python; all others reach that step as null.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elems = F.try_variant_get(wrapped, "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    whole = (F.size(elems) == 1) & member.isNotNull()
    refused = F.when(~F.coalesce(whole, F.lit(False)), text)
    return F.coalesce(F.when(whole, F.get(elems, 0)), F.try_parse_json(_last_of_repeated_keys(refused)))


def variant_kind(v: Column) -> Column:
    """Coarse JSON kind of a VARIANT: object, array, string, null, boolean or number.

    SQL null (absent) stays null; a JSON null is 'null'.
    """
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "VOID", "null")
            .when(t == "BOOLEAN", "boolean")
            .otherwise("number"))


def field(v: Column, key: str) -> Column:
    """The VARIANT under a top-level key of an object (null when absent)."""
    return F.try_variant_get(v, f"$.{key}" if key.isidentifier() else f"$['{key}']", "variant")


def string_field(v: Column, key: str) -> Column:
    """A top-level key's value when it is a JSON string, else null."""
    f = field(v, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))
