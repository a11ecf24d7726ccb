"""Arrow-batched helpers for the few rules that are defined by Python's own semantics.

The service evaluates tool arguments with ``json.loads`` and Python
arithmetic and shows results to the model through ``str()``. Two parts of that
have no faithful JVM expression:

* ``json.loads`` keeps the last of repeated object keys, which Spark's VARIANT
  parser rejects, and recorded arguments do repeat keys;
* ``str(float)`` prints the shortest digits that read back exactly, which the
  JVM's double-to-text conversion does not always do.

So these rules run as vectorized pandas UDFs over the call rows only. Each is a
small per-value helper; the surrounding joins, windows and aggregations stay in
Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

BUILTIN_TOOLS = ("multiply_by_two", "divide")

# Result texts the service produces; parameters of the jobs that use them.
DEFAULT_DIVIDE_BY_ZERO = "Error: division by zero"
DEFAULT_NO_RESULT = "No result from MCP"

#: Stands for a text that is not one JSON value.
UNREADABLE = object()


def storable(text: str | None) -> str | None:
    """The text with halves of surrogate pairs replaced; UTF-8 columns can't hold them."""
    return text if text is None else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def allow_long_integers() -> None:
    """Python refuses to read or print integers of more than 4,300 digits unless told otherwise."""
    sys.set_int_max_str_digits(0)


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def strict_loads(text):
    """One JSON value with no trailing text; repeated keys keep the last value.

    NaN and Infinity are rejected. Returns the sentinel ``UNREADABLE`` on failure.
    """
    if text is None:
        return UNREADABLE
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return UNREADABLE


def without_repeated_keys(text: str | None) -> str | None:
    """The same JSON value with the last value of each repeated key, or null for a text that is no JSON value."""
    allow_long_integers()
    value = strict_loads(text)
    return None if value is UNREADABLE else json.dumps(value)


def _is_number(v) -> bool:
    return isinstance(v, (int, float))  # bool is an int subclass: true is 1


def multiply_by_two(args) -> tuple[bool, str | None]:
    """(failed, result text) of multiply_by_two on parsed arguments."""
    if not isinstance(args, dict) or "number" not in args:
        return True, None
    n = args["number"]
    if n is None or isinstance(n, dict):
        return True, None
    try:
        return False, str(n * 2)
    except (TypeError, OverflowError, MemoryError):
        return True, None


def divide(args, divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> tuple[bool, str | None]:
    """(failed, result text) of divide on parsed arguments."""
    if not isinstance(args, dict) or "b" not in args:
        return True, None
    b = args["b"]
    if _is_number(b) and b == 0:
        return False, divide_by_zero
    if "a" not in args:
        return True, None
    a = args["a"]
    if not (_is_number(a) and _is_number(b)):
        return True, None
    try:
        return False, str(float(a / b))
    except (OverflowError, ZeroDivisionError):
        return True, None


def evaluate(tool_name: str | None, arguments: str | None,
             divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> tuple[bool, bool, str | None]:
    """args_ok, failed and result of one call; see :func:`evaluate_call`."""
    args = strict_loads(arguments)
    ok = args is not UNREADABLE
    if tool_name == "multiply_by_two":
        failed, result = multiply_by_two(args) if ok else (True, None)
    elif tool_name == "divide":
        failed, result = divide(args, divide_by_zero) if ok else (True, None)
    else:
        failed, result = (not ok), None
    return ok, failed, result


def evaluate_call(tool_name: Column, arguments: Column,
                  divide_by_zero: str = DEFAULT_DIVIDE_BY_ZERO) -> Column:
    """struct<args_ok, failed, result> for a tool call.

    ``args_ok``: the arguments are one strict JSON value. For the built-in
    tools ``failed``/``result`` follow the tool's behaviour; for other tools
    ``failed`` is just ``not args_ok`` and ``result`` is null.
    """

    @pandas_udf("args_ok boolean, failed boolean, result string")
    def _udf(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        allow_long_integers()
        rows = [evaluate(n, t, divide_by_zero) for n, t in zip(names, texts)]
        rows = [(ok, failed, storable(result)) for ok, failed, result in rows]
        return pd.DataFrame(rows, columns=["args_ok", "failed", "result"])

    return _udf(tool_name, arguments)


def _render_response(body, no_result):
    v = strict_loads(body)
    if not isinstance(v, dict):
        return False, None
    if "result" not in v:
        return True, no_result
    return True, str(v["result"])


def render_tool_response(body: Column, no_result: str = DEFAULT_NO_RESULT) -> Column:
    """struct<decides, result> for a tool server's reply body.

    A body decides a call when it is one JSON object; its result text is the
    ``result`` value as Python prints it, or ``no_result`` when the key is absent.
    """

    @pandas_udf("decides boolean, result string")
    def _udf(bodies: pd.Series) -> pd.DataFrame:
        allow_long_integers()
        rows = [(decides, storable(result)) for decides, result in (_render_response(b, no_result) for b in bodies)]
        return pd.DataFrame(rows, columns=["decides", "result"])

    return _udf(body)
