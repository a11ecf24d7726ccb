import json

from pyspark.sql import functions as F

from chatframes.functions.json import parse_single_json
from chatframes.functions.pyvalues import evaluate_call, render_tool_response


def test_long_integers_and_half_surrogates_are_results(spark):
    digits = "7" * 5000
    rows = [("multiply_by_two", '{"number": %s}' % digits), ("multiply_by_two", '{"number": "\\ud83d"}')]
    df = spark.createDataFrame(rows, "n string, a string").select(evaluate_call(F.col("n"), F.col("a")).alias("r"))
    long, half = [r.r for r in df.collect()]
    assert not long.failed and len(long.result) == 5001 and long.result.endswith("4")
    assert not half.failed and half.result == "��"
    body = spark.createDataFrame([('{"result": "\\ud83d"}',)], "b string")
    assert body.select(render_tool_response(F.col("b")).alias("r")).first().r.result == "�"


def test_text_after_a_json_value_is_refused(spark):
    texts = ['{"a": 1}', '{"a": 1}] junk', '{"a": 1}} junk', '{"a": 1} junk', '1, 2', '[1]', '']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_single_json(F.col("t")).isNotNull())
    assert [r[0] for r in df.collect()] == [True, False, False, False, False, True, False]
