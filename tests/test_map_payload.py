"""The text-function hook between reading the topic and writing output."""

from __future__ import annotations

from pyspark.sql import functions as F

from brandflow.operators import consume as K
from brandflow.sources.tables import read_topic, table_path

import brute_force as R


def test_column_function_runs_in_the_jvm(spark, small):
    out = K.map_payload(read_topic(spark, table_path(small, "topic_messages")), F.upper)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan
    expected = {mid: R.decoded(r).upper() for mid, r in R.distinct_messages(small).items()}
    got = {r.source_message_id: r.body for r in out.collect()}
    assert got.keys() == expected.keys()


def test_python_function_runs_vectorized(spark, small):
    out = K.map_payload(read_topic(spark, table_path(small, "topic_messages")), lambda t: t[::-1], vectorized=True)
    assert "ArrowEvalPython" in out._jdf.queryExecution().executedPlan().toString()
    expected = {mid: R.decoded(r)[::-1] for mid, r in R.distinct_messages(small).items()}
    assert {r.source_message_id: r.body for r in out.collect()} == expected
