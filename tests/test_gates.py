"""The JSON gates and UTF-8 decoding against Python's strict parser."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brandflow.functions.json import with_json_body
from brandflow.functions.text import decode_utf8, had_invalid_utf8
from brandflow.operators import messages as M
from brandflow.sources.tables import read_topic, table_path

import brute_force as R

# Made-up bodies covering each way a text can fail to be exactly one value.
ODD_BODIES = [
    '{"a":1}',
    '  {"a":1}\n',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1}]}',
    '{"a":1},{"b":2}',
    '{"a":1},"k":{"b":1}',
    '{"a":NaN}',
    '{"a":Infinity}',
    "{'a':1}",
    "{a:1}",
    '{"a":1 /*c*/}',
    '﻿{"a":1}',
    '{"a":1,"a":2}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"x\ty"}',
    '{"a":.5}',
    "[1,2]",
    "42",
    "null",
    "",
    "   ",
    "true",
    '"s"',
    '{"a":1',
    '{"A":{"b":[1,{"c":null}]}}',
    " {}",
]


def _kinds(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return {r.i: r.kind for r in with_json_body(df).select("i", "kind").collect()}


def test_gate_matches_python_on_odd_bodies(spark):
    got = _kinds(spark, ODD_BODIES)
    for i, text in enumerate(ODD_BODIES):
        assert got[i] == R.kind(text), text


def test_gate_matches_python_on_whole_topics(spark, small, odd):
    for folder in (small, odd):
        got = {
            r.message_id: r.kind
            for r in M.one_per_message(M.parsed_deliveries(read_topic(spark, table_path(folder, "topic_messages"))))
            .select("message_id", "kind")
            .collect()
        }
        expected = {mid: R.kind(R.decoded(r)) for mid, r in R.distinct_messages(folder).items()}
        assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_decode_replaces_invalid_utf8_like_python(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, data binary")
    rows = df.select("i", decode_utf8(F.col("data")).alias("t"), had_invalid_utf8(F.col("data")).alias("r")).collect()
    for r in rows:
        expected = blobs[r.i].decode("utf-8", "replace")
        assert r.t == expected
        try:
            blobs[r.i].decode("utf-8")
            invalid = False
        except UnicodeDecodeError:
            invalid = True
        assert r.r == invalid


def test_may_supply_id_never_misses_an_id_member(spark):
    from brandflow.operators.documents import may_supply_id

    # made-up bodies naming _id plainly or through \u escapes
    texts = ['{"_id":"a"}', '{"\\u005fid":"a"}', '{"_\\u0069d":1}', '{"_i\\u0064":1}', '{"\\u005Fid":2}', '{"x":1}']
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(may_supply_id(F.col("text"))).collect()]
    assert got == [True, True, True, True, True, False]
