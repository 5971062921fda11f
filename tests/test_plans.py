"""Physical plans: built-in operators stay in the JVM, per-message work does
not shuffle, and filters and column pruning reach the Parquet scan."""

from __future__ import annotations
from brandflow.operators import messages as M
from brandflow.sources.tables import read_topic, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_since_filter_and_pruning_reach_the_scan(spark, small):
    topic = read_topic(spark, table_path(small, "topic_messages"))
    p = plan(M.read_since(topic, "2026-02-01 00:00:00").select("message_id"))
    assert "PushedFilters: [IsNotNull(publish_time), GreaterThanOrEqual(publish_time" in p
    assert "ReadSchema: struct<message_id:string,publish_time:timestamp>" in p
