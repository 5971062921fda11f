"""Jobs that run twice, tables in parts, deep documents and published versions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from brandflow.functions.times import parse_instant
from brandflow.operators.collection import field_paths
from brandflow.plans import jobs
from brandflow.sources.tables import read_requests, read_topic, table_path
from brandflow.sources.versions import read_current, write_version


def _counts(spark, paths):
    return [spark.read.parquet(path).count() for path in paths]


def test_publish_ingest_and_relay_add_nothing_when_run_again(spark, small, scratch):
    requests = read_requests(spark, table_path(small, "publish_requests"))
    topic = read_topic(spark, table_path(small, "topic_messages"))
    paths = [f"{scratch}/{name}" for name in ("topic", "rejects", "receipts", "collection", "refused", "outbound")]

    def run():
        jobs.publish(spark, requests, *paths[:3])
        jobs.ingest(spark, topic, paths[3], paths[4])
        jobs.relay(spark, topic, paths[5])
        return _counts(spark, paths)

    assert run() == run()


def test_a_supplied_id_stays_unique_across_runs(spark, scratch):
    # Messages made up for this test.
    def message(number):
        body = json.dumps({"_id": "same", "n": number}).encode()
        row = (f"m{number}", bytearray(body), {}, 1)
        rows = spark.createDataFrame([row], "message_id string, data binary, attributes map<string,string>, attempt int")
        return rows.withColumn("publish_time", F.timestamp_seconds(F.lit(number)))

    paths = (f"{scratch}/collection", f"{scratch}/rejects")
    jobs.ingest(spark, message(1), *paths)
    stored = jobs.ingest(spark, message(2), *paths)
    assert [row.message_id for row in stored.collect()] == ["m1"]
    assert [row.message_id for row in spark.read.parquet(paths[1]).collect()] == ["m2"]


def test_field_paths_reach_every_level(spark):
    document = "1"
    for _ in range(70):
        document = '{"a":' + document + "}"
    rows = spark.createDataFrame([("x", document)], "_id string, document string")
    assert field_paths(rows).count() == 70


def test_an_instant_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("2026-01-01T00:00:00Z",), ("2026-01-01T00:00:00Z\n",)], "t string")
    assert [row[0] is None for row in rows.select(parse_instant(F.col("t"))).collect()] == [False, True]


def test_readers_see_published_versions_only(spark, scratch):
    path = f"{scratch}/brands"
    write_version(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version=2")
    assert read_current(spark, path).count() == 3
    other = f"{scratch}/other"
    write_version(spark.range(3), other)
    assert write_version(spark.range(0), other) == 2
    assert read_current(spark, other).count() == 0
