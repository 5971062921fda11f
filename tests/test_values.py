"""Numbers keep their spelling and compare by value; captured changes can be replayed.

The documents, snapshots and requests are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from brandflow.operators import changefeed as CF
from brandflow.operators import collection as C
from brandflow.plans import jobs

SNAPSHOTS = "_id string, snapshot int, document string, inserted_at timestamp, snapshot_at timestamp"


def snapshots(spark, *versions: dict):
    day = dt.datetime(2026, 1, 1)
    rows = [
        (key, n, text, day, day + dt.timedelta(days=n))
        for n, documents in enumerate(versions, 1)
        for key, text in documents.items()
    ]
    return spark.createDataFrame(rows, SNAPSHOTS)


def test_numbers_differ_by_value_only(spark):
    old = {"a": '{"x": 100, "y": [1.5]}', "b": '{"x": 1e2}', "c": '{"x": "1e2"}', "d": '{"x": 10}'}
    new = {"a": '{"y": [1.50], "x": 1e2}', "b": '{"x": 100.0}', "c": '{"x": "100"}', "d": '{"x": 100}'}
    assert {r._id for r in C.diff_snapshots(snapshots(spark, old, new), 1, 2).collect()} == {"c", "d"}


def test_changed_values_keep_their_spelling(spark):
    old = {"a": '{"x": 1, "same": 2.0, "gone": 1}'}
    new = {"a": '{"x": 4.0, "same": 2, "s": "4.0", "n": null, "o": {"z": 1.50, "a": [ 1e2 ]}}'}
    (row,) = C.diff_snapshots(snapshots(spark, old, new), 1, 2).collect()
    assert row.updated_fields == {"x": "4.0", "s": '"4.0"', "n": "null", "o": '{"z":1.50,"a":[1e2]}'}
    assert row.removed_fields == ["gone"]


def test_written_changes_rebuild_the_last_snapshot(spark, scratch):
    back, twice = "65a1b2c3d4e5f60718293a4b", "mine"
    docs = snapshots(
        spark,
        {back: '{"v": 1}', twice: '{"v": 1}', "gone": '{"v": 1}'},
        {twice: '{"v": 2.50, "w\\"": 1}', "gone": '{"v": 1}'},
        {back: '{"v": 3}', twice: '{"v": 3}'},
    )
    jobs.capture(spark, docs, f"{scratch}/changes", "cdc", "shop", "brands")
    written = spark.read.parquet(f"{scratch}/changes")
    rebuilt = {r._id: r.doc for r in CF.replay_change_feed(written).collect()}
    assert rebuilt == {back: '{"v": 3}', twice: '{"v": 3}'}
    assert {r.topic for r in CF.route_changes(written).collect()} == {"cdc.shop.brands"}
    updates = [r.updated_fields for r in CF.parse_change_feed(written).where("op = 'u'").orderBy("change_us").collect()]
    assert updates == [{"v": "2.50", 'w"': "1"}, {"v": "3"}]


def test_requests_without_event_type_are_written_as_rejects(spark, scratch):
    now = dt.datetime(2026, 1, 1)
    rows = [(1, '{"eventMetadata": {"eventType": ""}}', now), (2, '{"eventMetadata": {}}', now), (3, "no json", now)]
    requests = spark.createDataFrame(rows, "request_id long, body string, received_at timestamp")
    got = {r.request_id: r.passes for r in jobs.require_event_type(spark, requests, f"{scratch}/rejects").collect()}
    assert got == {1: True, 2: False}
    (reject,) = spark.read.parquet(f"{scratch}/rejects").collect()
    assert (reject.message_id, reject.error.errorCode) == ("2", "VALIDATION_FAILED")
