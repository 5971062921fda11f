"""Document versions, restored collections, replicas and capture gaps against plain Python versions."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from brandflow.operators import history as H
from brandflow.plans import queries
from brandflow.sources.versions import latest_version, read_current, write_version

from brute_force import micros

RANK = {"r": 0, "c": 1, "u": 2, "d": 3}


def number_free(text):
    """The JSON value in a text; numbers are equal when their values are."""
    return json.dumps(json.loads(text), sort_keys=True) if text is not None else None


def bodies(changes):
    """Distinct non-empty envelopes: (_id, place, op, after, body)."""
    found = set()
    for row in changes.collect():
        if row.data:
            key = json.loads(row.ordering_key)["id"]
            try:
                key = json.loads(key)["$oid"]
            except (ValueError, TypeError, KeyError):
                pass
            env = json.loads(bytes(row.data))
            source = env["source"]
            found.add((key, (source["ts_us"], source.get("ord", -1), RANK[env["op"]]), env["op"], env.get("after"), bytes(row.data)))
    return sorted(found)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, small, odd):
    return small if request.param == "sf0.001" else odd


def test_versions_follow_every_change(spark, folder):
    expected, per = {}, defaultdict(list)
    for key, place, op, after, _ in bodies(queries.change_topic(spark, folder)):
        per[key].append((place[0], op, after))
    for key, changes in per.items():
        version = 0
        for at, (us, op, after) in enumerate(changes):
            if op != "d":
                version += 1
                expected[key, version] = (op, after, us, changes[at + 1][0] if at + 1 < len(changes) else None)
    rows = queries.document_version_history(spark, folder).collect()
    assert {(r._id, r.version): (r.op, r.document, r.valid_from_us, r.valid_to_us) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    current = {r._id: r.doc for r in queries.replay_change_feed(spark, folder).collect()}
    assert {r._id: r.document for r in rows if r.valid_to_us is None} == current


@pytest.mark.parametrize("as_of", ["2026-01-15", "2026-02-01", "2026-02-20", "2026-03-15", "2026-04-01", "2026-05-01"])
def test_restored_collection(spark, folder, as_of):
    moment = micros(datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc))
    docs = queries.snapshots(spark, folder).withColumn("at", F.unix_micros("snapshot_at")).collect()
    base = max((r.at for r in docs if r.at <= moment), default=None)
    state = {r._id: (r.document, None, None) for r in docs if r.at == base}
    for key, place, op, after, _ in sorted(bodies(queries.collection_changes(spark, folder)), key=lambda x: x[1]):
        if (base is None or place[0] > base) and place[0] <= moment:
            state[key] = (after, op, place[0])
    rows = queries.restore_collection_as_of(spark, folder, f"{as_of}T00:00:00Z").collect()
    assert {r._id: (r.document, r.last_op, r.changed_us) for r in rows} == {k: v for k, v in state.items() if v[1] != "d"}
    assert len(rows) == len({r._id for r in rows})


def test_capture_gaps(spark, folder):
    docs = queries.snapshots(spark, folder).withColumn("at", F.unix_micros("snapshot_at"))
    snapshots = defaultdict(dict)
    for r in docs.collect():
        snapshots[r.snapshot, r.at][r._id] = number_free(r.document)
    log = bodies(queries.collection_changes(spark, folder))

    def gaps(log):
        taken = sorted(snapshots)
        for old, new in zip(taken, taken[1:]):
            before, after = snapshots[old], snapshots[new]
            for key in before.keys() | after.keys():
                a, b = before.get(key), after.get(key)
                if a != b:
                    op = "c" if a is None else "d" if b is None else "u"
                    held = [x for x in log if x[0] == key and old[1] < x[1][0] <= new[1]]
                    if not any(x[2] == "d" if op == "d" else number_free(x[3]) == b for x in held):
                        yield key, new[0], op, sum(x[2] != "r" for x in held)

    found = queries.change_capture_gaps(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(gaps(log))
    silent = H.capture_gaps(queries.snapshots(spark, folder), queries.collection_changes(spark, folder).limit(0))
    assert sorted(map(tuple, silent.collect())) == sorted(gaps([]))


def test_a_late_older_change_stays_without_effect(spark):
    # Change envelopes made up for this test.
    def message(op, us, after):
        body = json.dumps({"op": op, "after": after, "source": {"ts_us": us}})
        row = (f"{op}{us}", '{"id":"k"}', bytearray(body.encode()), datetime(2026, 1, 1))
        return spark.createDataFrame([row], "message_id string, ordering_key string, data binary, publish_time timestamp")

    replica = spark.createDataFrame([], H.REPLICA)
    seen = []
    for change in (message("c", 5, "{}"), message("d", 9, None), message("u", 7, '{"a":1}'), message("c", 11, '{"b":1}')):
        replica = H.apply_changes(replica, change)
        seen.append([tuple(r) for r in replica.select("last_op", "document").collect()])
    assert seen == [[("c", "{}")], [("d", None)], [("d", None)], [("c", '{"b":1}')]]


def test_a_crashed_write_does_not_block_the_next(spark, scratch):
    path = f"{scratch}/table"

    def fail(batches):
        raise RuntimeError("made up for this test")
        yield from batches

    write_version(spark.range(3), path)
    with pytest.raises(Exception):
        write_version(spark.range(5).mapInArrow(fail, "id long"), path)
    assert latest_version(spark, path) == 1
    assert write_version(spark.range(7), path) == 2 and read_current(spark, path).count() == 7
