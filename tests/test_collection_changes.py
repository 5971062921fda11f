"""Collection snapshots and the change topic: diff and replay laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from brandflow.operators import changefeed as CF
from brandflow.operators import collection as C
from brandflow.sources.tables import read_change_topic, read_collection, table_path

import brute_force as R


def snapshots(spark, folder):
    return read_collection(spark, table_path(folder, "brand_documents")).dropDuplicates(["_id", "snapshot"])


def _as_values(rows):
    return {r._id: json.loads(r.document) for r in rows}


def test_diff_applied_to_old_gives_new(spark, small):
    docs = snapshots(spark, small)
    for old, new in [(1, 2), (2, 3), (1, 3)]:
        diff = C.diff_snapshots(docs, old, new).collect()
        state = _as_values(docs.where(F.col("snapshot") == old).collect())
        target = _as_values(docs.where(F.col("snapshot") == new).collect())
        for d in diff:
            if d.op == "d":
                del state[d._id]
            elif d.op == "c":
                state[d._id] = target[d._id]
            else:
                doc = dict(state[d._id])
                for k in d.removed_fields:
                    doc.pop(k, None)
                for k, v in d.updated_fields.items():
                    doc[k] = json.loads(v)
                state[d._id] = doc
        assert state == target


def test_diff_of_a_snapshot_with_itself_is_empty(spark, small):
    assert C.diff_snapshots(snapshots(spark, small), 2, 2).count() == 0


def test_replaying_capture_rebuilds_every_snapshot(spark, small):
    docs = snapshots(spark, small)
    changes = C.capture_changes(docs, "cdc", "catalog", "brands").collect()
    numbers = sorted({r.snapshot for r in docs.select("snapshot").distinct().collect()})
    state = {}
    for s in numbers:
        for c in (c for c in changes if c.snapshot == s):
            if c.op == "d":
                del state[c._id]
            else:
                state[c._id] = json.loads(c.after)
        assert state == _as_values(docs.where(F.col("snapshot") == s).collect())


def test_snapshot_summary_counts(spark, small):
    docs = snapshots(spark, small)
    rows = {r.snapshot: r for r in C.snapshot_summary(docs).collect()}
    first = min(rows)
    assert rows[first].inserted is None
    by = {}
    for r in docs.collect():
        by.setdefault(r.snapshot, {})[r._id] = json.loads(r.document)
    for s in sorted(by)[1:]:
        prev, cur = by[s - 1], by[s]
        assert rows[s].inserted == len(set(cur) - set(prev))
        assert rows[s].deleted == len(set(prev) - set(cur))
        assert rows[s].updated == sum(1 for k in set(cur) & set(prev) if cur[k] != prev[k])
        assert rows[s].documents == len(cur)


def test_field_profile_shares(spark, small):
    docs = snapshots(spark, small)
    prof = {(r.path, r.json_type): r for r in C.document_field_profile(docs).collect()}
    assert prof[("_id", "object")].present_share <= 1.0
    assert all(0 < r.present_share <= 1.0 for r in prof.values())


def test_replay_twice_equals_once(spark, small, scratch):
    changes = read_change_topic(spark, table_path(small, "change_feed"))
    once = CF.replay_change_feed(changes)
    twice = CF.replay_change_feed(changes.unionByName(changes))
    assert set(map(tuple, once.collect())) == set(map(tuple, twice.collect()))


def test_resent_changes_match_python(spark, odd):
    rows = R.load(odd, "change_feed")
    by = {}
    for r in rows:
        if r["data"]:
            by.setdefault(bytes(r["data"]), []).append(r)
    expected = {min(v, key=lambda r: (r["publish_time"], r["message_id"]))["message_id"]: len(v)
                for v in by.values() if len(v) >= 2}
    got = {r.first_message_id: r.copies for r in CF.resent_changes(read_change_topic(spark, table_path(odd, "change_feed"))).collect()}
    assert got == expected
