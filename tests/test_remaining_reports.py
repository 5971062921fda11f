"""Remaining reports against direct Python versions."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from brandflow.operators import changefeed as CF
from brandflow.operators import documents as D
from brandflow.operators import messages as M
from brandflow.sources.tables import read_change_topic, read_collection, read_topic, table_path

import brute_force as R


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def topic(spark, folder):
    return read_topic(spark, table_path(folder, "topic_messages"))


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def test_change_feed_health(spark, folder):
    changes = read_change_topic(spark, table_path(folder, "change_feed"))
    lag = defaultdict(list)
    by_key = defaultdict(list)
    bodies = {}
    for r in R.load(folder, "change_feed"):
        if not r["data"]:
            continue
        e = json.loads(bytes(r["data"]).decode())
        us = e["source"]["ts_us"]
        lag[e["op"]].append(R.micros(r["publish_time"]) // 1000 - int(us / 1000))
        by_key[r["ordering_key"]].append((e["op"], us, bytes(r["data"])))
        bodies.setdefault(bytes(r["data"]), (e, r["ordering_key"]))
    got = {r.op: (r.messages, r.min_lag_ms, r.max_lag_ms, r.negative) for r in CF.change_feed_lag(changes).collect()}
    assert got == {k: (len(v), min(v), max(v), sum(1 for x in v if x < 0)) for k, v in lag.items()}
    expected = {}
    for k, evs in by_key.items():
        ud = [e for e in evs if e[0] in ("u", "d")]
        if not ud:
            continue
        first = min(us for _, us, _ in ud)
        if any(op in ("r", "c") and us <= first for op, us, _ in evs):
            continue
        expected[k] = (first, len({d for op, _, d in evs if op == "u"}), len({d for op, _, d in evs if op == "d"}))
    got = {r.ordering_key: (r.first_change_us, r.updates, r.deletes) for r in CF.orphan_changes(changes).collect()}
    assert got == expected
    freq, docs = Counter(), defaultdict(set)
    for data, (e, key) in bodies.items():
        if e.get("op") != "u":
            continue
        ud = e.get("updateDescription") or {}
        for f in set(json.loads(ud["updatedFields"]).keys()) if ud.get("updatedFields") else set():
            freq[(f, "updated")] += 1
            docs[(f, "updated")].add(key)
        for f in set(ud.get("removedFields") or []):
            freq[(f, "removed")] += 1
            docs[(f, "removed")].add(key)
    got = {(r.field, r.kind): (r.changes, r.documents) for r in CF.field_change_frequency(changes).collect()}
    assert got == {k: (n, len(docs[k])) for k, n in freq.items()}


def test_rejects_by_producer(spark, folder):
    expected = Counter()
    for mid, r in R.distinct_messages(folder).items():
        k = R.kind(R.decoded(r))
        if k != "object":
            expected[(dict(r["attributes"]).get("source"), k)] += 1
    got = {(r.source, r.kind): r.messages for r in M.rejects_by_producer(topic(spark, folder)).collect()}
    assert got == dict(expected)


def test_supplied_id_conflicts(spark, folder):
    holders = defaultdict(list)
    for mid, (r, doc) in R.objects(folder).items():
        sid = doc.get("_id")
        if isinstance(sid, str):
            holders[sid].append((R.micros(r["publish_time"]), mid))
    expected = {}
    for sid, hs in holders.items():
        hs.sort()
        first_t, first_id = hs[0]
        for t, mid in hs[1:]:
            expected[mid] = (sid, first_id, (t - first_t) / 1e6)
    got = {r.message_id: (r._id, r.winner_id, r.gap_seconds) for r in D.supplied_id_conflicts(topic(spark, folder)).collect()}
    assert got == expected
