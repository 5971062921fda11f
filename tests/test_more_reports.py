"""More reports against direct Python versions over the same tables."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter

import pytest
from brandflow.operators import changefeed as CF
from brandflow.operators import collection as C
from brandflow.operators import documents as D
from brandflow.sources.tables import read_change_topic, read_collection, read_topic, table_path

import brute_force as R


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def topic(spark, folder):
    return read_topic(spark, table_path(folder, "topic_messages"))


def winners(folder):
    best = {}
    for mid, (r, doc) in R.objects(folder).items():
        b = R.string(doc, "tailoredBrand", "tailoredBrandId")
        if not b:
            continue
        t = R.event_time(doc)
        key = (t is not None, t or 0, R.micros(r["publish_time"]), mid)
        if b not in best or key > best[b][0]:
            best[b] = (key, mid, doc)
    return {b: (mid, doc) for b, (_, mid, doc) in best.items()}


def test_schema_drift(spark, folder):
    from brandflow.schemas import EVENT

    def walk(v, spec, path, out):
        if spec.kind == "record" and isinstance(v, dict):
            known = {f.name: f for f in spec.fields}
            for k, x in v.items():
                p = f"{path}.{k}" if path else k
                if k not in known:
                    out.add(p)
                elif known[k].spec.kind in ("record", "list", "map"):
                    walk(x, known[k].spec, p, out)
        elif spec.kind == "list" and isinstance(v, list):
            for x in v:
                walk(x, spec.element, path + "[]", out)
        elif spec.kind == "map" and isinstance(v, dict):
            for x in v.values():
                walk(x, spec.element, path + "{}", out)

    expected = Counter()
    for mid, (r, doc) in R.objects(folder).items():
        found = set()
        walk(doc, EVENT, "", found)
        expected.update(found)
    got = {r.path: r.messages for r in D.schema_drift(topic(spark, folder)).collect()}
    assert got == dict(expected)


def _envelopes(folder):
    out = []
    for r in R.load(folder, "change_feed"):
        if r["data"]:
            out.append((r, json.loads(bytes(r["data"]).decode("utf-8", "replace"))))
    return out


def _key(ordering_key):
    idtext = json.loads(ordering_key)["id"]
    try:
        return json.loads(idtext)["$oid"]
    except (ValueError, TypeError, KeyError):
        return idtext


def test_change_feed_parse_replay_counts(spark, folder):
    changes = read_change_topic(spark, table_path(folder, "change_feed"))
    envs = _envelopes(folder)
    got = {r.message_id: (r._id, r.op, r.change_us) for r in CF.parse_change_feed(changes).collect()}
    assert got == {r["message_id"]: (_key(r["ordering_key"]), e.get("op"), e["source"].get("ts_us")) for r, e in envs}
    rank = {"r": 0, "c": 1, "u": 2, "d": 3}
    last = {}
    for r, e in envs:
        k = _key(r["ordering_key"])
        order = (e["source"]["ts_us"], e["source"].get("ord") or 0, rank[e["op"]])
        if k not in last or order > last[k][0]:
            last[k] = (order, e)
    expected = {k: (e["after"], e["op"]) for k, (o, e) in last.items() if e["op"] != "d"}
    got = {r._id: (r.doc, r.last_op) for r in CF.replay_change_feed(changes).collect()}
    assert got == expected
    ops = Counter()
    for r in R.load(folder, "change_feed"):
        op = json.loads(bytes(r["data"]).decode())["op"] if r["data"] else "tombstone"
        ops[(r["publish_time"].date(), op)] += 1
    got = {(r.day, r.op): r.messages for r in CF.change_op_counts(changes).collect()}
    assert got == dict(ops)


def test_read_collection_keeps_member_order(spark, folder):
    docs = read_collection(spark, table_path(folder, "brand_documents")).dropDuplicates(["_id", "snapshot"])
    newest = max(r["snapshot"] for r in R.load(folder, "brand_documents"))
    expected = {}
    for r in R.load(folder, "brand_documents"):
        if r["snapshot"] == newest:
            pairs = json.loads(r["document"], object_pairs_hook=lambda p: p)
            expected[r["_id"]] = (json.dumps(json.loads(r["document"], object_pairs_hook=dict), ensure_ascii=False, separators=(",", ":")), len(dict(pairs)))
    got = {r._id: (r.json, r.members) for r in C.read_collection(docs).collect()}
    assert got.keys() == expected.keys()
    for k, (text, n) in expected.items():
        assert json.loads(got[k][0]) == json.loads(text)
        assert list(json.loads(got[k][0]).keys()) == list(json.loads(text).keys())
        assert got[k][1] == n
