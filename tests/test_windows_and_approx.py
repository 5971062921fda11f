"""Window counts, approximate summaries and snapshot audits against Python."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest
from brandflow.operators import collection as C
from brandflow.sources.tables import read_collection, read_topic, table_path

import brute_force as R

HOUR = 3600 * 1_000_000
QUARTER = 900 * 1_000_000


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def topic(spark, folder):
    return read_topic(spark, table_path(folder, "topic_messages"))


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    lo, hi = max(1, math.floor(exact - 0.01 * n)), min(n, math.ceil(exact + 0.01 * n))
    return got in values[lo - 1 : hi]


def test_duplicates_and_deletions(spark, folder):
    docs = read_collection(spark, table_path(folder, "brand_documents")).dropDuplicates(["_id", "snapshot"])
    rows = {(r["_id"], r["snapshot"]): r for r in R.load(folder, "brand_documents")}
    newest = max(s for _, s in rows)
    by_event = defaultdict(list)
    for (i, s), r in rows.items():
        if s == newest:
            d = json.loads(r["document"])
            eid = R.string(d, "eventMetadata", "eventId")
            if eid is not None:
                d.pop("_id", None)
                by_event[eid].append((i, json.dumps(d, sort_keys=True)))
    expected = {e: (len(v), sorted(i for i, _ in v), len({c for _, c in v}) == 1) for e, v in by_event.items() if len(v) >= 2}
    got = {r.event_id: (r.copies, r.ids, r.same_content) for r in C.duplicate_documents(docs).collect()}
    assert got == expected
    snaps = sorted({s for _, s in rows})
    expected = set()
    for s in snaps[1:]:
        for (i, s0) in rows:
            if s0 == s - 1 and (i, s) not in rows:
                expected.add((i, s))
    got = {(r._id, r.deleted_in) for r in C.deleted_documents(docs).collect()}
    assert got == expected
