"""Topic reports against brute-force Python over the same tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from brandflow.operators import consume as K
from brandflow.operators import documents as D
from brandflow.operators import messages as M
from brandflow.sources.tables import read_topic, table_path

import brute_force as R


def topic(spark, folder):
    return read_topic(spark, table_path(folder, "topic_messages"))


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_delivery_histogram_laws(spark, folder):
    t = topic(spark, folder)
    rows = M.delivery_attempt_histogram(t).collect()
    assert sum(r.messages for r in rows) == t.select("message_id").distinct().count()
    assert sum(r.deliveries for r in rows) == t.count()


def test_ingest_stores_each_object_once_with_first_supplied_id(spark, folder):
    docs = D.ingest_documents(topic(spark, folder)).collect()
    expected = R.stored_documents(folder)
    assert {d.message_id for d in docs} == set(expected)
    for d in docs:
        if expected[d.message_id] is not None:
            assert d._id == expected[d.message_id]
    assert len({d._id for d in docs}) == len(docs)
    counts = D.event_type_counts(topic(spark, folder)).collect()
    assert sum(r.documents for r in counts) == len(docs)


def test_generated_ids_are_stable(spark, small):
    a = {r.message_id: r._id for r in D.assigned_ids(topic(spark, small)).collect()}
    b = {r.message_id: r._id for r in D.assigned_ids(topic(spark, small)).collect()}
    assert a == b


def test_consume_feed_acks(spark, folder):
    got = Counter((r.message_id, r.attempt, r.ack) for r in K.consume_feed(topic(spark, folder)).collect())
    assert got == Counter(R.consume_acks(folder))


def test_redelivery_never_exceeds_max_attempts(spark, odd):
    summary, retries = K.redeliver_nacks(topic(spark, odd), 5)
    for r in summary.collect():
        assert r.last_attempt == max(r.first_attempt, 5)
    assert retries.where(F.col("attempt") > 5).count() == 0
