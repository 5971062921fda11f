"""Streaming jobs equal their batch versions, also across stops and restarts.

The topic is split into several files that arrive in two rounds; each round
runs the query until it has caught up, the second resuming from the
checkpoint of the first.
"""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brandflow import schemas
from brandflow.operators import collection as C
from brandflow.operators import consume as K
from brandflow.operators import documents as D
from brandflow.sources.tables import read_collection, read_stream, read_topic, table_path
from brandflow.streaming import jobs as SJ


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split(folder, table, target, parts):
    tb = pq.read_table(table_path(folder, table))
    n = tb.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(target, f"{table}-{i:03d}.parquet")
        pq.write_table(tb.slice(i * step, step), p)
        paths.append(p)
    return paths


def _two_rounds(folder, table, scratch, parts, run):
    """Make files 1..k visible, run; make the rest visible, run again."""
    staging = os.path.join(scratch, "staging")
    live = os.path.join(scratch, "live")
    os.makedirs(staging)
    os.makedirs(live)
    files = _split(folder, table, staging, parts)
    half = len(files) // 2
    for f in files[:half]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    run(live)
    for f in files[half:]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    return run(live)


def _topic_stream(spark, live):
    return read_stream(spark, f"{live}/topic_messages*.parquet", schemas.MESSAGE, 1)


def test_ingest_stream_equals_batch(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    run = lambda live: SJ.ingest_stream(
        spark, _topic_stream(spark, live), f"{out}/c", f"{out}/r", f"{out}/s", f"{out}/ck"
    )
    streamed = _two_rounds(odd, "topic_messages", scratch, 6, run)
    batch = D.ingest_documents(read_topic(spark, table_path(odd, "topic_messages")))
    cols = ["_id", "message_id", "event_type", "raw", "published_at"]
    assert _bag(streamed.select(cols)) == _bag(batch.select(cols))


def test_relay_stream_relays_each_message_once(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    run = lambda live: SJ.relay_stream(spark, _topic_stream(spark, live), f"{out}/o", f"{out}/ck")
    streamed = _two_rounds(odd, "topic_messages", scratch, 5, run)
    batch = K.relay_uppercase(read_topic(spark, table_path(odd, "topic_messages")))
    assert _bag(streamed) == _bag(batch)


def test_consume_stream_feeds_every_listener(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    listeners = {n: f"{out}/l/{n}" for n in ("a", "b")}

    def run(live):
        return SJ.consume_stream(
            spark, lambda: _topic_stream(spark, live), f"{out}/feed", listeners, f"{out}/retry", f"{out}/ck"
        )

    feed = _two_rounds(odd, "topic_messages", scratch, 4, run)
    batch = K.consume_feed(read_topic(spark, table_path(odd, "topic_messages")))
    assert _bag(feed) == _bag(batch)
    acked = sorted(r.payload for r in batch.where("ack").collect())
    for path in listeners.values():
        assert sorted(r.payload for r in spark.read.parquet(path).collect()) == acked


def test_capture_stream_equals_batch(spark, small, scratch):
    out = os.path.join(scratch, "out")

    def run(live):
        stream = read_stream(spark, f"{live}/brand_documents*.parquet", schemas.SNAPSHOT_DOCUMENT, 1)
        return SJ.capture_stream(
            spark, stream, f"{out}/ch", f"{out}/t", f"{out}/st", f"{out}/ck", "cdc", "catalog", "brands"
        )

    # snapshots arrive whole: one file per snapshot
    docs = read_collection(spark, table_path(small, "brand_documents"))
    staging = os.path.join(scratch, "staging")
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    tb = pq.read_table(table_path(small, "brand_documents"))
    import pyarrow.compute as pc

    numbers = sorted(set(tb.column("snapshot").to_pylist()))
    os.makedirs(staging)
    for i, s in enumerate(numbers):
        path = os.path.join(staging, f"brand_documents-{s}.parquet")
        pq.write_table(tb.filter(pc.equal(tb.column("snapshot"), s)), path)
        # snapshots arrive in ascending order: give the files increasing times
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    os.rename(os.path.join(staging, f"brand_documents-{numbers[0]}.parquet"), os.path.join(live, f"brand_documents-{numbers[0]}.parquet"))
    run(live)
    for s in numbers[1:]:
        os.rename(os.path.join(staging, f"brand_documents-{s}.parquet"), os.path.join(live, f"brand_documents-{s}.parquet"))
    streamed = run(live)
    batch = C.capture_changes(docs.dropDuplicates(["_id", "snapshot"]), "cdc", "catalog", "brands")
    key = lambda r: (r._id, r.snapshot, r.op)
    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
    assert streamed.where(F.col("op") == "r").count() == batch.where(F.col("op") == "r").count()


def test_dead_letter_stream_letters_each_message_once(spark, odd, scratch):
    out = os.path.join(scratch, "out")

    def run(live):
        return SJ.dead_letter_stream(spark, _topic_stream(spark, live), f"{out}/d", f"{out}/ck", 2)

    streamed = _two_rounds(odd, "topic_messages", scratch, 4, run)
    batch = K.dead_letter(read_topic(spark, table_path(odd, "topic_messages")), 2)
    ids = [r.message_id for r in streamed.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.message_id for r in batch.collect()}


def test_ingest_stream_lets_an_earlier_message_take_a_supplied_id(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up messages: "late" supplies _id x and arrives first; "early" was
    # published before it, supplies the same id and arrives in a later file.
    def msg(mid, body, minute):
        return {
            "message_id": mid,
            "data": body.encode(),
            "attributes": [("eventType", "E")],
            "publish_time": dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc),
            "attempt": 1,
        }

    schema = pa.schema(
        [
            ("message_id", pa.string()),
            ("data", pa.binary()),
            ("attributes", pa.map_(pa.string(), pa.string())),
            ("publish_time", pa.timestamp("us", tz="UTC")),
            ("attempt", pa.int32()),
        ]
    )
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    out = os.path.join(scratch, "out")
    run = lambda: SJ.ingest_stream(spark, _topic_stream(spark, live), f"{out}/c", f"{out}/r", f"{out}/s", f"{out}/ck")
    pq.write_table(pa.Table.from_pylist([msg("m-late", '{"_id":"x","v":2}', 5), msg("m-other", '{"v":3}', 6)], schema), os.path.join(live, "topic_messages-1.parquet"))
    run()
    pq.write_table(pa.Table.from_pylist([msg("m-early", '{"_id":"x","v":1}', 1), msg("m-late", '{"_id":"x","v":2}', 5)], schema), os.path.join(live, "topic_messages-2.parquet"))
    docs = {r.message_id: r._id for r in run().collect()}
    assert docs.keys() == {"m-early", "m-other"}
    assert docs["m-early"] == "x"
    rejects = spark.read.parquet(f"{out}/r").collect()
    assert [r.message_id for r in rejects if r.error.errorCode == "CONSTRAINT_VIOLATION"] == ["m-late"]


def test_subscription_keeps_its_start_across_restarts(spark, odd, scratch):
    from brandflow.operators import messages as M

    out = os.path.join(scratch, "out")
    since = "2026-02-15 00:00:00"
    first = {"since": since}

    def run(live):
        # the second start passes no start time: the stored one must be used
        s = first.pop("since", None)
        return SJ.subscribe(spark, _topic_stream(spark, live), f"{out}/o", f"{out}/ck", s)

    streamed = _two_rounds(odd, "topic_messages", scratch, 4, run)
    batch = M.read_since(read_topic(spark, table_path(odd, "topic_messages")), since)
    cols = ["message_id", "body", "publish_time", "attempt"]
    assert _bag(streamed.select(cols)) == _bag(batch.select(cols))


def test_events_dated_ahead_close_no_hour(spark, scratch):
    # Messages made up for this test: one an hour, and one dated 20 hours ahead.
    def arrive(part, hours, shift=0):
        rows = []
        for hour in hours:
            event = {"eventMetadata": {"eventType": "X", "eventTimestamp": f"2026-01-0{1 + (hour + shift) // 24}T{(hour + shift) % 24:02}:00:00Z"}}
            rows.append((f"m{hour}-{shift}", bytearray(json.dumps(event).encode()), {}, datetime(2026, 1, 1, hour, 1), 1))
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(f"{scratch}/topic/{part}")

    def run():
        stream = read_stream(spark, f"{scratch}/topic/*", schemas.MESSAGE)
        return SJ.hourly_event_counts_stream(spark, stream, f"{scratch}/hourly", f"{scratch}/checkpoint")

    arrive(1, range(3))
    arrive(2, [2], 20)
    run()
    arrive(3, range(3, 12))
    run()
    arrive(4, [13])
    assert sorted(r.window_start.hour for r in run().collect()) == list(range(11))
    assert [r.message_id for r in spark.read.parquet(f"{scratch}/hourly_ahead").collect()] == ["m2-20"]


def test_capture_can_run_continuously(spark, small, scratch):
    out = os.path.join(scratch, "out")
    stream = read_stream(spark, f"{small}/brand_documents*.parquet", schemas.SNAPSHOT_DOCUMENT)
    query = SJ.capture_stream(
        spark, stream, f"{out}/ch", f"{out}/t", f"{out}/st", f"{out}/ck", "cdc", "catalog", "brands", poll_every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    docs = read_collection(spark, table_path(small, "brand_documents")).dropDuplicates(["_id", "snapshot"])
    batch = C.capture_changes(docs, "cdc", "catalog", "brands")
    got = SJ.read_batches(spark, f"{out}/ch")
    key = lambda r: (r._id, r.snapshot, r.op)
    assert sorted(map(key, got.collect())) == sorted(map(key, batch.collect()))


def test_hourly_stream_reads_the_topic_once(spark, odd, scratch):
    """Two outputs, but one parse of every body."""
    _split(odd, "topic_messages", scratch, 1)
    SJ.hourly_event_counts_stream(spark, _topic_stream(spark, scratch), f"{scratch}/out/h", f"{scratch}/out/ck")
    logs = [open(log).read() for log in glob.glob(f"{scratch}/out/ck*/sources/0/[0-9]*")]
    assert len([log for log in logs if "topic_messages" in log]) == 1


def test_ingest_stream_commits_only_changes_of_its_state(spark, odd, scratch):
    """Whole snapshots of every state partition would make each micro-batch wait."""
    _split(odd, "topic_messages", scratch, 1)
    paths = [f"{scratch}/out/{name}" for name in ("c", "r", "s", "ck")]
    SJ.ingest_stream(spark, _topic_stream(spark, scratch), *paths)
    assert glob.glob(f"{paths[-1]}/state/0/*/1*.changelog")
