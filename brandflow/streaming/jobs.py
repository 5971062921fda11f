"""Structured Streaming versions of the jobs.

Sources are table folders read as streams of new files.  Every query has its
own checkpoint, so a stopped job resumes where it left off:

* Queries with one output use Spark's file sink, which commits each
  micro-batch exactly once.
* Queries with several outputs (documents and rejects, receipts and topic
  messages, changes and change messages) use ``foreachBatch`` and write each
  output into a ``batch=<id>`` partition with dynamic partition overwrite, so
  a micro-batch that is re-run after a failure replaces its own files
  instead of adding copies.
* De-duplication of redeliveries across micro-batches is Spark's stateful
  ``dropDuplicates`` on the message id, kept in the RocksDB state store of
  the checkpoint; it needs no watermark, so late and out-of-order rows are
  never dropped.

``run_until_caught_up`` drives a query with ``availableNow``: it processes
everything present at start, then stops; calling it again later resumes.
"""

from __future__ import annotations

from typing import Callable, Mapping, Optional

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brandflow import schemas
from brandflow.functions.json import OBJECT, string_at
from brandflow.operators import collection as C
from brandflow.operators import consume as K
from brandflow.operators import documents as D
from brandflow.operators import events as E
from brandflow.operators import history as H
from brandflow.operators.messages import with_body, with_event_members
from brandflow.session import configure
from brandflow.sources.tables import read_stream
from brandflow.sources.versions import latest_version, read_current, write_version

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH = "batch"
_KEEP = StorageLevel.MEMORY_AND_DISK


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) so large key sets do not live on the JVM heap.  A micro-batch
    commits what it changed; whole snapshots follow in the background."""
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, "") != value:
            spark.conf.set(key, value)


def run_until_caught_up(writer: DataStreamWriter, timeout_seconds: Optional[int] = None) -> StreamingQuery:
    """Start with ``availableNow``, wait until everything present is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def start_polling(writer: DataStreamWriter, every: str) -> StreamingQuery:
    """Start a query that runs continuously, a micro-batch every ``every``
    (for example ``"1 second"``), and return its handle."""
    return writer.trigger(processingTime=every).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of ``path``,
    replacing that partition if the batch runs again."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_if_empty: Optional[str] = None) -> DataFrame:
    """All rows written by ``write_batch`` (without the batch column)."""
    try:
        spark.catalog.refreshByPath(path)
        return spark.read.parquet(path).drop(BATCH)
    except AnalysisException:
        if schema_if_empty is None:
            raise
        return spark.createDataFrame([], schema_if_empty)


def _batches_before(spark: SparkSession, path: str, batch_id: int) -> Optional[DataFrame]:
    """Rows earlier micro-batches wrote to ``path`` (listed afresh), or None."""
    try:
        spark.catalog.refreshByPath(path)
        return spark.read.parquet(path).where(F.col(BATCH) < batch_id)
    except AnalysisException:
        return None


# ---- ingest -----------------------------------------------------------------

def ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    collection_path: str,
    rejects_path: str,
    superseded_path: str,
    checkpoint: str,
    poll_every: Optional[str] = None,
):
    """Topic stream to collection, with the batch ingest's rules.

    Each message id is stored at most once (stateful de-duplication).  A
    supplied ``_id`` belongs to the earliest message by (publish time,
    message id): when a later micro-batch brings an earlier message for an
    id already stored, the stored document's message id is appended to
    ``superseded_path`` and rejected, and the earlier one is stored.
    ``stored_documents`` reads the collection with superseded rows removed.
    With ``poll_every`` the query keeps running and its handle is returned.
    """
    configure(spark)
    use_rocksdb_state(spark)
    # Deliveries read and new messages per micro-batch, published with the
    # query's progress (StreamingQueryProgress.observedMetrics).
    observed = messages.observe("ingest_read", F.count(F.lit(1)).alias("read"))
    firsts = observed.dropDuplicates(["message_id"]).observe(
        "ingest_messages", F.count(F.lit(1)).alias("messages")
    )

    supplied_path = f"{collection_path.rstrip('/')}_supplied_ids"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The stream leaves one delivery of a message, so bodies needn't be grouped again.
        cands = with_body(batch.withColumn("max_attempt", F.col("attempt")).withColumn("deliveries", F.lit(1)))
        cands = D.with_named_members(cands.drop("attempt")).persist(_KEEP)
        docs, rejects = D.ingest_from_candidates(cands)
        supplied = string_at(F.try_parse_json("raw"), "$._id").isNotNull()
        docs = docs.withColumn("supplied", F.when(D.may_supply_id(F.col("raw")), supplied).otherwise(False))
        kept_docs = docs = docs.persist(_KEEP)
        superseded = None
        # Earlier holders of supplied ids live in a small side index (supplied
        # ids only), so a micro-batch never rescans the whole collection.
        earlier = _batches_before(spark, supplied_path, batch_id)
        if earlier is not None:
            gone = _batches_before(spark, superseded_path, batch_id)
            if gone is not None:
                earlier = earlier.join(gone.select("message_id"), "message_id", "left_anti")
            held = earlier.select(
                "_id",
                F.col("message_id").alias("held_id"),
                F.col("published_at").alias("held_at"),
                F.col("raw").alias("held_raw"),
            )
            clash = docs.where(F.col("supplied")).join(held, "_id")
            incoming_first = F.struct("published_at", "message_id") < F.struct("held_at", "held_id")
            late = clash.where(~incoming_first).select("message_id", "_id")
            superseded = clash.where(incoming_first).select(
                F.col("held_id").alias("message_id"), "_id", F.col("held_at").alias("published_at"), F.col("held_raw").alias("raw")
            )
            rejects = rejects.unionByName(_collision_rejects(cands, late))
            rejects = rejects.unionByName(
                superseded.select(
                    "message_id",
                    F.encode("raw", "UTF-8").alias("data"),
                    F.lit(None).cast("int").alias("attempt"),
                    F.lit(400).alias("status"),
                    D.error_struct(
                        F.lit("CONSTRAINT_VIOLATION"),
                        F.lit("Document _id belongs to an earlier message"),
                        F.col("published_at"),
                        "topic_messages",
                        F.array(F.concat(F.lit("_id="), F.col("_id"))),
                    ).alias("error"),
                )
            )
            docs = docs.join(late.select("message_id"), "message_id", "left_anti")
        write_batch(docs, collection_path, batch_id)
        write_batch(docs.where(F.col("supplied")).select("_id", "message_id", "published_at", "raw"), supplied_path, batch_id)
        write_batch(rejects, rejects_path, batch_id)
        if superseded is not None:
            write_batch(superseded.select("message_id", "_id"), superseded_path, batch_id)
        kept_docs.unpersist()
        cands.unpersist()

    writer = firsts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if poll_every is not None:
        return start_polling(writer, poll_every)
    run_until_caught_up(writer)
    return stored_documents(spark, collection_path, superseded_path)


def _collision_rejects(cands: DataFrame, late: DataFrame) -> DataFrame:
    rows = cands.join(late, "message_id", "left_semi")
    return rows.select(
        "message_id",
        "data",
        F.col("max_attempt").alias("attempt"),
        F.lit(400).alias("status"),
        D.error_struct(
            F.lit("CONSTRAINT_VIOLATION"),
            F.lit("Document _id is already taken by an earlier message"),
            F.col("publish_time"),
            "topic_messages",
            F.array(F.lit("_id")),
        ).alias("error"),
    )


def stored_documents(spark: SparkSession, collection_path: str, superseded_path: str) -> DataFrame:
    docs = read_batches(spark, collection_path)
    try:
        gone = read_batches(spark, superseded_path).select("message_id")
        docs = docs.join(gone, "message_id", "left_anti")
    except AnalysisException:
        pass
    return docs.drop("supplied")


# ---- publish ------------------------------------------------------------------

def publish_stream(
    spark: SparkSession,
    requests: DataFrame,
    topic_path: str,
    rejects_path: str,
    receipts_path: str,
    checkpoint: str,
    topic: str = "brand-events",
    source: str = E.DEFAULT_SOURCE,
) -> DataFrame:
    """Publish requests as they arrive: topic messages, rejects and receipts."""
    configure(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        outcome = E.outcomes(batch, with_paths=True).persist(_KEEP)
        accepted = outcome.where(F.col("error_code").isNull())
        write_batch(E.to_messages(accepted, topic, source).drop("request_id"), topic_path, batch_id)
        write_batch(E.publish_rejects(outcome), rejects_path, batch_id)
        write_batch(E.publish_results(outcome, topic), receipts_path, batch_id)
        outcome.unpersist()

    run_until_caught_up(requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return read_batches(spark, receipts_path)


# ---- consume, fan-out, relay, dead letters ---------------------------------------

CHECKED_FEED = (
    "message_id string, attempt int, ack boolean, payload string, kind string, "
    "data binary, publish_time timestamp"
)


def consume_stream(
    spark: SparkSession,
    deliveries: Callable[[], DataFrame],
    feed_path: str,
    listener_paths: Mapping[str, str],
    retry_path: str,
    checkpoint_root: str,
) -> DataFrame:
    """The consumer as a two-stage streaming pipeline.

    Stage one checks every delivery once (one JSON parse per delivery) into
    the feed table.  Stage two is one query per listener, plus one for nacks,
    each streaming the feed table with its own checkpoint and file sink, so a
    slow listener never holds back or loses rows for another, and adding a
    listener adds no parsing.  ``deliveries`` builds the source stream.
    """
    configure(spark)
    checked = K.check_deliveries(deliveries()).select(
        "message_id",
        "attempt",
        "ack",
        F.when(F.col("ack"), F.col("text")).alias("payload"),
        "kind",
        "data",
        "publish_time",
    )
    run_until_caught_up(
        checked.writeStream.format("parquet")
        .option("path", feed_path)
        .option("checkpointLocation", f"{checkpoint_root}/feed")
    )
    outputs = {
        f"listener-{name}": (lambda feed, n=name: K.fan_out(feed, [n]), path)
        for name, path in listener_paths.items()
    }
    outputs["retries"] = (K.nacked, retry_path)
    queries = []
    for name, (transform, path) in outputs.items():
        feed = spark.readStream.schema(CHECKED_FEED).parquet(feed_path)
        queries.append(
            transform(feed)
            .writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(feed_path).select("message_id", "attempt", "ack", "payload")


def relay_stream(
    spark: SparkSession, messages: DataFrame, outbound_path: str, checkpoint: str, fn=None
) -> DataFrame:
    """Relay each distinct message once, however late its redeliveries come."""
    configure(spark)
    use_rocksdb_state(spark)
    firsts = messages.dropDuplicates(["message_id"])
    relayed = K.relay_uppercase(firsts) if fn is None else K.map_payload(firsts, fn)
    run_until_caught_up(
        K.to_outbound(relayed)
        .writeStream.format("parquet")
        .option("path", outbound_path)
        .option("checkpointLocation", checkpoint)
    )
    out = spark.read.parquet(outbound_path)
    return out.select("source_message_id", F.decode("data", "UTF-8").alias("body"))


OFFER = "message_id string, data binary, attempt int, due_at timestamp"


def redelivery_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    retry_path: str,
    pending_path: str,
    checkpoint: str,
    max_attempts: int = 5,
    delay_seconds: float = 10,
    poll_every: Optional[str] = None,
):
    """Offer each nacked message again after growing waits, up to ``max_attempts``.

    The topic's clock is the latest publish time seen.  An offer is appended to
    ``retry_path`` in the micro-batch that takes the clock to its due time; a message
    that comes late gets at once what is due already.  Each micro-batch leaves the
    messages that still wait, and the clock, in a partition of ``pending_path``, and
    the next one starts from it, also after a restart.  Only the ids of nacked
    messages stay in the state store, so that no redelivery starts a second schedule.
    """
    configure(spark)
    use_rocksdb_state(spark)
    failing = K.check_deliveries(deliveries).where(~F.col("ack"))
    failing = failing.select("message_id", "data", "publish_time", F.lit(1).alias("attempt")).dropDuplicates(["message_id"])
    # Rows without a message (attempt 0) carry the clock.
    clock = lambda time: [F.lit(None).cast("string").alias("message_id"), F.lit(None).cast("binary").alias("data"), time, F.lit(0).alias("attempt")]

    def process(batch: DataFrame, batch_id: int) -> None:
        known = batch
        if batch_id > 0:
            before = spark.read.schema(K.PENDING_RETRY).parquet(f"{pending_path}/{BATCH}={batch_id - 1}")
            known = known.unionByName(before)
        known = known.persist(_KEEP)
        now_us = known.agg(F.unix_micros(F.max("publish_time"))).first()[0]
        if now_us is not None:
            offers, waiting = K.retry_steps(known.where("attempt > 0"), now_us, max_attempts, delay_seconds)
            write_batch(offers, retry_path, batch_id)
            now = spark.range(1).select(*clock(F.timestamp_micros(F.lit(now_us)).alias("publish_time")))
            write_batch(waiting.unionByName(now), pending_path, batch_id)
        known.unpersist()

    rows = failing.unionByName(deliveries.select(*clock(F.col("publish_time"))))
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if poll_every is not None:
        return start_polling(writer, poll_every)
    run_until_caught_up(writer)
    return read_batches(spark, retry_path, OFFER)


def dead_letter_stream(
    spark: SparkSession,
    deliveries: DataFrame,
    dead_letter_path: str,
    checkpoint: str,
    max_attempts: int = 5,
) -> DataFrame:
    """Dead-letter each exhausted message once, in the micro-batch where its
    first failing delivery at or beyond ``max_attempts`` arrives."""
    configure(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        dead = K.dead_letter(batch, max_attempts)
        earlier = _batches_before(spark, dead_letter_path, batch_id)
        if earlier is not None:
            dead = dead.join(earlier.select("message_id"), "message_id", "left_anti")
        write_batch(dead, dead_letter_path, batch_id)

    run_until_caught_up(deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return read_batches(spark, dead_letter_path, DEAD_LETTER_SCHEMA)


DEAD_LETTER_SCHEMA = (
    "message_id string, attempts int, data binary, error_code string, status int, first_published timestamp"
)


# ---- running counts -------------------------------------------------------------------

def brand_event_counts_stream(
    spark: SparkSession, messages: DataFrame, updates_path: str, checkpoint: str
) -> DataFrame:
    """Per-brand, per-event-type counts kept by update as the topic streams in.

    Each micro-batch appends the new values of the keys it changed; the
    current table is the newest value per key (``latest_counts``)."""
    configure(spark)
    use_rocksdb_state(spark)
    objs = with_event_members(with_body(messages.dropDuplicates(["message_id"])))
    counts = (
        objs.where((F.col("kind") == OBJECT) & F.col("brand_id").isNotNull())
        .groupBy("brand_id", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, updates_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
    return latest_counts(spark, updates_path)


def latest_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    updates = spark.read.parquet(updates_path)
    newest = F.max_by(F.struct("events", "first_published", "last_published"), BATCH)
    return (
        updates.groupBy("brand_id", "event_type")
        .agg(newest.alias("c"))
        .select("brand_id", "event_type", "c.*")
    )


TIMED_EVENT = (
    "message_id string, publish_time timestamp, event_time timestamp, event_type string, brand_id string, "
    "ahead boolean, text string"
)
FEED_BYTES_PER_BATCH = 1 << 30


def hourly_event_counts_stream(
    spark: SparkSession,
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    ahead: str = "10 minutes",
) -> DataFrame:
    """Events and distinct brands per event-time hour and event type.

    Events dated more than ``ahead`` after they were published, as by a producer
    that sends local time as UTC, must not move the watermark past everybody's
    events.  They are not counted but kept whole in ``<out_path>_ahead``.
    Each delivery is parsed once, into ``<out_path>_events``, which both outputs
    stream from.

    With a watermark ``lateness`` behind the newest event time, each hour is
    emitted once when it closes and its state is then dropped; events later
    than that are left out (the batch report counts them).  Distinct brands
    are exact: a first aggregation per (hour, type, brand) feeds a second per
    (hour, type) through the window's time.
    """
    configure(spark)
    use_rocksdb_state(spark)
    timed = with_event_members(with_body(messages)).where((F.col("kind") == OBJECT) & F.col("event_time").isNotNull())
    timed = timed.withColumn("ahead", F.col("event_time") > F.col("publish_time") + F.expr(f"interval {ahead}"))
    run_until_caught_up(
        timed.select(
            "message_id", "publish_time", "event_time", "event_type", "brand_id", "ahead", F.when(F.col("ahead"), F.col("text")).alias("text")
        )
        .writeStream.format("parquet")
        .option("path", f"{out_path}_events")
        .option("checkpointLocation", f"{checkpoint}_events")
    )
    events = read_stream(spark, f"{out_path}_events", TIMED_EVENT, bytes_per_trigger=FEED_BYTES_PER_BATCH)
    run_until_caught_up(
        events.where("ahead")
        .drop("ahead")
        .writeStream.format("parquet")
        .option("path", f"{out_path}_ahead")
        .option("checkpointLocation", f"{checkpoint}_ahead")
    )
    objs = events.where("not ahead")
    per_brand = (
        objs.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["message_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type", "brand_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_brand.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"), "event_type")
        .agg(F.sum("n").alias("events"), F.count("brand_id").alias("brands"))
        .select(F.col("h.start").alias("window_start"), "event_type", "events", "brands")
    )
    run_until_caught_up(
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(out_path)


# ---- change capture ------------------------------------------------------------------

def capture_stream(
    spark: SparkSession,
    documents: DataFrame,
    changes_path: str,
    change_topic_path: str,
    state_path: str,
    checkpoint: str,
    prefix: str,
    database: str,
    collection: str,
    inserts_only: bool = False,
    poll_every: Optional[str] = None,
):
    """Change capture over snapshots arriving as a stream, each snapshot whole.

    The last snapshot seen is kept in ``state_path`` (one folder per
    snapshot).  The first snapshot ever seen gives ``r`` events once; each
    later one is diffed against the one before it.  Snapshots must arrive whole
    and in ascending order (a file source takes new files in modification-time
    order).  With ``inserts_only``
    only ``c`` events are emitted, with ``inserted_at`` copied.  With
    ``poll_every`` (for example ``"1 second"``) the query keeps running and its
    handle is returned instead of the changes.
    """
    configure(spark)
    topic = C.topic_name(prefix, database, collection)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["_id", "snapshot"]).persist(_KEEP)
        numbers = sorted(r[0] for r in batch.select("snapshot").distinct().collect())
        outputs = []
        previous = _previous_snapshot(spark, state_path, numbers[0]) if numbers else None
        for s in numbers:
            current = batch.where(F.col("snapshot") == s)
            if previous is None:
                if not inserts_only:
                    outputs.append(_reads(current, topic))
            else:
                outputs.append(_step_changes(previous, current, topic, inserts_only))
            _save_snapshot(current, state_path, s)
            previous = current
        if outputs:
            out = outputs[0]
            for o in outputs[1:]:
                out = out.unionByName(o)
            out = out.persist(_KEEP)
            write_batch(out, changes_path, batch_id)
            if not inserts_only:
                write_batch(C.change_messages(out, prefix, database, collection), change_topic_path, batch_id)
            out.unpersist()
        batch.unpersist()

    writer = documents.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if poll_every is not None:
        return start_polling(writer, poll_every)
    run_until_caught_up(writer)
    return read_batches(spark, changes_path, _change_schema(inserts_only))


def _change_schema(inserts_only: bool) -> str:
    if inserts_only:
        return "_id string, snapshot int, op string, after string, inserted_at timestamp, ts_ms bigint"
    return (
        "_id string, snapshot int, op string, after string, updated_fields map<string,string>, "
        "removed_fields array<string>, ts_ms bigint, topic string"
    )


def _previous_snapshot(spark: SparkSession, state_path: str, s: int) -> Optional[DataFrame]:
    """The newest saved snapshot before ``s``, listed afresh."""
    try:
        spark.catalog.refreshByPath(state_path)
        state = spark.read.parquet(state_path)
    except AnalysisException:
        return None
    before = state.where(F.col("snapshot") < s)
    newest = before.agg(F.max("snapshot")).first()[0]
    if newest is None:
        return None
    return before.where(F.col("snapshot") == newest)


def _save_snapshot(current: DataFrame, state_path: str, s: int) -> None:
    (
        current.select("_id", "document", "inserted_at", "snapshot_at", "snapshot")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(state_path)
    )


def _reads(current: DataFrame, topic: str) -> DataFrame:
    return current.select(
        "_id",
        F.col("snapshot").cast("int").alias("snapshot"),
        F.lit("r").alias("op"),
        F.col("document").alias("after"),
        F.lit(None).cast("map<string,string>").alias("updated_fields"),
        F.lit(None).cast("array<string>").alias("removed_fields"),
        F.unix_millis("snapshot_at").alias("ts_ms"),
        F.lit(topic).alias("topic"),
    )


def _step_changes(previous: DataFrame, current: DataFrame, topic: str, inserts_only: bool) -> DataFrame:
    if inserts_only:
        new = current.join(previous.select("_id"), "_id", "left_anti")
        return new.select(
            "_id",
            F.col("snapshot").cast("int").alias("snapshot"),
            F.lit("c").alias("op"),
            F.col("document").alias("after"),
            "inserted_at",
            F.unix_millis("snapshot_at").alias("ts_ms"),
        )
    o = previous.select("_id", F.col("document").alias("old_doc"))
    n = current.select("_id", F.col("document").alias("new_doc"))
    ch = C._changes(o.join(n, "_id", "full_outer"))
    taken_at = current.agg(F.max("snapshot_at")).scalar()
    number = current.agg(F.max("snapshot")).scalar()
    return ch.select(
        "_id",
        number.cast("int").alias("snapshot"),
        "op",
        F.when(F.col("op") != "d", F.col("new_doc")).alias("after"),
        "updated_fields",
        "removed_fields",
        F.unix_millis(taken_at).alias("ts_ms"),
        F.lit(topic).alias("topic"),
    )


# ---- subscriber that starts "now" --------------------------------------------

def subscription_start(spark: SparkSession, state_path: str, since=None):
    """The start time of a subscription, fixed on first start and kept after.

    On first start ``since`` (default: now) is written to ``state_path``; a
    restart reads it back, so messages published before the first start stay
    skipped however late they are delivered.
    """
    try:
        spark.catalog.refreshByPath(state_path)
        row = spark.read.parquet(state_path).first()
        if row is not None:
            return row[0]
    except AnalysisException:
        pass
    start = spark.range(1).select(
        (F.current_timestamp() if since is None else F.lit(since).cast("timestamp")).alias("since")
    )
    start.write.mode("errorifexists").parquet(state_path)
    return spark.read.parquet(state_path).first()[0]


def subscribe(
    spark: SparkSession, deliveries: DataFrame, out_path: str, checkpoint: str, since=None
) -> DataFrame:
    """Deliveries published at or after the subscription's start, body decoded,
    appended to ``out_path`` with a checkpointed file sink."""
    from brandflow.operators.messages import read_since

    configure(spark)
    start = subscription_start(spark, f"{checkpoint.rstrip('/')}_since", since)
    run_until_caught_up(
        read_since(deliveries, start)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(out_path)


# ---- replicas --------------------------------------------------------------------------

def replica_stream(
    spark: SparkSession, change_topic_path: str, replica_path: str, checkpoint: str, poll_every: Optional[str] = None
):
    """A replica of a collection, kept in step by its change topic alone.

    Each micro-batch applies the messages that are new on the topic to the current
    version of the replica and writes the next one.  A batch that runs again after
    a failure applies changes that the replica has, which leaves it as it is.
    Returns the replica's documents with the operation and snapshot that set them,
    or the running query with ``poll_every``.
    """
    configure(spark)
    changes = read_stream(spark, change_topic_path, schemas.CHANGE_MESSAGE)

    def process(batch: DataFrame, batch_id: int) -> None:
        known = latest_version(spark, replica_path) > 0
        replica = read_current(spark, replica_path) if known else spark.createDataFrame([], H.REPLICA)
        write_version(H.apply_changes(replica, batch), replica_path)

    writer = changes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if poll_every is not None:
        return start_polling(writer, poll_every)
    run_until_caught_up(writer)
    return read_current(spark, replica_path).where("last_op <> 'd'").select("_id", "document", "last_op", "snapshot")
