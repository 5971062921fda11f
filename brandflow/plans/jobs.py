"""End-to-end batch jobs: read, transform, append to sinks.

Each job takes DataFrames in and output paths as arguments, writes every
output it promises (topic, collection, rejects, listener feeds, retry and
dead-letter tables, versioned tables) and returns its main result read back
from what it wrote.  Work shared by several outputs is persisted once
(memory and disk, recomputed from lineage if an executor is lost).
"""

from __future__ import annotations

import uuid
from typing import Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brandflow.functions.json import OBJECT
from brandflow.operators import brands as B
from brandflow.operators import collection as C
from brandflow.operators import changefeed as CF
from brandflow.operators import consume as K
from brandflow.operators import documents as D
from brandflow.operators import events as E
from brandflow.operators import history as H
from brandflow.operators import messages as M
from brandflow.operators.membership import possible_matches
from brandflow.sources.tables import append
from brandflow.session import materialized
from brandflow.sources.versions import read_current, write_version

_KEEP = StorageLevel.MEMORY_AND_DISK


def _append_new(df: DataFrame, path: str, *key: str, counted: Observation | None = None) -> None:
    """Append the rows whose ``key`` (the message id, if none is named) the table
    at ``path`` lacks, so that running a job again over the same input, whole or
    after a failure between two outputs, adds nothing twice.  ``counted`` gets the
    number of ``rows`` appended."""
    append(_observed(_not_yet_written(df, path, *key), counted), path)


def _observed(df: DataFrame, counted: Observation | None) -> DataFrame:
    return df if counted is None else df.observe(counted, F.count(F.lit(1)).alias("rows"))


def _not_yet_written(df: DataFrame, path: str, *key: str) -> DataFrame:
    key = list(key or ("message_id",))
    try:
        df.sparkSession.catalog.refreshByPath(path)
        written = df.sparkSession.read.parquet(path).select(key)
    except AnalysisException:
        return df
    return df.join(possible_matches(written, df, *key), key, "left_anti").select(df.columns)


def publish(
    spark: SparkSession,
    requests: DataFrame,
    topic_path: str,
    rejects_path: str,
    receipts_path: str,
    topic: str = "brand-events",
    source: str = E.DEFAULT_SOURCE,
) -> DataFrame:
    """Bulk publish: accepted events to the topic, rejects with their error,
    one receipt or rejection per request."""
    outcome = E.outcomes(requests, with_paths=True).persist(_KEEP)
    accepted = outcome.where(F.col("error_code").isNull())
    messages = E.to_messages(accepted, topic, source).drop("request_id")
    _append_new(messages, topic_path)
    _append_new(E.publish_rejects(outcome), rejects_path)
    _append_new(E.publish_results(outcome, topic), receipts_path, "request_id")
    outcome.unpersist()
    return spark.read.parquet(receipts_path)


def publish_once(
    spark: SparkSession,
    requests: DataFrame,
    topic_path: str,
    rejects_path: str,
    receipts_path: str,
    topic: str = "brand-events",
    source: str = E.DEFAULT_SOURCE,
) -> DataFrame:
    """Bulk publish in which requests that carry the same event id give one message.

    The receipts tell which request was published for each event.  Later runs read
    them, so an event that is sent again after days is a repeated one too.
    """
    outcome = E.outcomes(requests, with_paths=True).persist(_KEEP)
    try:
        spark.catalog.refreshByPath(receipts_path)
        published = spark.read.parquet(receipts_path).where("outcome = 'published'").select("message_id", "first_request_id")
    except AnalysisException:
        published = spark.createDataFrame([], "message_id string, first_request_id long")
    # Decided before anything is written, since the receipts are read for it.
    judged = materialized(E.first_requests(outcome, published, topic))
    repeated = judged.where("outcome = 'repeated'").select("request_id")
    sent = outcome.where(F.col("error_code").isNull()).join(repeated, "request_id", "left_anti")
    messages = E.to_messages(sent, topic, source).drop("message_id")
    chosen = judged.where("outcome = 'published'").select("request_id", "message_id")
    _append_new(messages.join(chosen, "request_id").drop("request_id"), topic_path)
    _append_new(E.publish_rejects(outcome), rejects_path)
    _append_new(judged, receipts_path, "request_id")
    outcome.unpersist()
    return spark.read.parquet(receipts_path)


def require_event_type(spark: SparkSession, requests: DataFrame, rejects_path: str) -> DataFrame:
    """Tell readable events with an event type from those without; the latter also
    go to the rejects table with their error."""
    outcome = E.outcomes(requests, with_paths=True)
    _append_new(E.publish_rejects(outcome.where(F.col("error_code") == E.VALIDATION)), rejects_path)
    return E.require_event_type(requests)


def ingest(
    spark: SparkSession, messages: DataFrame, collection_path: str, rejects_path: str
) -> DataFrame:
    """Topic to collection: append documents and rejects; returns the stored
    documents.  Messages already in the collection are not stored again."""
    cands = D.with_named_members(D.ingest_candidates(messages)).persist(_KEEP)
    _store(cands, collection_path, rejects_path)
    cands.unpersist()
    return spark.read.parquet(collection_path).drop("inserted_at")


def _store(
    cands: DataFrame,
    collection_path: str,
    rejects_path: str,
    stored: Observation | None = None,
    rejected: Observation | None = None,
) -> None:
    """Append the documents among ``cands`` to the collection, and all others to the rejects."""
    docs, rejects = D.ingest_from_candidates(cands)
    docs = _not_yet_written(docs, collection_path)
    free = _not_yet_written(docs, collection_path, "_id")
    if free is not docs:
        taken = docs.join(free, "message_id", "left_anti").select("message_id", "_id")
        rejects = rejects.union(D.collision_rejects(cands.join(taken, "message_id")))
    _append_new(rejects, rejects_path, counted=rejected)
    append(_observed(free, stored).withColumn("inserted_at", F.current_timestamp()), collection_path)


def continue_ingest(
    spark: SparkSession, known: DataFrame, messages: DataFrame, collection_path: str, rejects_path: str
) -> DataFrame:
    """Ingest into a collection that already holds documents.

    ``known`` has ``message_id`` and ``_id`` of every document that was ever stored,
    and whether it is still there (``current``); what earlier runs appended to
    ``collection_path`` counts as well.  Returns the ``outcome`` of each message with a
    document: ``already_stored`` (then or now deleted), ``id_taken`` (its supplied
    ``_id`` is another document's; it goes to the rejects) or ``stored``, with its
    ``_id``.  Of the known documents only those that may match are shuffled.
    """
    cands = D.ingest_candidates(messages).where(F.col("kind") == OBJECT).persist(_KEEP)
    known = known.select("message_id", "_id", "current")
    try:
        spark.catalog.refreshByPath(collection_path)
        known = known.union(spark.read.parquet(collection_path).select("message_id", "_id", F.lit(True)))
    except AnalysisException:
        pass
    before = possible_matches(known.select("message_id"), cands, "message_id")
    fresh = D.assign_document_ids(cands.join(before, "message_id", "left_anti"))
    supplied = fresh.where("supplied").select("_id")
    held = possible_matches(known.where("current").select("_id"), supplied, "_id").distinct()
    free = ~F.col("supplied") | (F.col("kept") & F.col("held").isNull())
    judged = fresh.join(held.withColumn("held", F.lit(True)), "_id", "left").select(
        "message_id", "_id", F.when(free, "stored").otherwise("id_taken").alias("outcome")
    )
    # Decided before anything is written, since the collection is read for it.
    judged = materialized(judged)
    texts = cands.join(judged, "message_id")
    _append_new(D.collision_rejects(texts.where("outcome = 'id_taken'")), rejects_path)
    documents = D.stored_documents(texts.where("outcome = 'stored'"))
    append(documents.withColumn("inserted_at", F.current_timestamp()), collection_path)
    result = materialized(
        cands.select("message_id").join(judged, "message_id", "left").select(
            "message_id",
            F.when(F.col("outcome") == "stored", F.col("_id")).alias("_id"),
            F.coalesce("outcome", F.lit("already_stored")).alias("outcome"),
        )
    )
    cands.unpersist()
    return result


def recover(spark: SparkSession, messages: DataFrame, collection_path: str, rejects_path: str) -> DataFrame:
    """Store the documents of messages that ingest rejects only for loose JSON.

    Returns a row for each message that ingest calls malformed: the ``faults`` that
    were mended and the mended ``document``, or nulls where that was not possible.
    Mended documents go to the collection like any other, with the same rules for
    ids; the rest goes to the rejects table.
    """
    mended = D.mended_candidates(messages).persist(_KEEP)
    _store(mended, collection_path, rejects_path)
    result = materialized(mended.select("message_id", "faults", "document"))
    mended.unpersist()
    return result


def publish_and_ingest(
    spark: SparkSession,
    requests: DataFrame,
    topic_path: str,
    collection_path: str,
    rejects_path: str,
    topic: str = "brand-events",
    source: str = E.DEFAULT_SOURCE,
) -> DataFrame:
    """Publish requests to the topic, then ingest what was published."""
    outcome = E.outcomes(requests, with_paths=True).persist(_KEEP)
    accepted = outcome.where(F.col("error_code").isNull())
    published = E.to_messages(accepted, topic, source)
    _append_new(published.drop("request_id"), topic_path)
    _append_new(E.publish_rejects(outcome), rejects_path)
    ids = published.select("request_id", "message_id")
    stored = ingest(spark, spark.read.parquet(topic_path), collection_path, rejects_path)
    return stored.join(ids, "message_id").select(
        "request_id", "message_id", "_id", "event_type", F.col("raw").alias("document")
    )


def consume(
    spark: SparkSession,
    deliveries: DataFrame,
    listener_paths: Mapping[str, str],
    retry_path: str,
    feed_path: str | None = None,
) -> DataFrame:
    """Check each delivery; every listener gets every acked payload, nacks go
    to the retry table.  Returns the per-delivery feed, read back from
    ``feed_path`` when one is given."""
    checked = K.check_deliveries(deliveries).persist(_KEEP)
    feed = checked.select(
        "message_id", "attempt", "ack", F.when(F.col("ack"), F.col("text")).alias("payload")
    )
    for name, path in listener_paths.items():
        _append_new(K.fan_out(feed, [name]), path, "message_id", "attempt")
    _append_new(K.nacked(checked), retry_path, "message_id", "attempt")
    if feed_path is not None:
        _append_new(feed, feed_path, "message_id", "attempt")
        checked.unpersist()
        return spark.read.parquet(feed_path)
    checked.unpersist()
    return feed


def redeliver(
    spark: SparkSession, deliveries: DataFrame, retry_path: str, max_attempts: int = 5
) -> DataFrame:
    """Offer nacked messages again up to ``max_attempts``; each offer is appended."""
    summary, retries = K.redeliver_nacks(deliveries, max_attempts)
    _append_new(retries, retry_path, "message_id", "attempt")
    return summary


def dead_letter(
    spark: SparkSession, deliveries: DataFrame, dead_letter_path: str, max_attempts: int = 5
) -> DataFrame:
    """Append newly exhausted messages to the dead-letter table, each id once."""
    dead = K.dead_letter(deliveries, max_attempts)
    _append_new(dead, dead_letter_path)
    return spark.read.parquet(dead_letter_path)


def relay(spark: SparkSession, messages: DataFrame, outbound_path: str, fn=None) -> DataFrame:
    """Transform each distinct message body and republish it without attributes."""
    relayed = K.relay_uppercase(messages) if fn is None else K.map_payload(messages, fn)
    _append_new(K.to_outbound(relayed), outbound_path)
    out = spark.read.parquet(outbound_path)
    return out.select("source_message_id", F.decode("data", "UTF-8").alias("body"))


def capture(
    spark: SparkSession,
    documents: DataFrame,
    change_topic_path: str,
    prefix: str,
    database: str,
    collection: str,
) -> DataFrame:
    """Snapshots to change events, appended to the change topic as JSON
    messages; the change rows themselves go to ``<change_topic_path>_changes``."""
    changes = C.capture_changes(documents, prefix, database, collection).persist(_KEEP)
    _append_new(C.change_messages(changes, prefix, database, collection), change_topic_path)
    rows_path = f"{change_topic_path.rstrip('/')}_changes"
    _append_new(changes.select(*C.CHANGE_COLUMNS), rows_path, "_id", "snapshot", "op")
    changes.unpersist()
    return spark.read.parquet(rows_path)


def upsert(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Latest event per brand, written as a new version of the brand table."""
    write_version(B.upsert_brands(messages), table_path)
    return read_current(spark, table_path)


def merge_into_collection(
    spark: SparkSession, documents: DataFrame, messages: DataFrame, table_path: str
) -> DataFrame:
    write_version(B.merge_brands_into_collection(documents, messages), table_path)
    return read_current(spark, table_path)


def export(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Typed, accepted events as a table partitioned by event date; read back
    with the columns in their written order (a partition column would
    otherwise come last).  Each run adds a version of the table."""
    rows = E.export_brand_table(messages)
    write_version(rows, table_path, partition_by=["event_date"])
    return read_current(spark, table_path).select(*rows.columns)


def replay(spark: SparkSession, changes: DataFrame, table_path: str) -> DataFrame:
    """The collection rebuilt from its change topic, written as a new version of the table."""
    write_version(CF.replay_change_feed(changes), table_path)
    return read_current(spark, table_path)


def load_history(spark: SparkSession, changes: DataFrame, table_path: str) -> DataFrame:
    """Every version of every captured document, written as a new version of the history table."""
    write_version(H.document_versions(changes), table_path)
    return read_current(spark, table_path)


def restore(spark: SparkSession, documents: DataFrame, changes: DataFrame, as_of: Column, table_path: str) -> DataFrame:
    """The collection as it stood at ``as_of``, written as a new version of a table of its own."""
    write_version(H.collection_as_of(documents, changes, as_of), table_path)
    return read_current(spark, table_path)


def repair_changes(
    spark: SparkSession,
    documents: DataFrame,
    changes: DataFrame,
    change_topic_path: str,
    prefix: str,
    database: str,
    collection: str,
) -> DataFrame:
    """Append to the change topic what it lacks to agree with every snapshot.

    ``changes`` is what the topic holds, be it at ``change_topic_path`` or elsewhere.
    Returns the missing changes; once they are on the topic there are none.
    """
    found = materialized(H.topic_repairs(documents, changes))
    rows = found.withColumns(
        {
            "ts_ms": F.floor(F.col("change_us") / 1000),
            "topic": F.lit(C.topic_name(prefix, database, collection)),
            "updated_fields": F.lit(None).cast("map<string,string>"),
            "removed_fields": F.lit(None).cast("array<string>"),
        }
    )
    place = F.col("change_us"), F.col("ord")
    _append_new(C.change_messages(rows, prefix, database, collection, place), change_topic_path)
    return found.select("_id", "snapshot", "op", "after")


def observe_ingest(
    spark: SparkSession, messages: DataFrame, collection_path: str, rejects_path: str, counts_path: str
) -> tuple[DataFrame, dict]:
    """Run ingest and publish its counts.

    Appends a row for each publish day to the table at ``counts_path``, under an id
    of its own for each ``run``.  Returns the rows of this run, and how many
    deliveries it ``read`` and how many documents it newly ``stored`` and messages it
    newly ``rejected``, as counted while they were written.
    """
    stored, rejected, run = Observation(), Observation(), uuid.uuid4().hex
    cands = D.ingest_candidates(messages).persist(_KEEP)
    _store(cands, collection_path, rejects_path, stored, rejected)
    append(M.daily_ingest_counts(cands).withColumn("run", F.lit(run)), counts_path)
    cands.unpersist()
    counts = spark.read.parquet(counts_path).where(F.col("run") == run).drop("run")
    read = counts.agg(F.coalesce(F.sum("read"), F.lit(0))).first()[0]
    return counts, {"read": read, "stored": stored.get["rows"], "rejected": rejected.get["rows"]}
