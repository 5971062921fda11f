"""Named queries over a folder of tables (``<folder>/<table>.parquet``).

Each query is a function of ``(spark, folder)`` that reads the tables it
needs, runs the library's operators or jobs and returns a DataFrame.  Jobs
that must write (topics, collections, rejects, versioned tables, streams)
write into a fresh folder under the session's checkpoint root and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandflow.session import configure, run_dir
from brandflow.operators import changefeed as CF
from brandflow.operators import collection as C
from brandflow.operators import consume as K
from brandflow.operators import documents as D
from brandflow.operators import history as H
from brandflow.operators import messages as M
from brandflow.plans import jobs
from brandflow.sources.tables import (
    read_change_topic,
    read_collection as read_snapshots,
    read_requests,
    read_topic,
    table_path,
)
from brandflow.functions.text import strip_json_whitespace

# Names used by the queries for the jobs' own topics and collections.
TOPIC = "brand-events"
CDC_PREFIX = "cdc"
DATABASE = "catalog"
COLLECTION = "tailored_brands"
LISTENERS = ("audit", "search", "cache")


def topic(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_topic(spark, table_path(folder, "topic_messages"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, table_path(folder, "publish_requests"))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Collection snapshots: the table holds each document once per snapshot."""
    configure(spark)
    return read_snapshots(spark, table_path(folder, "brand_documents"))


def change_topic(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_change_topic(spark, table_path(folder, "change_feed"))


def collection_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic of the collection whose snapshots ``snapshots`` reads."""
    configure(spark)
    return read_change_topic(spark, table_path(folder, "collection_changes"))


def _mid_publish_time(df: DataFrame) -> "F.Column":
    """The midpoint of the table's publish times, as a scalar subquery."""
    return df.agg(
        F.timestamp_micros(
            ((F.unix_micros(F.min("publish_time")) + F.unix_micros(F.max("publish_time"))) / 2).cast("bigint")
        )
    ).scalar()


# ---- inbound topic: deliveries and bodies ---------------------------------

def dedupe_deliveries(spark, folder):
    return M.dedupe_deliveries(topic(spark, folder))


def decode_payloads(spark, folder):
    return M.decode_payloads(topic(spark, folder))


def delivery_attempt_histogram(spark, folder):
    return M.delivery_attempt_histogram(topic(spark, folder))


def publish_receipts(spark, folder):
    return M.publish_receipts(topic(spark, folder))


def reject_summary(spark, folder):
    return M.reject_summary(topic(spark, folder))


def attribute_mismatch(spark, folder):
    return M.attribute_mismatch(topic(spark, folder))


def read_topic_since(spark, folder):
    t = topic(spark, folder)
    return M.read_since(t, _mid_publish_time(t))


def rejects_by_producer(spark, folder):
    return M.rejects_by_producer(topic(spark, folder))


def observe_ingest_counts(spark, folder):
    """Counts of one run of the ingest job, as the run itself published them."""
    out = run_dir(spark, "observe_ingest_counts")
    return jobs.observe_ingest(spark, topic(spark, folder), f"{out}/collection", f"{out}/rejects", f"{out}/counts")[0]


def parse_documents(spark, folder):
    return D.parse_documents(topic(spark, folder))


def assign_document_ids(spark, folder):
    return D.assigned_ids(topic(spark, folder))


def recover_rejects(spark, folder):
    out = run_dir(spark, "recover_rejects")
    return jobs.recover(spark, topic(spark, folder), f"{out}/collection", f"{out}/rejects")


def supplied_id_conflicts(spark, folder):
    return D.supplied_id_conflicts(topic(spark, folder))


def schema_drift(spark, folder):
    return D.schema_drift(topic(spark, folder))


def event_type_counts(spark, folder):
    return D.event_type_counts(topic(spark, folder))


def ingest_documents(spark, folder):
    out = run_dir(spark, "ingest_documents")
    docs = jobs.ingest(spark, topic(spark, folder), f"{out}/collection", f"{out}/rejects")
    return docs.select("_id", "message_id", "event_type", "raw", "published_at")


# ---- activity -----------------------------------------------------------------


# ---- brand state --------------------------------------------------------------

def upsert_brands(spark, folder):
    return jobs.upsert(spark, topic(spark, folder), f"{run_dir(spark, 'upsert_brands')}/brands")


def merge_brands_into_collection(spark, folder):
    out = run_dir(spark, "merge_brands_into_collection")
    return jobs.merge_into_collection(spark, snapshots(spark, folder), topic(spark, folder), f"{out}/collection")


# ---- consume, relay, retries ----------------------------------------------------

def consume_feed(spark, folder):
    out = run_dir(spark, "consume_feed")
    listeners = {name: f"{out}/listener={name}" for name in LISTENERS}
    return jobs.consume(spark, topic(spark, folder), listeners, f"{out}/retries", f"{out}/feed")


def redeliver_nacks(spark, folder):
    out = run_dir(spark, "redeliver_nacks")
    return jobs.redeliver(spark, topic(spark, folder), f"{out}/retries", 5)


def dead_letter(spark, folder):
    out = run_dir(spark, "dead_letter")
    return jobs.dead_letter(spark, topic(spark, folder), f"{out}/dead_letters", 5)


def relay_uppercase(spark, folder):
    out = run_dir(spark, "relay_uppercase")
    return jobs.relay(spark, topic(spark, folder), f"{out}/outbound")


def map_payload(spark, folder):
    """The relay hook with a JVM-side function: bodies without surrounding white space."""
    return K.map_payload(topic(spark, folder), strip_json_whitespace)


# ---- publish path ---------------------------------------------------------------


def require_event_type(spark, folder):
    out = run_dir(spark, "require_event_type")
    return jobs.require_event_type(spark, requests(spark, folder), f"{out}/rejects")


def publish_events(spark, folder):
    out = run_dir(spark, "publish_events")
    return jobs.publish(
        spark, requests(spark, folder), f"{out}/topic", f"{out}/rejects", f"{out}/receipts", TOPIC
    )


def publish_once(spark, folder):
    out = run_dir(spark, "publish_once")
    return jobs.publish_once(
        spark, requests(spark, folder), f"{out}/topic", f"{out}/rejects", f"{out}/receipts", TOPIC
    )


def publish_and_ingest(spark, folder):
    out = run_dir(spark, "publish_and_ingest")
    return jobs.publish_and_ingest(
        spark, requests(spark, folder), f"{out}/topic", f"{out}/collection", f"{out}/rejects", TOPIC
    )


def export_brand_table(spark, folder):
    out = run_dir(spark, "export_brand_table")
    return jobs.export(spark, topic(spark, folder), f"{out}/brand_events").drop("event")


# ---- collection snapshots ---------------------------------------------------------

def read_collection(spark, folder):
    return C.read_collection(snapshots(spark, folder))


def first_document(spark, folder):
    return C.first_document(snapshots(spark, folder), None, "inserted_at")


def documents_per_brand(spark, folder):
    return C.documents_per_brand(snapshots(spark, folder))


def duplicate_documents(spark, folder):
    return C.duplicate_documents(snapshots(spark, folder))


def deleted_documents(spark, folder):
    return C.deleted_documents(snapshots(spark, folder))


def snapshot_summary(spark, folder):
    return C.snapshot_summary(snapshots(spark, folder))


def diff_snapshots(spark, folder):
    docs = snapshots(spark, folder)
    newest = docs.agg(F.max("snapshot")).scalar()
    return C.diff_snapshots(docs, newest - 1, newest)


def snapshot_changes(spark, folder):
    return C.snapshot_changes(snapshots(spark, folder), CDC_PREFIX, DATABASE, COLLECTION, 1)


def capture_changes(spark, folder):
    out = run_dir(spark, "capture_changes")
    return jobs.capture(spark, snapshots(spark, folder), f"{out}/change_topic", CDC_PREFIX, DATABASE, COLLECTION)


def document_field_profile(spark, folder):
    return C.document_field_profile(snapshots(spark, folder))


# ---- change topic -------------------------------------------------------------------

def parse_change_feed(spark, folder):
    return CF.parse_change_feed(change_topic(spark, folder))


def route_changes(spark, folder):
    return CF.route_changes(change_topic(spark, folder))


def change_op_counts(spark, folder):
    return CF.change_op_counts(change_topic(spark, folder))


def change_feed_lag(spark, folder):
    return CF.change_feed_lag(change_topic(spark, folder))


def field_change_frequency(spark, folder):
    return CF.field_change_frequency(change_topic(spark, folder))


def orphan_changes(spark, folder):
    return CF.orphan_changes(change_topic(spark, folder))


def resent_changes(spark, folder):
    return CF.resent_changes(change_topic(spark, folder))


def replay_change_feed(spark, folder):
    out = run_dir(spark, "replay_change_feed")
    return jobs.replay(spark, change_topic(spark, folder), f"{out}/collection")


def document_version_history(spark, folder):
    out = run_dir(spark, "document_version_history")
    return jobs.load_history(spark, change_topic(spark, folder), f"{out}/history")


# ---- collection and change topic together ---------------------------------------------

def ingest_into_collection(spark, folder):
    """Continue the ingest where the newest snapshot of the collection left off."""
    out = run_dir(spark, "ingest_into_collection")
    docs = snapshots(spark, folder)
    newest = docs.agg(F.max("snapshot")).scalar()
    known = docs.select("message_id", "_id", (F.col("snapshot") == newest).alias("current"))
    return jobs.continue_ingest(spark, known, topic(spark, folder), f"{out}/collection", f"{out}/rejects")


def change_capture_gaps(spark, folder):
    return H.capture_gaps(snapshots(spark, folder), collection_changes(spark, folder))


def restore_collection_as_of(spark, folder, as_of="2026-03-15T00:00:00Z"):
    out = run_dir(spark, "restore_collection_as_of")
    moment = F.lit(as_of).cast("timestamp")
    return jobs.restore(spark, snapshots(spark, folder), collection_changes(spark, folder), moment, f"{out}/restored")


def repair_change_topic(spark, folder):
    out = run_dir(spark, "repair_change_topic")
    return jobs.repair_changes(
        spark,
        snapshots(spark, folder),
        collection_changes(spark, folder),
        f"{out}/change_topic",
        CDC_PREFIX,
        DATABASE,
        COLLECTION,
    )
