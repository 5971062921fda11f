"""Topic deliveries: de-duplication, decoding and the body gates.

A subscription delivers a message once per attempt and sometimes twice for
one attempt.  Every report about *messages* (not deliveries) reduces the topic
to one row per ``message_id``: that is a hash shuffle on a unique key, so no key
is hot however skewed the brands are.  Deliveries are parsed where they are read
and reduced afterwards, so only the columns that a report uses are shuffled,
never the bodies (copies of a message are equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import EMPTY, NULL_LITERAL, OBJECT, string_at, with_json_body
from brandflow.functions.text import decode_utf8, had_invalid_utf8
from brandflow.functions.times import parse_instant

BRAND_ID = "$.tailoredBrand.tailoredBrandId"
EVENT_TYPE = "$.eventMetadata.eventType"
EVENT_ID = "$.eventMetadata.eventId"
EVENT_TIMESTAMP = "$.eventMetadata.eventTimestamp"


def dedupe_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message_id with its data, attributes, publish time,
    number of deliveries and highest attempt."""
    return messages.groupBy("message_id").agg(
        F.any_value("data").alias("data"),
        F.any_value("attributes").alias("attributes"),
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("attempt").alias("max_attempt"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: message_id, data, attributes, publish_time."""
    return messages.select("message_id", "data", "attributes", "publish_time").dropDuplicates(
        ["message_id"]
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Every delivery with its body as text (invalid UTF-8 as U+FFFD)."""
    return messages.select(
        "message_id",
        "attempt",
        decode_utf8(F.col("data")).alias("text"),
        had_invalid_utf8(F.col("data")).alias("replaced"),
        F.octet_length("data").cast("int").alias("bytes"),
    )


def with_body(df: DataFrame) -> DataFrame:
    """Add ``text`` (decoded body), ``kind`` and ``doc`` (the object, if any)."""
    return with_json_body(df.withColumn("text", decode_utf8(F.col("data"))))


def parsed_deliveries(messages: DataFrame) -> DataFrame:
    """Every delivery with decoded text, body kind and parsed document.  Select what
    a report needs of it, then call ``one_per_message``."""
    return with_body(messages.select("message_id", "data", "attributes", "publish_time"))


def one_per_message(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["message_id"])


def object_deliveries(messages: DataFrame) -> DataFrame:
    """Deliveries whose body is exactly one JSON object, with the usual event
    members pulled out as exact strings (null when not strings)."""
    return with_event_members(parsed_deliveries(messages).where(F.col("kind") == OBJECT))


def object_messages(messages: DataFrame, **more: Column) -> DataFrame:
    """Distinct messages whose body is exactly one JSON object: ``message_id``,
    ``publish_time``, ``brand_id``, ``event_type``, ``event_time`` and the columns
    in ``more``, which may use the parsed document ``doc``."""
    found = object_deliveries(messages).select(
        "message_id", "publish_time", "brand_id", "event_type", "event_time", *[c.alias(name) for name, c in more.items()]
    )
    return one_per_message(found)


def with_event_members(df: DataFrame, doc: str = "doc") -> DataFrame:
    d = F.col(doc)
    return (
        df.withColumn("brand_id", string_at(d, BRAND_ID))
        .withColumn("event_type", string_at(d, EVENT_TYPE))
        .withColumn("event_time", parse_instant(string_at(d, EVENT_TIMESTAMP)))
    )


def delivery_attempt_histogram(messages: DataFrame) -> DataFrame:
    """Messages and deliveries by each message's highest attempt."""
    per_message = messages.groupBy("message_id").agg(
        F.max("attempt").alias("max_attempt"), F.count(F.lit(1)).alias("rows")
    )
    return per_message.groupBy("max_attempt").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("rows").alias("deliveries")
    )


def publish_receipts(topic: DataFrame) -> DataFrame:
    """One ``SUCCESS`` receipt per distinct message on a written topic."""
    return (
        topic.select(F.col("message_id").alias("messageId"))
        .distinct()
        .select(F.lit("SUCCESS").alias("status"), "messageId")
    )


def body_kinds(messages: DataFrame) -> DataFrame:
    """Distinct messages classified as empty, null, object, array, scalar or invalid."""
    source = F.element_at("attributes", F.lit("source")).alias("source")
    return one_per_message(parsed_deliveries(messages).select("message_id", "publish_time", "kind", source))


def ingest_ok(kind: Column) -> Column:
    """The ingest gate: only a JSON object can be stored."""
    return kind == OBJECT


def consume_ok(kind: Column) -> Column:
    """The consumer's check: empty text, the literal null or one JSON object."""
    return kind.isin(EMPTY, NULL_LITERAL, OBJECT)


def reject_summary(messages: DataFrame) -> DataFrame:
    """Distinct messages per UTC day of publish time and body kind, with the
    outcome of the ingest and consume gates for that kind."""
    kinds = body_kinds(messages)
    return (
        kinds.groupBy(F.to_date("publish_time").alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("ingest_ok", ingest_ok(F.col("kind")))
        .withColumn("consume_ok", consume_ok(F.col("kind")))
    )


def attribute_mismatch(messages: DataFrame) -> DataFrame:
    """Object messages whose eventType attribute is missing or differs from the body."""
    objs = parsed_deliveries(messages).where(F.col("kind") == OBJECT)
    return one_per_message(
        objs.select(
            "message_id",
            F.element_at("attributes", F.lit("eventType")).alias("attr_type"),
            string_at(F.col("doc"), EVENT_TYPE).alias("body_type"),
            F.element_at("attributes", F.lit("source")).alias("source"),
        )
        .where(~F.col("attr_type").eqNullSafe(F.col("body_type")))
    )


def read_since(messages: DataFrame, since) -> DataFrame:
    """Deliveries published at or after ``since``, with the body decoded."""
    return messages.where(F.col("publish_time") >= F.lit(since).cast("timestamp")).select(
        "message_id",
        decode_utf8(F.col("data")).alias("body"),
        "attributes",
        "publish_time",
        "attempt",
    )


def daily_ingest_counts(candidates: DataFrame) -> DataFrame:
    """Per UTC publish day: deliveries read, distinct messages, and how many of those
    hold a document or are rejected; from the messages that ingest has parsed."""
    return (
        candidates.groupBy(F.to_date("publish_time").alias("day"))
        .agg(
            F.sum("deliveries").alias("read"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("kind") == OBJECT).alias("stored"),
        )
        .withColumn("rejected", F.col("messages") - F.col("stored"))
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports
# above that need no JSON parsing.
DELIVERY_ATTEMPT_HISTOGRAM_SQL = """
SELECT max_attempt, count(*) AS messages, sum(n) AS deliveries
FROM (SELECT message_id, max(attempt) AS max_attempt, count(*) AS n
      FROM topic_messages GROUP BY message_id)
GROUP BY max_attempt
"""

PUBLISH_RECEIPTS_SQL = """
SELECT DISTINCT 'SUCCESS' AS status, message_id AS messageId FROM topic_messages
"""

DEDUPE_DELIVERIES_SQL = """
SELECT message_id, any_value(data) AS data, min(publish_time) AS publish_time,
       count(*) AS deliveries, max(attempt) AS max_attempt
FROM topic_messages GROUP BY message_id
"""


def rejects_by_producer(messages: DataFrame) -> DataFrame:
    """Distinct messages the ingest gate rejects, per publishing source (the
    ``source`` attribute, null when absent) and body kind, to find the
    producer that sends bad bodies."""
    return body_kinds(messages).where(F.col("kind") != OBJECT).groupBy("source", "kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )
