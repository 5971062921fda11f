"""The collection's change-capture topic: parsing envelopes, routing, health
reports, re-sent envelopes and rebuilding the collection by replay.

An envelope is a JSON object with ``op``, ``after`` (document text),
``updateDescription`` (``updatedFields`` as JSON text, ``removedFields``),
``source`` (``ts_us``, ``ord``, ``snapshot``, ``db``, ``collection``, ``name``...)
and ``ts_ms``.  An empty body is a tombstone that follows a delete.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import computed_once, integer_at, members, string_at, with_member_texts
from brandflow.functions.text import decode_utf8

TOMBSTONE = "tombstone"

# Order of operations that share a timestamp and position: snapshot read,
# insert, update, delete.
OP_RANK = {"r": 0, "c": 1, "u": 2, "d": 3}


def with_document_key(df: DataFrame, out: str = "_id") -> DataFrame:
    """Add the document id inside the ordering key ``{"id": "{\\"$oid\\": \\"…\\"}"}``:
    the ``$oid`` when the id is extended JSON, else the id text itself.  Each
    of the two small texts is parsed once."""
    df = df.withColumn("__key_id", computed_once(string_at(F.try_parse_json("ordering_key"), "$.id")))
    oid = string_at(F.try_parse_json("__key_id"), "$['$oid']")
    return df.withColumn(out, F.coalesce(oid, F.col("__key_id"))).drop("__key_id")


def envelopes(changes: DataFrame) -> DataFrame:
    """Change messages with the decoded body and envelope fields; tombstones
    (empty bodies) have ``op`` = null and ``is_tombstone`` = true."""
    text = decode_utf8(F.col("data"))
    df = changes.withColumn("text", text).withColumn("is_tombstone", F.octet_length("data") == 0)
    df = df.withColumn("env", computed_once(F.when(~F.col("is_tombstone"), F.try_parse_json("text"))))
    env = F.col("env")
    return (
        df.withColumn("op", string_at(env, "$.op"))
        .withColumn("after", string_at(env, "$.after"))
        .withColumn("ts_ms", integer_at(env, "$.ts_ms"))
        .withColumn("change_us", integer_at(env, "$.source.ts_us"))
        .withColumn("ord", integer_at(env, "$.source.ord"))
        .withColumn("source_name", string_at(env, "$.source.name"))
        .withColumn("db", string_at(env, "$.source.db"))
        .withColumn("coll", string_at(env, "$.source.collection"))
        .withColumn("is_snapshot", string_at(env, "$.source.snapshot") == "true")
        .withColumn("updated_text", string_at(env, "$.updateDescription.updatedFields"))
        .withColumn(
            "removed_fields",
            F.try_variant_get(env, "$.updateDescription.removedFields", "array<string>"),
        )
    )


def parse_change_feed(changes: DataFrame) -> DataFrame:
    """One typed row per non-empty change message."""
    env = with_document_key(envelopes(changes).where(~F.col("is_tombstone")))
    env = with_member_texts(env, "updated_text", "updated_fields")
    return env.select(
        "message_id",
        "_id",
        "op",
        "ts_ms",
        "change_us",
        "after",
        "updated_fields",
        "removed_fields",
        F.coalesce(F.col("is_snapshot"), F.lit(False)).alias("is_snapshot"),
        "publish_time",
    )


def route_changes(changes: DataFrame, prefix: Optional[str] = None) -> DataFrame:
    """Non-empty changes as messages for ``<prefix>.<db>.<collection>``."""
    env = envelopes(changes).where(~F.col("is_tombstone"))
    pre = F.col("source_name") if prefix is None else F.lit(prefix)
    return env.select(
        "message_id",
        F.concat_ws(".", pre, F.col("db"), F.col("coll")).alias("topic"),
        "op",
        F.col("ordering_key").alias("key"),
        F.col("text").alias("value"),
    )


def first_copies(changes: DataFrame) -> DataFrame:
    """``message_id`` of the first copy of each distinct body (earliest
    publish time, then smallest message id).  A grouped minimum, combined
    map-side, so a body repeated many times (tombstones) stays cheap."""
    return changes.groupBy("data").agg(
        F.min(F.struct("publish_time", "message_id"))["message_id"].alias("message_id")
    ).select("message_id", F.lit(True).alias("is_first"))


def change_op_counts(changes: DataFrame) -> DataFrame:
    env = envelopes(changes).join(first_copies(changes), "message_id", "left")
    return env.groupBy(
        F.to_date("publish_time").alias("day"),
        F.when(F.col("is_tombstone"), F.lit(TOMBSTONE)).otherwise(F.col("op")).alias("op"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("ordering_key").alias("distinct_keys"),
        F.count_if(F.col("is_first").isNull()).alias("resent"),
    )


def change_feed_lag(changes: DataFrame) -> DataFrame:
    env = envelopes(changes).where(~F.col("is_tombstone"))
    lag = F.unix_millis("publish_time") - F.expr("change_us div 1000")
    return (
        env.withColumn("lag_ms", lag)
        .groupBy("op")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("avg_lag_ms"),
            F.count_if(F.col("lag_ms") < 0).alias("negative"),
        )
    )


def field_change_frequency(changes: DataFrame) -> DataFrame:
    """How often each field path is updated or removed by distinct update envelopes."""
    ups = (
        changes.where(F.octet_length("data") > 0)
        .groupBy("data")
        .agg(F.any_value("ordering_key").alias("ordering_key"))
    )
    env = envelopes(ups.withColumn("publish_time", F.lit(None).cast("timestamp")).withColumn(
        "message_id", F.lit(None).cast("string")
    )).where(F.col("op") == "u")
    named = F.concat(
        F.transform(
            F.coalesce(F.array_distinct(F.json_object_keys("updated_text")), F.array().cast("array<string>")),
            lambda f: F.struct(f.alias("field"), F.lit("updated").alias("kind")),
        ),
        F.transform(
            F.coalesce(F.array_distinct("removed_fields"), F.array().cast("array<string>")),
            lambda f: F.struct(f.alias("field"), F.lit("removed").alias("kind")),
        ),
    )
    return (
        env.select("ordering_key", F.explode(named).alias("n"))
        .select("ordering_key", "n.field", "n.kind")
        .groupBy("field", "kind")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("ordering_key").alias("documents"))
    )


def orphan_changes(changes: DataFrame) -> DataFrame:
    """Keys with updates or deletes but no earlier-or-equal snapshot read or insert."""
    env = envelopes(changes).where(~F.col("is_tombstone"))
    is_ud = F.col("op").isin("u", "d")
    is_rc = F.col("op").isin("r", "c")
    per_key = env.groupBy("ordering_key").agg(
        F.min(F.when(is_ud, F.col("change_us"))).alias("first_change_us"),
        F.min(F.when(is_rc, F.col("change_us"))).alias("first_create_us"),
        F.count_distinct(F.when(F.col("op") == "u", F.col("data"))).alias("updates"),
        F.count_distinct(F.when(F.col("op") == "d", F.col("data"))).alias("deletes"),
        F.max(is_ud.cast("int")).alias("has_ud"),
    )
    return per_key.where(
        (F.col("has_ud") == 1)
        & (F.col("first_create_us").isNull() | (F.col("first_create_us") > F.col("first_change_us")))
    ).select("ordering_key", "first_change_us", "updates", "deletes")


def resent_changes(changes: DataFrame) -> DataFrame:
    """Non-empty bodies delivered under two or more message ids."""
    return (
        changes.where(F.octet_length("data") > 0)
        .groupBy("data")
        .agg(
            F.min(F.struct("publish_time", "message_id"))["message_id"].alias("first_message_id"),
            F.any_value("ordering_key").alias("ordering_key"),
            F.count(F.lit(1)).alias("copies"),
            (
                (F.unix_micros(F.max("publish_time")) - F.unix_micros(F.min("publish_time"))) / F.lit(1e6)
            ).alias("delay_seconds"),
        )
        .where(F.col("copies") >= 2)
        .select("first_message_id", "ordering_key", "copies", "delay_seconds")
    )


def op_rank(op: Column) -> Column:
    rank = F.lit(None).cast("int")
    for name, r in OP_RANK.items():
        rank = F.when(op == name, F.lit(r)).otherwise(rank)
    return rank


def replay_change_feed(changes: DataFrame) -> DataFrame:
    """The collection rebuilt from its changes: the final change per key decides."""
    env = with_document_key(envelopes(changes).where(~F.col("is_tombstone") & F.col("op").isin(*OP_RANK)))
    last = env.groupBy("_id").agg(
        F.max_by(
            F.struct("op", "after", "change_us"),
            F.struct("change_us", "ord", op_rank(F.col("op"))),
        ).alias("w")
    )
    return last.where(F.col("w.op") != "d").select(
        "_id",
        F.col("w.after").alias("doc"),
        F.col("w.op").alias("last_op"),
        F.col("w.change_us").alias("last_change_us"),
    )


# Reference SQL (DuckDB) for resent_changes: bodies compared as bytes.
RESENT_CHANGES_SQL = """
SELECT first(message_id ORDER BY publish_time, message_id) AS first_message_id,
       min(ordering_key) AS ordering_key,
       count(*) AS copies,
       (epoch_us(max(publish_time)) - epoch_us(min(publish_time))) / 1e6 AS delay_seconds
FROM change_feed WHERE octet_length(data) > 0
GROUP BY data HAVING count(*) >= 2
"""
