"""Schemaless documents from the topic: the ingest gate, document ids and
the ingest job's outputs (stored documents and rejects)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow import schemas
from brandflow.functions.json import (
    OBJECT,
    computed_once,
    elements,
    member,
    members,
    object_keys_in_order,
    string_at,
    with_json_body,
)
from brandflow.functions.loose_json import with_mended_object
from brandflow.functions.text import decode_utf8
from brandflow.operators.messages import (
    EVENT_TYPE,
    dedupe_deliveries,
    object_messages,
    one_per_message,
    parsed_deliveries,
)


def parse_documents(messages: DataFrame) -> DataFrame:
    """Per distinct message: whether the body is one JSON object, its top-level
    member names in first-appearance order, and whether any is unexpected."""
    p = parsed_deliveries(messages)
    is_obj = F.col("kind") == OBJECT
    names = F.when(is_obj, object_keys_in_order(F.col("text")))
    known = F.array(*[F.lit(m) for m in schemas.DOCUMENT_MEMBERS])
    found = one_per_message(p.select("message_id", is_obj.alias("is_object"), names.alias("members")))
    has_unknown = F.when(F.col("is_object"), F.size(F.array_except("members", known)) > 0)
    return found.withColumn("has_unknown", has_unknown)


def generated_id(message_id: Column) -> Column:
    """Document id for a message that supplies none: 24 hex digits derived from
    the message id, so a rerun or a task retry gives the same id."""
    return F.substring(F.sha2(F.concat(F.lit("document:"), message_id), 256), 1, 24)


# A member named _id appears in JSON text as "_id", unless one of its letters
# is written as a \u escape (\u005f, \u0069 or \u0064, any hex case).
_MAY_NAME_ID = r'"_id"|\\u00(5[fF]|69|64)'


def may_supply_id(text: Column) -> Column:
    """False only for texts that cannot hold a member named ``_id``: a cheap
    test that spares a JSON parse for almost every message."""
    return text.rlike(_MAY_NAME_ID)


def _first_holders(parsed: DataFrame) -> DataFrame:
    supplied = parsed.select(
        string_at(F.col("doc"), "$._id").alias("_id"), "publish_time", "message_id"
    ).where(F.col("_id").isNotNull())
    return supplied.groupBy("_id").agg(F.min(F.struct("publish_time", "message_id")).alias("__first"))


def assign_document_ids(objects: DataFrame, id_source: DataFrame | None = None) -> DataFrame:
    """Add ``_id``, ``supplied`` and ``kept`` to one-row-per-message objects.

    A supplied ``_id`` is kept only by its first message (earliest publish
    time, then smallest message id).  The first message per id is found with
    a grouped minimum, which combines map-side, so a heavily repeated id does
    not pile up in one task; the join back is an equi-join on the id.

    ``id_source`` (distinct messages with decoded ``text``, not yet parsed)
    lets the first holders be found from the few messages whose text can name
    an ``_id`` at all, instead of a second parse of every message.
    """
    supplied_id = string_at(F.col("doc"), "$._id")
    df = (
        objects.withColumn("__sid", supplied_id)
        .withColumn("supplied", F.col("__sid").isNotNull())
        .withColumn("_id", F.coalesce(F.col("__sid"), generated_id(F.col("message_id"))))
    )
    if id_source is None:
        firsts = _first_holders(objects)
    else:
        maybe = with_json_body(id_source.where(may_supply_id(F.col("text"))))
        firsts = _first_holders(maybe.where(F.col("kind") == OBJECT))
    df = df.join(firsts, "_id", "left")
    kept = ~F.col("supplied") | (
        F.col("__first") == F.struct("publish_time", "message_id")
    )
    return df.withColumn("kept", kept).drop("__sid", "__first")


def ingest_candidates(messages: DataFrame) -> DataFrame:
    """Distinct messages with decoded body, kind, document and id assignment."""
    per_message = dedupe_deliveries(messages).withColumn("text", decode_utf8(F.col("data")))
    return with_json_body(per_message)


def with_named_members(cands: DataFrame) -> DataFrame:
    """``ingest_candidates`` without what storing them doesn't need: of ``doc`` only the
    id and the event type stay, so that a job keeps each body once, not parsed as well."""
    doc = F.col("doc")
    event_type = F.struct(member(doc, EVENT_TYPE).alias("eventType"))
    named = F.to_variant_object(F.struct(member(doc, "$._id").alias("_id"), event_type.alias("eventMetadata")))
    return cands.withColumn("doc", named).drop("attributes", "deliveries")


def mended_candidates(messages: DataFrame) -> DataFrame:
    """Distinct messages that the ingest gate calls malformed, in the columns of
    ``ingest_candidates``, and the ``faults`` mended in those that hold an object
    after all: its text is ``document``, and stands in place of the message's."""
    malformed = ingest_candidates(messages).where(F.col("kind") != OBJECT).drop("doc")
    mended = with_mended_object(malformed)
    found = F.col("document").isNotNull()
    mended = mended.withColumn("text", F.when(found, F.col("document")).otherwise(F.col("text")))
    mended = mended.withColumn("kind", F.when(found, F.lit(OBJECT)).otherwise(F.col("kind")))
    return mended.withColumn("doc", computed_once(F.try_parse_json("document")))


def error_struct(code: Column, message: Column, when_col: Column, path: str, details: Column) -> Column:
    """The error record of a rejected row; its time is the UTC wall-clock time."""
    return F.struct(
        code.alias("errorCode"),
        message.alias("message"),
        when_col.cast("timestamp_ntz").alias("timestamp"),
        F.lit(path).alias("path"),
        details.alias("details"),
    )


def ingest(messages: DataFrame, path: str = "topic_messages") -> tuple[DataFrame, DataFrame]:
    """The ingest job's two outputs: stored documents and rejects.

    Documents: ``_id, message_id, event_type, raw, published_at``; every
    distinct message whose body is one JSON object, minus repeated supplied
    ids.  Rejects: non-objects as MALFORMED_JSON and repeated supplied ids as
    CONSTRAINT_VIOLATION, in the reject layout of ``schemas``.
    """
    decoded = dedupe_deliveries(messages).withColumn("text", decode_utf8(F.col("data")))
    return ingest_from_candidates(with_json_body(decoded), path, id_source=decoded)


def collision_rejects(objs: DataFrame, path: str = "topic_messages") -> DataFrame:
    """Candidates whose ``_id`` an earlier message took, in the reject layout."""
    return objs.select(
        "message_id",
        "data",
        F.col("max_attempt").alias("attempt"),
        F.lit(400).alias("status"),
        error_struct(
            F.lit("CONSTRAINT_VIOLATION"),
            F.lit("Document _id is already taken by an earlier message"),
            F.col("publish_time"),
            path,
            F.array(F.concat(F.lit("_id="), F.col("_id"))),
        ).alias("error"),
    )


def stored_documents(objs: DataFrame) -> DataFrame:
    """Candidates with their ``_id``, in the layout of the collection."""
    return objs.select(
        "_id",
        "message_id",
        string_at(F.col("doc"), EVENT_TYPE).alias("event_type"),
        F.col("text").alias("raw"),
        F.col("publish_time").alias("published_at"),
    )


def ingest_from_candidates(
    cands: DataFrame, path: str = "topic_messages", id_source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``ingest`` over the output of ``ingest_candidates`` (which a job may
    persist, in which case no ``id_source`` is needed)."""
    objs = assign_document_ids(cands.where(F.col("kind") == OBJECT), id_source)
    docs = stored_documents(objs.where(F.col("kept")))
    malformed = cands.where(F.col("kind") != OBJECT).select(
        "message_id",
        "data",
        F.col("max_attempt").alias("attempt"),
        F.lit(400).alias("status"),
        error_struct(
            F.lit("MALFORMED_JSON"),
            F.concat(F.lit("Message body is not one JSON object: "), F.col("kind")),
            F.col("publish_time"),
            path,
            F.array(F.col("kind")),
        ).alias("error"),
    )
    return docs, malformed.unionByName(collision_rejects(objs.where(~F.col("kept")), path))


def ingest_documents(messages: DataFrame) -> DataFrame:
    return ingest(messages)[0]


def event_type_counts(messages: DataFrame) -> DataFrame:
    """Stored documents per event type, exactly as stored."""
    return ingest_documents(messages).groupBy("event_type").agg(F.count(F.lit(1)).alias("documents"))


def assigned_ids(messages: DataFrame) -> DataFrame:
    """Per storable message: its document id, whether supplied, whether kept."""
    decoded = dedupe_deliveries(messages).withColumn("text", decode_utf8(F.col("data")))
    objs = with_json_body(decoded).where(F.col("kind") == OBJECT)
    return assign_document_ids(objs, decoded).select("message_id", "_id", "supplied", "kept")


def _drift(x: Column, spec: schemas.Spec, path: str) -> Column:
    """Paths of members not declared by ``spec`` anywhere inside ``x``."""
    empty = F.array().cast("array<string>")
    if spec.kind == "record":
        known = [f.name for f in spec.fields]
        keys = F.map_keys(members(x))
        unknown = F.transform(
            F.array_except(keys, F.array(*[F.lit(k) for k in known])),
            lambda k: F.concat(F.lit(path + "." if path else ""), k),
        )
        parts = [F.coalesce(unknown, empty)]
        for f in spec.fields:
            if f.spec.kind in ("record", "list", "map"):
                child = member(x, f"$['{f.name}']")
                parts.append(_drift(child, f.spec, f"{path}.{f.name}" if path else f.name))
        return F.concat(*parts)
    if spec.kind == "list" and spec.element.kind in ("record", "list", "map"):
        inner = F.transform(elements(x), lambda e: _drift(e, spec.element, path + "[]"))
        return F.coalesce(F.flatten(inner), empty)
    if spec.kind == "map" and spec.element.kind in ("record", "list", "map"):
        inner = F.transform(F.map_values(members(x)), lambda v: _drift(v, spec.element, path + "{}"))
        return F.coalesce(F.flatten(inner), empty)
    return empty


def drift_paths(doc: Column) -> Column:
    """Distinct paths of members outside the event schema in a document."""
    return F.array_distinct(_drift(doc, schemas.EVENT, ""))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Unknown member paths: how many messages carry each and when it was first seen."""
    paths = object_messages(messages, paths=drift_paths(F.col("doc")))
    return (
        paths.select("publish_time", F.explode("paths").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_seen"))
    )


def supplied_id_conflicts(messages: DataFrame) -> DataFrame:
    """Each storable message whose supplied ``_id`` was already taken by an
    earlier message: the winner's message id and the seconds between them,
    to audit producers that reuse ids."""
    from brandflow.session import materialized

    decoded = dedupe_deliveries(messages).withColumn("text", decode_utf8(F.col("data")))
    objs = with_json_body(decoded).where(F.col("kind") == OBJECT)
    ids = materialized(
        assign_document_ids(objs, decoded)
        .where(F.col("supplied"))
        .select("_id", "message_id", "publish_time", "kept")
    )
    winners = ids.where(F.col("kept")).select(
        "_id", F.col("message_id").alias("winner_id"), F.col("publish_time").alias("winner_published")
    )
    return ids.where(~F.col("kept")).join(winners, "_id").select(
        "message_id",
        "_id",
        "winner_id",
        ((F.unix_micros("publish_time") - F.unix_micros("winner_published")) / F.lit(1e6)).alias("gap_seconds"),
    )
