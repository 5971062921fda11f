"""The document collection and its snapshots: scans, growth, duplicates,
deletions, diffs between versions and change capture from snapshots.

Snapshots are compared by ``_id`` with equi-joins between snapshot ``s`` and
snapshot ``s - 1`` (the earlier side shifted by one), so all consecutive
pairs are diffed in one shuffle.  Documents are compared as JSON values:
both sides are parsed to VARIANT and rendered with ``to_json``, which sorts
members and drops white space; numbers are compared by value.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import (
    compact_json_text,
    computed_once,
    elements,
    is_array,
    is_object,
    json_type,
    members,
    object_keys_in_order,
    object_text,
    same_value,
    string_at,
    value_text,
    with_member_texts,
)
from brandflow.functions.times import epoch_millis
from brandflow.session import checkpoint_root, materialized
from brandflow.operators.messages import BRAND_ID, EVENT_ID, EVENT_TYPE

_HEX_ID = "^[0-9a-fA-F]{24}$"


def snapshot_of(documents: DataFrame, snapshot: Optional[int]) -> DataFrame:
    """Documents of one snapshot; the highest one when ``snapshot`` is None."""
    if snapshot is None:
        newest = documents.agg(F.max("snapshot")).scalar()
        return documents.where(F.col("snapshot") == newest)
    return documents.where(F.col("snapshot") == F.lit(int(snapshot)))


def snapshot_times(documents: DataFrame) -> DataFrame:
    """One row per snapshot with its time (a handful of rows: one per snapshot)."""
    return documents.groupBy("snapshot").agg(F.max("snapshot_at").alias("snapshot_at"))


def read_collection(documents: DataFrame, snapshot: Optional[int] = None) -> DataFrame:
    """Each document of a snapshot as compact JSON text, its event type and
    number of top-level members."""
    docs = snapshot_of(documents, snapshot)
    return docs.select(
        "_id",
        compact_json_text(F.col("document")).alias("json"),
        string_at(F.try_parse_json("document"), EVENT_TYPE).alias("event_type"),
        F.size(object_keys_in_order(F.col("document"))).alias("members"),
    )


def first_document(documents: DataFrame, snapshot: Optional[int] = None, order: Optional[str] = None) -> DataFrame:
    """At most one document of a snapshot: any one, or the least by ``order`` then ``_id``."""
    docs = snapshot_of(documents, snapshot).select("_id", "document", *([order] if order else []))
    if order:
        docs = docs.orderBy(F.col(order).asc_nulls_last(), F.col("_id"))
    return docs.limit(1).select("_id", "document")


def documents_per_brand(documents: DataFrame) -> DataFrame:
    """Documents, newest insert and stored bytes per snapshot and brand."""
    return (
        documents.select(
            "snapshot",
            string_at(F.try_parse_json("document"), BRAND_ID).alias("brand_id"),
            "inserted_at",
            F.octet_length("document").alias("bytes"),
        )
        .groupBy("snapshot", "brand_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.max("inserted_at").alias("newest_insert"),
            F.sum("bytes").cast("bigint").alias("bytes"),
        )
    )


def _without_id(v: Column) -> Column:
    """A text of a parsed document without its top-level ``_id``, equal for equal values."""
    return value_text(F.to_json(F.map_filter(members(v), lambda k, x: k != "_id")))


def duplicate_documents(documents: DataFrame, snapshot: Optional[int] = None) -> DataFrame:
    """Event ids stored in two or more documents of a snapshot."""
    parsed = snapshot_of(documents, snapshot).select(
        "_id", computed_once(F.try_parse_json("document")).alias("v")
    )
    docs = parsed.select(
        "_id",
        string_at(F.col("v"), EVENT_ID).alias("event_id"),
        _without_id(F.col("v")).alias("body"),
    )
    return (
        docs.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("_id")).alias("ids"),
            (F.min("body") == F.max("body")).alias("same_content"),
        )
        .where(F.col("copies") >= 2)
    )


def _pairs(documents: DataFrame) -> DataFrame:
    """Every (_id, s) present in snapshot s or s-1, for snapshots s after the
    first, with both sides' documents (null when absent)."""
    times = snapshot_times(documents)
    first = documents.agg(F.min("snapshot")).scalar()
    cur = documents.select(
        "_id", "snapshot", F.col("document").alias("new_doc"), F.col("inserted_at").alias("new_inserted")
    )
    prev = documents.select(
        "_id",
        (F.col("snapshot") + 1).alias("snapshot"),
        F.col("document").alias("old_doc"),
        F.col("inserted_at").alias("old_inserted"),
    )
    pairs = cur.join(prev, ["_id", "snapshot"], "full_outer")
    return pairs.join(F.broadcast(times), "snapshot", "inner").where(F.col("snapshot") > first)


def _changes(pairs: DataFrame) -> DataFrame:
    """c / u / d rows with top-level updated and removed members."""
    # each side is parsed once; its canonical text and members come from that
    pairs = pairs.withColumn("__ov", computed_once(F.try_parse_json("old_doc"))).withColumn(
        "__nv", computed_once(F.try_parse_json("new_doc"))
    )
    old_c, new_c = F.to_json("__ov"), F.to_json("__nv")
    op = (
        F.when(F.col("old_doc").isNull(), F.lit("c"))
        .when(F.col("new_doc").isNull(), F.lit("d"))
        .when(~same_value(old_c, new_c), F.lit("u"))
    )
    df = pairs.withColumn("op", computed_once(op)).where(F.col("op").isNotNull())
    old_m = F.transform_values(members(F.col("__ov")), lambda k, v: F.to_json(v))
    new_m = F.transform_values(members(F.col("__nv")), lambda k, v: F.to_json(v))
    is_u = F.col("op") == "u"
    changed = F.map_keys(F.map_filter(new_m, lambda k, v: ~same_value(F.try_element_at(old_m, k), v)))
    df = df.withColumn("__changed", computed_once(F.when(is_u, changed)))
    df = with_member_texts(df.withColumn("__text", F.when(is_u, F.col("new_doc"))), "__text", "__spelt")
    updated = F.map_filter("__spelt", lambda k, v: F.array_contains("__changed", k))
    removed = F.array_sort(F.array_except(F.map_keys(old_m), F.map_keys(new_m)))
    return (
        df.withColumn("updated_fields", F.when(is_u, updated))
        .withColumn("removed_fields", F.when(is_u, removed))
        .drop("__ov", "__nv", "__changed", "__text", "__spelt")
    )


def diff_snapshots(documents: DataFrame, old: int, new: int) -> DataFrame:
    """Inserted, updated and deleted documents between two snapshots."""
    o = documents.where(F.col("snapshot") == old).select("_id", F.col("document").alias("old_doc"))
    n = documents.where(F.col("snapshot") == new).select("_id", F.col("document").alias("new_doc"))
    return _changes(o.join(n, "_id", "full_outer")).select("_id", "op", "updated_fields", "removed_fields")


def topic_name(prefix: str, database: str, collection: str) -> str:
    return ".".join([prefix, database, collection])


def change_key(document_id: Column) -> Column:
    """The key of a document's change messages: generated ids as extended JSON."""
    return F.when(
        document_id.rlike(_HEX_ID),
        F.concat(F.lit('{"id":"{\\"$oid\\": \\"'), document_id, F.lit('\\"}"}')),
    ).otherwise(F.to_json(F.struct(document_id.alias("id"))))


def snapshot_changes(
    documents: DataFrame, prefix: str, database: str, collection: str, snapshot: int = 1
) -> DataFrame:
    """One snapshot-read (``r``) change per document of a snapshot."""
    docs = documents.where(F.col("snapshot") == F.lit(snapshot))
    return docs.select(
        "_id",
        F.lit("r").alias("op"),
        F.col("document").alias("after"),
        epoch_millis(F.col("snapshot_at")).alias("ts_ms"),
        F.lit(topic_name(prefix, database, collection)).alias("topic"),
        change_key(F.col("_id")).alias("key"),
    )


CHANGE_COLUMNS = ("_id", "snapshot", "op", "after", "updated_fields", "removed_fields", "ts_ms", "topic")


def capture_changes(documents: DataFrame, prefix: str, database: str, collection: str) -> DataFrame:
    """Change events for the collection: ``r`` for each document of the first
    snapshot, then ``c``/``u``/``d`` between each pair of consecutive snapshots."""
    topic = F.lit(topic_name(prefix, database, collection))
    first = documents.agg(F.min("snapshot")).scalar()
    reads = documents.where(F.col("snapshot") == first).select(
        "_id",
        "snapshot",
        F.lit("r").alias("op"),
        F.col("document").alias("after"),
        F.lit(None).cast("map<string,string>").alias("updated_fields"),
        F.lit(None).cast("array<string>").alias("removed_fields"),
        epoch_millis(F.col("snapshot_at")).alias("ts_ms"),
        topic.alias("topic"),
    )
    later = _changes(_pairs(documents)).select(
        "_id",
        "snapshot",
        "op",
        F.when(F.col("op") != "d", F.col("new_doc")).alias("after"),
        "updated_fields",
        "removed_fields",
        epoch_millis(F.col("snapshot_at")).alias("ts_ms"),
        topic.alias("topic"),
    )
    return reads.unionByName(later)


def change_messages(
    changes: DataFrame, prefix: str, database: str, collection: str, place: Optional[tuple[Column, Column]] = None
) -> DataFrame:
    """Change rows as messages for the change topic: a JSON envelope body, the
    document key as ordering key and a message id stable across reruns.

    ``source`` says where and when a change happened; its time and, at equal
    times, its snapshot number (``ord``) order the changes of a document, so the
    collection can be rebuilt from the messages in any order of arrival.  ``place``
    gives another time (in microseconds) and number, which then count in the id.
    """
    change_us, number = place or (F.col("ts_ms") * 1000, F.col("snapshot"))
    named = [F.col("topic"), F.col("_id"), F.col("snapshot").cast("string"), F.col("op")]
    if place:
        named += [change_us.cast("string"), number.cast("string")]
    source = F.struct(
        change_us.alias("ts_us"),
        number.alias("ord"),
        F.lit(database).alias("db"),
        F.lit(collection).alias("collection"),
        F.lit(prefix).alias("name"),
        F.when(F.col("op") == "r", F.lit("true")).otherwise(F.lit("false")).alias("snapshot"),
    )
    envelope = F.to_json(
        F.struct(
            "op",
            "after",
            F.when(
                F.col("op") == "u",
                F.struct(
                    object_text(F.col("updated_fields")).alias("updatedFields"),
                    F.col("removed_fields").alias("removedFields"),
                ),
            ).alias("updateDescription"),
            source.alias("source"),
            "ts_ms",
            F.col("topic").alias("ns"),
        )
    )
    return changes.select(
        F.sha2(F.concat_ws(":", *named), 256).alias("message_id"),
        change_key(F.col("_id")).alias("ordering_key"),
        F.encode(envelope, "UTF-8").alias("data"),
        F.timestamp_millis(F.col("ts_ms")).alias("publish_time"),
        "topic",
    )


def deleted_documents(documents: DataFrame) -> DataFrame:
    """Documents present in snapshot s-1 and gone from snapshot s."""
    pairs = _pairs(documents).where(F.col("new_doc").isNull())
    return pairs.select(
        "_id",
        F.col("snapshot").alias("deleted_in"),
        string_at(F.try_parse_json("old_doc"), BRAND_ID).alias("brand_id"),
        F.col("old_inserted").alias("inserted_at"),
        F.floor(
            (F.unix_micros("snapshot_at") - F.unix_micros("old_inserted")) / F.lit(86_400_000_000)
        ).cast("int").alias("age_days"),
    )


def snapshot_summary(documents: DataFrame) -> DataFrame:
    """Per snapshot: documents, brands, inserts/deletes/updates against the
    previous snapshot, and documents written by other writers.

    Each document is parsed once, into its canonical text and brand id; the
    per-snapshot counts and the comparison of consecutive snapshots both read
    that checkpointed projection.
    """
    parsed = documents.select(
        "_id", "snapshot", "message_id", computed_once(F.try_parse_json("document")).alias("v")
    )
    docs = materialized(
        parsed.select(
            "_id",
            "snapshot",
            value_text(F.to_json("v")).alias("canon"),
            string_at(F.col("v"), BRAND_ID).alias("brand_id"),
            F.col("message_id").isNull().alias("no_message"),
        )
    )
    per = docs.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("brand_id").alias("brands"),
        F.count_if("no_message").alias("without_message"),
    )
    first = docs.agg(F.min("snapshot")).scalar()
    cur = docs.select("_id", "snapshot", F.col("canon").alias("new_c"))
    prev = docs.select("_id", (F.col("snapshot") + 1).alias("snapshot"), F.col("canon").alias("old_c"))
    numbers = per.select("snapshot")
    pairs = cur.join(prev, ["_id", "snapshot"], "full_outer").join(F.broadcast(numbers), "snapshot")
    ch = pairs.where(F.col("snapshot") > first).groupBy("snapshot").agg(
        F.count_if(F.col("old_c").isNull()).alias("inserted"),
        F.count_if(F.col("new_c").isNull()).alias("deleted"),
        F.count_if(F.col("old_c").isNotNull() & F.col("new_c").isNotNull() & (F.col("old_c") != F.col("new_c"))).alias("updated"),
    )
    out = per.join(ch, "snapshot", "left")
    zero_if_later = lambda c: F.when(F.col("snapshot") != first, F.coalesce(F.col(c), F.lit(0)))
    return out.select(
        "snapshot",
        "documents",
        "brands",
        zero_if_later("inserted").cast("bigint").alias("inserted"),
        zero_if_later("deleted").cast("bigint").alias("deleted"),
        zero_if_later("updated").cast("bigint").alias("updated"),
        "without_message",
    )


def _children(path: Column, v: Column) -> Column:
    """Child (path, value) pairs of a JSON object or array, as one array."""
    from_object = F.transform(
        F.map_entries(members(v)),
        lambda e: F.struct(
            F.when(path == "", e["key"]).otherwise(F.concat(path, F.lit("."), e["key"])).alias("path"),
            e["value"].alias("v"),
        ),
    )
    from_array = F.transform(
        elements(v), lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("v"))
    )
    return F.when(is_object(v), from_object).when(is_array(v), from_array)


def field_paths(documents: DataFrame) -> DataFrame:
    """Every distinct (document, path, JSON type) of the given documents.

    The walk goes down one nesting level per step, exploding objects and
    arrays in one pass, and stops at the first level with no containers left
    (one small emptiness check per level), however deep.  Each level is
    checkpointed to the session's checkpoint folder, so a step reads only the
    level before it and a lost executor never forces a replay from the top.
    """
    checkpoint_root(documents.sparkSession)
    level = documents.select(
        "_id", F.lit("").alias("path"), F.try_parse_json("document").alias("v")
    ).where(is_object(F.col("v")))
    found = []
    while True:
        kids = (
            level.select("_id", F.explode(_children(F.col("path"), F.col("v"))).alias("c"))
            .select("_id", "c.path", "c.v")
            .withColumn(
                "json_type",
                F.when(is_object(F.col("v")), F.lit("object"))
                .when(is_array(F.col("v")), F.lit("array"))
                .otherwise(json_type(F.col("v"))),
            )
            .checkpoint()
        )
        found.append(kids.select("_id", "path", "json_type"))
        level = kids.where(F.col("json_type").isin("object", "array")).select("_id", "path", "v")
        if level.isEmpty():
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct()


def document_field_profile(documents: DataFrame, snapshot: Optional[int] = None) -> DataFrame:
    """For each field path and JSON type: documents having it and their share."""
    docs = snapshot_of(documents, snapshot)
    total = docs.agg(F.count(F.lit(1))).scalar()
    paths = field_paths(docs)
    return (
        paths.groupBy("path", "json_type")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("present_share", F.col("documents") / total)
    )


# Reference SQL (DuckDB) for documents_per_brand.
DOCUMENTS_PER_BRAND_SQL = """
SELECT snapshot,
       CASE WHEN json_type(document, '$.tailoredBrand.tailoredBrandId') = 'VARCHAR'
            THEN json_extract_string(document, '$.tailoredBrand.tailoredBrandId') END AS brand_id,
       count(*) AS documents, max(inserted_at) AS newest_insert, sum(strlen(document)) AS bytes
FROM brand_documents GROUP BY 1, 2
"""
