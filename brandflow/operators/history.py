"""What a collection's change topic says about its past: every document's
versions, the collection at a given moment, a replica that follows the topic,
and the changes that the topic missed.

A change's place is the time it happened, then its position at that time, then
its operation (snapshot read, insert, update, delete).  Messages may arrive in
any order and more than once.  Places and digests decide; document texts are
fetched only for the changes that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import computed_once, value_text
from brandflow.operators.changefeed import OP_RANK, envelopes, op_rank, with_document_key
from brandflow.operators.ordered import previous_in_key, running_in_key
from brandflow.session import materialized

PLACE = ("change_us", "ord", "op_rank")
_HOUR_US = 3_600_000_000


def placed_changes(changes: DataFrame, *more: Column) -> DataFrame:
    """One row per change message with a document: ``message_id``, ``_id``, ``op``, its
    place, and the columns in ``more``, which may use the parsed envelope.  Missing
    times and positions come first."""
    env = with_document_key(envelopes(changes.where(F.octet_length("data") > 0)))
    return env.where(F.col("op").isin(*OP_RANK)).select(
        "message_id",
        "_id",
        "op",
        "change_us",
        F.coalesce("ord", F.lit(-1)).alias("ord"),
        op_rank(F.col("op")).alias("op_rank"),
        *more,
    )


def _with_after(places: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``after``, the document text that each message carries."""
    texts = envelopes(changes.join(places.select("message_id"), "message_id", "left_semi"))
    return places.join(texts.select("message_id", "after"), "message_id")


def last_changes(changes: DataFrame, places: DataFrame) -> DataFrame:
    """The change that comes last for each document, with its ``after`` text."""
    last = places.groupBy("_id").agg(F.max(F.struct(*PLACE, "op", "message_id")).alias("last"))
    return _with_after(last.select("_id", "last.*"), changes)


def document_versions(changes: DataFrame) -> DataFrame:
    """Every version of every captured document with the time for which it held.

    Versions are numbered within a document and run on after a deletion, which only
    ends the version before it.  Equal bodies are one change.  A document with very
    many changes is worked on hour by hour, in many tasks.
    """
    places = placed_changes(changes, F.sha2("data", 256).alias("body"))
    places = places.groupBy("_id", "body").agg(
        F.min("message_id").alias("message_id"), *[F.any_value(c).alias(c) for c in ("op", *PLACE)]
    )
    places = materialized(
        places.withColumn("hour", F.floor(F.coalesce("change_us", F.lit(-1)) / _HOUR_US))
        .withColumn("tie", F.xxhash64("body"))
        .withColumn("is_version", (F.col("op") != "d").cast("long"))
    )
    order = [*PLACE, "tie"]
    numbered = running_in_key(places, ["_id"], "hour", order, "is_version", "sum", "version")
    # The next change is the previous one in the opposite order.
    back = {f"back_{c}": F.bitwise_not(F.coalesce(F.col(c), F.lit(-1))) for c in ("hour", *order)}
    ended = previous_in_key(
        numbered.withColumns(back), ["_id"], "back_hour", [f"back_{c}" for c in order], ["change_us"], "next_"
    )
    return _with_after(ended.where("is_version = 1"), changes).select(
        "_id",
        "version",
        "op",
        F.col("after").alias("document"),
        F.col("change_us").alias("valid_from_us"),
        F.col("next_change_us").alias("valid_to_us"),
    )


def collection_as_of(documents: DataFrame, changes: DataFrame, as_of: Column) -> DataFrame:
    """The collection at a moment: the last snapshot taken by then, and the changes since.

    ``last_op`` and ``changed_us`` tell the change that a document comes from; they are
    null where the snapshot's text stands.
    """
    taken = documents.where(F.col("snapshot_at") <= as_of)
    base = taken.agg(F.max(F.struct("snapshot_at", "snapshot"))).scalar()
    since = F.coalesce(F.unix_micros(base["snapshot_at"]), F.lit(-(2**63)))
    places = placed_changes(changes).where((F.col("change_us") > since) & (F.col("change_us") <= F.unix_micros(as_of)))
    places = materialized(places)
    last = last_changes(changes, places)
    standing = documents.where(F.col("snapshot") == base["snapshot"]).join(places.select("_id"), "_id", "left_anti")
    return standing.select(
        "_id", "document", F.lit(None).cast("string").alias("last_op"), F.lit(None).cast("long").alias("changed_us")
    ).union(last.where("op <> 'd'").select("_id", "after", "op", "change_us"))


REPLICA = "_id string, document string, last_op string, snapshot int, change_us long, ord long, op_rank int"


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """The replica (columns of ``REPLICA``) after further change messages.

    Deleted documents stay as rows without a text, so that an older change that
    arrives late doesn't bring them back.  Changes that were applied before, or
    that are older than what the replica has, leave it as it is.
    """
    places = materialized(placed_changes(changes))
    new = last_changes(changes, places).select(
        "_id", F.when(F.col("op") != "d", F.col("after")).alias("document"), F.col("op").alias("last_op"),
        F.col("ord").cast("int").alias("snapshot"), *PLACE,
    )
    pairs = replica.select(F.struct("*").alias("old")).join(
        new.select(F.struct("*").alias("new")), F.col("old._id") == F.col("new._id"), "full_outer"
    )
    place = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in PLACE])
    newer = F.col("old").isNull() | (F.col("new").isNotNull() & (place("new") > place("old")))
    return pairs.select(F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*")


def _value_digest(text: Column) -> Column:
    """Equal for texts that hold the same JSON value."""
    return F.sha2(value_text(F.to_json(F.try_parse_json(text))), 256)


def capture_gaps(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes between successive snapshots that the change topic never carried.

    A row for each document that a snapshot has, lacks or holds with another value
    than the one before it, unless a change between the two says so.  ``captured``
    counts the document's distinct changes in that time.  Only ids and digests are
    shuffled.
    """
    times = documents.groupBy("snapshot").agg(F.max("snapshot_at").alias("at"))
    # One entry for each snapshot, in order.
    taken = times.agg(F.array_sort(F.collect_list(F.struct("snapshot", F.unix_micros("at").alias("at"))))).scalar()
    first_where = lambda holds: F.get(F.filter("taken", holds), F.lit(0))["snapshot"]
    following = first_where(lambda x: x["snapshot"] > F.col("snapshot"))
    digest = documents.select("_id", "snapshot", taken.alias("taken"), computed_once(_value_digest(F.col("document"))).alias("value"))
    sides = digest.select(
        "_id",
        F.explode(
            F.array(
                F.struct(F.col("snapshot"), F.col("value").alias("new"), F.lit(None).cast("string").alias("old")),
                F.struct(following.alias("snapshot"), F.lit(None).cast("string").alias("new"), F.col("value").alias("old")),
            )
        ).alias("side"),
    ).select("_id", "side.*")
    first = F.get(taken, F.lit(0))["snapshot"]
    pairs = sides.where(F.col("snapshot") > first).groupBy("_id", "snapshot").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    op = F.when(F.col("old").isNull(), "c").when(F.col("new").isNull(), "d").when(F.col("old") != F.col("new"), "u")
    changed = pairs.withColumn("op", op).where("op is not null")

    # The snapshot that was the first to see a change, if there is one before it.
    seen = first_where(lambda x: x["at"] >= F.col("change_us"))
    log = placed_changes(changes, computed_once(_value_digest(F.col("after"))).alias("value"), F.sha2("data", 256).alias("body"))
    log = log.withColumn("taken", taken).withColumn("snapshot", seen).where(F.col("snapshot") > first)
    log = materialized(log.select("_id", "snapshot", "op", "value", "body").distinct())
    key = ["_id", "snapshot"]
    proof = F.when(F.col("op") == "d", "d").otherwise(F.col("value")).alias("proof")
    counts = log.where("op <> 'r'").groupBy(*key).agg(F.count("*").alias("captured"))
    gaps = changed.select(*key, "op", F.when(F.col("op") == "d", "d").otherwise(F.col("new")).alias("proof")).join(
        log.select(*key, proof).distinct(), [*key, "proof"], "left_anti"
    )
    return gaps.join(counts, key, "left").select(*key, "op", F.coalesce("captured", F.lit(0).cast("long")).alias("captured"))


def topic_repairs(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that a collection's topic lacks to lead from each snapshot to the next.

    A snapshot's documents and the changes up to the next one give a view of that
    one.  A row for each document that the view lacks (``c``), has in vain (``d``) or
    holds with another JSON value (``u``), with its text in the snapshot as ``after``.
    A repair happens at ``change_us``, the time of the snapshot, and ``ord`` puts it
    behind all changes of that moment.  Only ids, places and digests are compared.
    """
    digest = lambda text: computed_once(F.coalesce(_value_digest(text), F.sha2(F.coalesce(text, F.lit("")), 256)))
    times = documents.groupBy("snapshot").agg(F.unix_micros(F.max("snapshot_at")).alias("at"))
    # One entry for each snapshot, in order.
    taken = times.agg(F.array_sort(F.collect_list(F.struct("snapshot", "at")))).scalar()
    first_where = lambda holds: F.get(F.filter("taken", holds), F.lit(0))
    no_text, no_change = F.lit(None).cast("string"), F.lit(None).cast("struct<change_us:long,ord:long,op_rank:int,op:string,value:string>")
    held = documents.select("_id", "snapshot", taken.alias("taken"), digest(F.col("document")).alias("value"))
    own = F.struct(F.col("snapshot"), F.col("value").alias("new"), no_text.alias("old"), no_change.alias("last"))
    following = first_where(lambda x: x["snapshot"] > F.col("snapshot"))["snapshot"]
    later = F.struct(following.alias("snapshot"), no_text.alias("new"), F.col("value").alias("old"), no_change.alias("last"))
    sides = held.select("_id", F.explode(F.array(own, later)).alias("side")).select("_id", "side.*")
    log = placed_changes(changes, digest(F.col("after")).alias("value")).withColumn("taken", taken)
    seen = first_where(lambda x: x["at"] >= F.col("change_us"))["snapshot"]
    log = log.select("_id", seen.alias("snapshot"), no_text.alias("new"), no_text.alias("old"), F.struct(*PLACE, "op", "value").alias("last"))
    states = sides.union(log).where(F.col("snapshot") > F.get(taken, F.lit(0))["snapshot"])
    states = states.groupBy("_id", "snapshot").agg(*[F.max(c).alias(c) for c in ("new", "old", "last")])
    view = F.when(F.col("last").isNull(), F.col("old")).when(F.col("last.op") != "d", F.col("last.value"))
    op = F.when(view.isNull(), F.when(F.col("new").isNotNull(), "c")).when(F.col("new").isNull(), "d").when(view != F.col("new"), "u")
    wrong = states.withColumns({"op": op, "taken": taken}).where("op is not null")
    at = first_where(lambda x: x["snapshot"] == F.col("snapshot"))["at"]
    number = F.when(F.col("last.change_us") == F.col("change_us"), F.col("last.ord") + 1).otherwise(F.lit(0)).cast("long")
    wrong = wrong.withColumn("change_us", at).select("_id", "snapshot", "op", "change_us", number.alias("ord"))
    texts = documents.select("_id", "snapshot", F.col("document").alias("after"))
    return wrong.join(texts, ["_id", "snapshot"], "left").select("_id", "snapshot", "op", "after", "change_us", "ord")
