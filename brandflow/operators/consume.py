"""The consumer side of the topic: ack/nack, fan-out to listeners, bounded
redelivery, dead letters, and the relay that republishes transformed bodies."""

from __future__ import annotations

from typing import Callable, Sequence, Union

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import with_json_body
from brandflow.schemas import ERROR_STATUS
from brandflow.functions.text import decode_utf8, upper_text
from brandflow.operators.documents import error_struct
from brandflow.operators.messages import consume_ok, distinct_messages

CONSUME_ERROR = "PUBSUB_CONSUME_ERROR"
CONSUME_STATUS = ERROR_STATUS[CONSUME_ERROR]


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every delivery with its decoded text, body kind and ``ack`` flag."""
    checked = with_json_body(deliveries.withColumn("text", decode_utf8(F.col("data"))))
    return checked.withColumn("ack", consume_ok(F.col("kind")))


def consume_feed(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: ack, and the unchanged decoded payload when acked."""
    return check_deliveries(deliveries).select(
        "message_id", "attempt", "ack", F.when(F.col("ack"), F.col("text")).alias("payload")
    )


def nacked(checked: DataFrame, path: str = "topic_messages") -> DataFrame:
    """Nacked deliveries in the reject layout, labelled PUBSUB_CONSUME_ERROR."""
    return checked.where(~F.col("ack")).select(
        "message_id",
        "data",
        "attempt",
        F.lit(CONSUME_STATUS).alias("status"),
        error_struct(
            F.lit(CONSUME_ERROR),
            F.concat(F.lit("Consumer check failed: body is "), F.col("kind")),
            F.col("publish_time"),
            path,
            F.array(F.col("kind")),
        ).alias("error"),
    )


def fan_out(feed: DataFrame, listeners: Sequence[str]) -> DataFrame:
    """One row per listener and acked delivery: every listener gets every payload."""
    names = F.array(*[F.lit(n) for n in listeners])
    return feed.where(F.col("ack")).select(
        F.explode(names).alias("listener"), "message_id", "attempt", "payload"
    )


def redeliver_nacks(deliveries: DataFrame, max_attempts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Bounded redelivery of nacked messages.

    Returns the per-message summary (``message_id, first_attempt, retries,
    last_attempt``) and the retry table (one row per extra offer with its
    attempt number).  The consumer's check is deterministic, so every round
    fails again; all rounds are generated at once instead of looping.
    """
    checked = check_deliveries(deliveries)
    per_message = checked.groupBy("message_id").agg(
        F.max("attempt").alias("first_attempt"),
        F.bool_or(~F.col("ack")).alias("nacked"),
        F.any_value("data").alias("data"),
        F.any_value("kind").alias("kind"),
        F.min("publish_time").alias("publish_time"),
    )
    failing = per_message.where(F.col("nacked")).withColumn(
        "retries", F.greatest(F.lit(max_attempts) - F.col("first_attempt"), F.lit(0))
    )
    summary = failing.select(
        "message_id",
        "first_attempt",
        "retries",
        (F.col("first_attempt") + F.col("retries")).alias("last_attempt"),
    )
    retries = failing.where(F.col("retries") > 0).select(
        "message_id",
        "data",
        F.explode(F.sequence(F.col("first_attempt") + 1, F.lit(max_attempts))).alias("attempt"),
        "publish_time",
        "kind",
    )
    retries = retries.withColumn("ack", F.lit(False))
    return summary, nacked(retries)


PENDING_RETRY = "message_id string, data binary, publish_time timestamp, attempt int"


def retry_steps(pending: DataFrame, now_us: int, max_attempts: int, delay_seconds: float) -> tuple[DataFrame, DataFrame]:
    """The offers of nacked messages that are due by ``now_us``, and the messages that
    have more to come.

    ``pending`` has the columns of ``PENDING_RETRY``; ``attempt`` is the last one that was
    made.  The first is the publication itself, and each later one follows the one
    before it after a wait that doubles, from ``delay_seconds`` on.
    """
    published = F.unix_micros("publish_time")
    due = [round(delay_seconds * 1_000_000) * (2 ** (n - 1) - 1) for n in range(1, max_attempts + 1)]
    steps = F.array(*[F.struct(F.lit(n).alias("attempt"), (published + wait).alias("due_us")) for n, wait in enumerate(due, 1)])
    timed = pending.withColumn("made", F.size(F.filter(steps, lambda x: x["due_us"] <= now_us)))
    offers = timed.select(
        "message_id", "data", F.explode(F.slice(steps, F.col("attempt") + 1, F.greatest(F.col("made") - F.col("attempt"), F.lit(0)))).alias("step")
    ).select("message_id", "data", "step.attempt", F.timestamp_micros("step.due_us").alias("due_at"))
    waiting = timed.where(F.col("made") < max_attempts)
    return offers, waiting.select("message_id", "data", "publish_time", F.greatest("made", "attempt").alias("attempt"))


def dead_letter(deliveries: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Messages with a failing delivery at or beyond ``max_attempts``."""
    checked = check_deliveries(deliveries)
    return (
        checked.groupBy("message_id")
        .agg(
            F.max("attempt").alias("attempts"),
            F.bool_or(~F.col("ack") & (F.col("attempt") >= max_attempts)).alias("exhausted"),
            F.any_value("data").alias("data"),
            F.min("publish_time").alias("first_published"),
        )
        .where(F.col("exhausted"))
        .select(
            "message_id",
            "attempts",
            "data",
            F.lit(CONSUME_ERROR).alias("error_code"),
            F.lit(CONSUME_STATUS).alias("status"),
            "first_published",
        )
    )


TextFunction = Union[Callable[[Column], Column], Callable[[str], str]]


def as_column_function(fn: TextFunction, vectorized: bool = False) -> Callable[[Column], Column]:
    """Turn a user's text function into a column function.

    A function of Columns runs inside the JVM.  A plain Python ``str -> str``
    function (``vectorized=True``) runs as an Arrow-batched pandas UDF.
    """
    if not vectorized:
        return fn

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))

    return lambda c: apply(c)


def map_payload(messages: DataFrame, fn: TextFunction, vectorized: bool = False) -> DataFrame:
    """Apply a user's text-to-text function to every distinct message body."""
    column_fn = as_column_function(fn, vectorized)
    return distinct_messages(messages).select(
        F.col("message_id").alias("source_message_id"),
        column_fn(decode_utf8(F.col("data"))).alias("body"),
    )


def relay_uppercase(messages: DataFrame) -> DataFrame:
    """Upper-case each distinct message body (text, not checked as JSON)."""
    return map_payload(messages, upper_text)


def relay_id(source_message_id: Column) -> Column:
    """Outbound message id: stable across reruns and unique per source message."""
    return F.sha2(F.concat(F.lit("relay:"), source_message_id), 256)


def to_outbound(relayed: DataFrame) -> DataFrame:
    """Relayed bodies as topic messages; attributes are not carried over."""
    return relayed.select(
        relay_id(F.col("source_message_id")).alias("message_id"),
        F.encode("body", "UTF-8").alias("data"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        F.current_timestamp().alias("publish_time"),
        F.lit(1).alias("attempt"),
        "source_message_id",
    )
