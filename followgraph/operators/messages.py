"""Reports over the raw message log: re-sent messages, lateness and load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.timefmt import timestamp_utc_day
from followgraph.operators.events import POSITION, decode_edge_events, decode_user_messages, distinct_messages, is_blank
from followgraph.schemas import FOLLOW_TOPIC, SIGNUP_TOPIC, UNFOLLOW_TOPIC

ARCHIVE_COLUMNS = ["kind", "topic", "partition", "offset", "arrival", "day", "raw", "user1", "user2", "ts"]


def _non_blank_messages(log: DataFrame) -> DataFrame:
    msgs = distinct_messages(log, ["timestamp", "value"])
    return msgs.where(~is_blank(F.col("value").cast("string")))


def duplicate_message_report(log: DataFrame) -> DataFrame:
    """Messages that producers re-sent: same topic and identical value bytes at two or
    more log positions.  Columns: ``topic, payload, copies, first_arrival,
    last_arrival``.  Groups are counted with map-side partial aggregates, so a message
    re-sent very often does not load one task."""
    groups = _non_blank_messages(log).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", F.col("value").cast("string").alias("payload"), "copies", "first_arrival", "last_arrival")


def drop_resent_messages(log: DataFrame) -> DataFrame:
    """The log with re-sent copies removed: per topic and value, only the message with the
    least arrival (then partition, then offset) stays; null and empty values are each
    their own message.  Columns: ``topic, partition, offset, arrival, value``."""
    msgs = distinct_messages(log, ["timestamp", "value"])
    blank = msgs.where(is_blank(F.col("value").cast("string"))).select(
        *POSITION, F.col("timestamp").alias("arrival"), "value")
    first = F.min(F.struct(F.col("timestamp").alias("arrival"), "partition", "offset")).alias("_first")
    kept = (msgs.where(~is_blank(F.col("value").cast("string")))
                .groupBy("topic", "value").agg(first)
                .select("topic", "_first.partition", "_first.offset", "_first.arrival", "value"))
    return kept.unionByName(blank)


def event_lateness(log: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """How late messages arrive after their event time, per topic and UTC day of arrival.

    Columns: ``topic, day, messages, late_messages`` (lateness above ``late_ms``),
    ``early_messages`` (arrival before the event time) and ``max_lateness_ms``.
    """
    edges = decode_edge_events(log, with_text=False).select("topic", "arrival", "ts")
    users = decode_user_messages(log, with_text=False).where(F.col("userId").isNotNull()).select("topic", "arrival", "ts")
    timed = edges.unionByName(users).where(F.col("ts").isNotNull())
    lateness = F.unix_millis("arrival") - F.col("ts")
    timed = timed.select("topic", timestamp_utc_day("arrival").alias("day"), lateness.alias("_late"))
    return timed.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > F.lit(late_ms)).cast("long").alias("late_messages"),
        F.count_if(F.col("_late") < F.lit(0)).cast("long").alias("early_messages"),
        F.max("_late").alias("max_lateness_ms"))


def throughput_columns(msgs: DataFrame) -> list:
    """Per-message measures of the load panel: one message, its bytes, whether blank."""
    return [
        F.lit(1).alias("_one"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("_bytes"),
        is_blank(F.col("value").cast("string")).cast("int").alias("_blank"),
    ]


def topic_throughput(log: DataFrame) -> DataFrame:
    """Messages, bytes and blank messages per topic and UTC minute of arrival.
    Columns: ``topic, minute_start, messages, bytes, blank_messages``."""
    msgs = distinct_messages(log, ["timestamp", "value"])
    rows = msgs.select("topic", F.date_trunc("minute", "timestamp").alias("minute_start"), *throughput_columns(msgs))
    return rows.groupBy("topic", "minute_start").agg(
        F.sum("_one").cast("long").alias("messages"), F.sum("_bytes").cast("long").alias("bytes"),
        F.sum("_blank").cast("long").alias("blank_messages"))


def archive_rows(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every non-blank message of the three topics with its parsed fields, in the
    archive's shape.  Signups carry their ``userId`` as ``user1`` and no ``user2``."""
    msgs = distinct_messages(log, ["timestamp", "value"]) if dedupe else log
    users = decode_user_messages(msgs, dedupe=False).select(
        *POSITION, "arrival", F.col("raw").alias("data"), F.col("userId").alias("user1"), F.lit(None).cast("long").alias("user2"), "ts")
    return archived(decode_edge_events(msgs, dedupe=False).drop("op").unionByName(users))


def archived(events: DataFrame) -> DataFrame:
    """Decoded messages with their text, ``data``, in the archive's shape."""
    kind = (F.when(F.col("topic") == F.lit(SIGNUP_TOPIC), F.lit("signup"))
              .when(F.col("topic") == F.lit(FOLLOW_TOPIC), F.lit("follow"))
              .when(F.col("topic") == F.lit(UNFOLLOW_TOPIC), F.lit("unfollow")))
    return events.select(kind.alias("kind"), *POSITION, "arrival", timestamp_utc_day("arrival").alias("day"),
                         F.col("data").alias("raw"), "user1", "user2", "ts")
