"""Decoding and rendering of topic messages.

Every consumer starts here: messages are identified by their log position
``(topic, partition, offset)``; copies stored at the same position are one message,
while a message re-sent at another offset is a separate message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.functions.parsing import json_user_fields, parsed_json, whole_number
from followgraph.functions.timefmt import DEFAULT_TIME_PATTERN, format_epoch_ms
from followgraph.schemas import EDGE_TOPICS, FOLLOW_TOPIC, SIGNUP_TOPIC, UNFOLLOW_TOPIC, USER_EVENT_FIELDS
from followgraph.sources.topics import payload_text

POSITION = ["topic", "partition", "offset"]


def distinct_messages(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log position, with the position and ``columns`` (default: all).

    Rows stored twice at one position are identical copies, so a plain ``distinct``
    over the projected columns is exact.  It groups in a hash aggregate (with a
    map-side partial step), whereas keeping the first payload per position would need
    a sort-based aggregate for the binary value.
    """
    cols = list(POSITION) + [c for c in (columns if columns is not None else log.columns) if c not in POSITION]
    return log.select(*cols).distinct()


def is_blank(text: Column | str) -> Column:
    """True for a null or empty payload (no trimming)."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | (c == F.lit(""))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose payload or key column is null or empty."""
    return df.where(~is_blank(column))


def topic_payloads(log: DataFrame) -> DataFrame:
    """Messages of every topic as text payloads with their log positions.

    Columns: ``topic, partition, offset, arrival, payload``.  Nothing is parsed or
    filtered; a null value gives a null payload.
    """
    return distinct_messages(log, ["timestamp", "value"]).select(
        *POSITION, F.col("timestamp").alias("arrival"), payload_text("value").alias("payload"))


def op_of_topic(topic: Column | str = "topic") -> Column:
    """``follow`` or ``unfollow`` from the topic an edge message came on."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t == F.lit(FOLLOW_TOPIC), F.lit("follow")).when(t == F.lit(UNFOLLOW_TOPIC), F.lit("unfollow"))


def decode_edge_payload(data: Column | str) -> list[Column]:
    """``user1, user2, ts`` from a ``user1|user2|ts`` payload.

    The text is split at every pipe; each of the first three parts must spell a whole
    number (blanks around it allowed), else it is null.  Missing parts are null and
    parts after the third are ignored.
    """
    d = F.col(data) if isinstance(data, str) else data
    parts = F.split(d, r"\|", -1)
    return [whole_number(F.get(parts, i)).alias(name) for i, name in enumerate(["user1", "user2", "ts"])]


def _plain_text() -> Column:
    """The payload as producers write it: null unless all three numbers are known."""
    return F.concat(F.col("user1").cast("string"), F.lit("|"), F.col("user2").cast("string"), F.lit("|"), F.col("ts").cast("string"))


def without_plain_text(events: DataFrame) -> DataFrame:
    """Decoded edge events whose ``data`` is null where the decoded numbers tell the text, which is
    nearly everywhere, so that they take less room.  ``with_plain_text`` undoes this."""
    return events.withColumn("data", F.when(~_plain_text().eqNullSafe(F.col("data")), F.col("data")))


def with_plain_text(events: DataFrame, column: str = "data") -> DataFrame:
    return events.withColumn(column, F.coalesce(column, _plain_text()))


def decode_edge_events(log: DataFrame, dedupe: bool = True, with_text: bool = True, with_blank: bool = False) -> DataFrame:
    """Typed follow and unfollow events, one row per non-blank message (``with_blank``: per message).

    Columns: ``topic, partition, offset, arrival, data, op, user1, user2, ts`` (without
    ``data`` when ``with_text`` is false).  Nothing else is removed: self-follows,
    repeats, unknown users and re-sent messages all stay.

    Copies stored at one position decode to identical rows, so the per-position dedupe
    runs after decoding, over the output columns: without the text it shuffles a few
    numbers per message instead of the payload.  ``dedupe=False`` is for inputs known to
    hold one row per position (a micro-batch already deduplicated).
    """
    edges = log.where(F.col("topic").isin(*EDGE_TOPICS)).select(
        *POSITION, F.col("timestamp").alias("arrival"), payload_text("value").alias("data"))
    if not with_blank:
        edges = edges.where(~is_blank("data"))
    out = edges.select(*POSITION, "arrival", "data", op_of_topic().alias("op"), *decode_edge_payload("data"))
    if not with_text:
        out = out.drop("data")
    return out.distinct() if dedupe else out


def decode_user_messages(log: DataFrame, dedupe: bool = True, with_text: bool = True) -> DataFrame:
    """Every non-blank signup message with its decoded user-event fields and raw text.

    Columns: ``topic, partition, offset, arrival, raw`` (unless ``with_text`` is false)
    and the eight user-event fields.  Rows whose ``userId`` is null are rejects (see
    ``decode_user_events``).  As for edge events, the dedupe runs after decoding.
    """
    users = log.where(F.col("topic") == F.lit(SIGNUP_TOPIC)).select(
        *POSITION, F.col("timestamp").alias("arrival"), payload_text("value").alias("raw"))
    # exploded, since Spark would parse anew for every condition on a field that comes later
    users = users.where(~is_blank("raw")).select("*", F.explode(F.array(parsed_json("raw"))).alias("_doc"))
    out = users.select(*POSITION, "arrival", "raw", *json_user_fields("raw", "_doc"))
    if not with_text:
        out = out.drop("raw")
    return out.distinct() if dedupe else out


def decode_user_events(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed user events from the signup topic; payloads without a user id are left out.

    Columns: ``partition, offset, arrival`` and the eight user-event fields.
    """
    msgs = decode_user_messages(log, dedupe, with_text=False)
    return msgs.where(F.col("userId").isNotNull()).select(
        "partition", "offset", "arrival", *[n for n, _ in USER_EVENT_FIELDS])


def rejected_user_messages(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Signup payloads without a user id, with their raw text, for the rejects table."""
    msgs = decode_user_messages(log, dedupe)
    return msgs.where(F.col("userId").isNull()).select(
        *POSITION, "arrival", "raw", F.lit("no_user").alias("reason"))


def event_order(*, ts: str = "ts", op: str = "op", partition: str = "partition", offset: str = "offset") -> list[Column]:
    """The event order of edge events: time, then follows before unfollows (as the
    producer emits them within one tick), then log position."""
    op_rank = F.when(F.col(op) == F.lit("unfollow"), F.lit(1)).otherwise(F.lit(0))
    return [F.col(ts), op_rank, F.col(partition), F.col(offset)]


def export_edge_events(events: DataFrame) -> DataFrame:
    """Edge events rendered back into ``user1|user2|ts`` messages, routed by op.

    Columns: ``topic, partition, offset, target_topic, message``.  Numbers are written
    in plain decimal digits, so decoding a message gives back the event.
    """
    target = F.when(F.col("op") == F.lit("follow"), F.lit(FOLLOW_TOPIC)).otherwise(F.lit(UNFOLLOW_TOPIC))
    message = F.concat(F.col("user1").cast("string"), F.lit("|"), F.col("user2").cast("string"),
                       F.lit("|"), F.col("ts").cast("string"))
    return events.select(*POSITION, target.alias("target_topic"), message.alias("message"))


def export_user_events(users: DataFrame) -> DataFrame:
    """User records rendered as user-event JSON messages (null fields left out).

    Columns: ``userId, value``.  ``to_json`` writes numbers as JSON numbers, booleans
    as JSON booleans and escapes text, so parsing ``value`` gives the record back.
    """
    fields = [F.col(n) for n, _ in USER_EVENT_FIELDS]
    return users.select("userId", F.to_json(F.struct(*fields)).alias("value"))


def with_event_time(events: DataFrame, now_ms: int, pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """Stamp events that lack a time with the run's time and add the time as text.

    Columns added: ``ts_filled`` (``ts`` or ``now_ms``) and ``ts_text`` (UTC, in
    ``pattern``).  Rows are neither added nor removed.
    """
    filled = F.coalesce(F.col("ts"), F.lit(int(now_ms)).cast("bigint"))
    return events.withColumn("ts_filled", filled).withColumn("ts_text", format_epoch_ms("ts_filled", pattern))
