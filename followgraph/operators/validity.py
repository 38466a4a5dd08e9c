"""Which edge events the platform accepts.

An edge event is accepted when it decodes, is not self-directed, and both users were
onboarded at or before the event's time.  A user's onboarding time is the earliest
known time among the graph store's node rows and the signup topic's user events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.timefmt import timestamp_utc_day
from followgraph.operators.events import POSITION, decode_edge_events, decode_user_messages, is_blank

REASONS = ("undecodable", "self", "not_onboarded")


def onboarding_times(nodes: DataFrame, user_events: DataFrame) -> DataFrame:
    """One row per user known to the node table or the signup topic.

    Columns: ``userId, onboarded_ts`` (least non-null ``ts``; null when none is known,
    in which case the user counts as not onboarded).
    """
    known = nodes.select("userId", "ts").unionByName(user_events.select("userId", "ts"))
    return known.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.min("ts").alias("onboarded_ts"))


def classify_edge_events(events: DataFrame, onboarding: DataFrame, with_awaited: bool = False) -> DataFrame:
    """Decoded edge events with a ``reason`` column: null when accepted, else the first
    of ``undecodable``, ``self``, ``not_onboarded`` that applies.  With ``with_awaited``, also
    ``awaited``: for the last reason, a user who was not onboarded at that time.

    The two lookups are equi-joins on the user id.  The most followed account makes the
    ``user2`` side skewed, so that join comes first: adaptive execution may then split its
    partitions, and the result leaves spread by ``user1``, never gathered by followed
    account.  The joins turn into broadcasts when the onboarding table is small at run time.
    """
    o1 = onboarding.select(F.col("userId").alias("_u1"), F.col("onboarded_ts").alias("_o1"))
    o2 = onboarding.select(F.col("userId").alias("_u2"), F.col("onboarded_ts").alias("_o2"))
    joined = (events.join(o2, events["user2"] == o2["_u2"], "left")
                    .join(o1, events["user1"] == o1["_u1"], "left"))
    undecodable = F.col("user1").isNull() | F.col("user2").isNull() | F.col("ts").isNull()
    follower, followed = (F.coalesce(F.col(time) <= F.col("ts"), F.lit(False)) for time in ("_o1", "_o2"))
    reason = (F.when(undecodable, F.lit("undecodable"))
                .when(F.col("user1") == F.col("user2"), F.lit("self"))
                .when(~(follower & followed), F.lit("not_onboarded")))
    out = joined.withColumn("reason", reason)
    if with_awaited:
        out = out.withColumn("awaited", F.when(F.col("reason") == F.lit("not_onboarded"), F.when(followed, F.col("user1")).otherwise(F.col("user2"))))
    return out.drop("_u1", "_o1", "_u2", "_o2")


def valid_edge_events(events: DataFrame, onboarding: DataFrame) -> DataFrame:
    """The accepted edge events, unchanged, repeats included."""
    return classify_edge_events(events, onboarding).where(F.col("reason").isNull()).drop("reason")


def edge_event_rejects(events: DataFrame, onboarding: DataFrame) -> DataFrame:
    """The dropped edge events with their reason, for the rejects table."""
    return classify_edge_events(events, onboarding).where(F.col("reason").isNotNull())


def reject_report(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Unusable messages per topic, UTC day of arrival and reason.

    Reasons: ``blank`` (null or empty value); ``no_user`` for signups without a user
    id; ``undecodable``, ``self`` and ``not_onboarded`` for edge messages.  Columns:
    ``topic, day, reason, messages``.
    """
    blank = (log.where(is_blank(F.col("value").cast("string")))
                .select(*POSITION, "timestamp").distinct()
                .select("topic", "timestamp", F.lit("blank").alias("reason")))
    users = decode_user_messages(log, with_text=False)
    no_user = users.where(F.col("userId").isNull()).select(
        "topic", F.col("arrival").alias("timestamp"), F.lit("no_user").alias("reason"))
    onboarding = onboarding_times(nodes, users.where(F.col("userId").isNotNull()))
    edges = edge_event_rejects(decode_edge_events(log, with_text=False), onboarding).select(
        "topic", F.col("arrival").alias("timestamp"), "reason")
    rows = blank.unionByName(no_user).unionByName(edges)
    return (rows.groupBy("topic", timestamp_utc_day("timestamp").alias("day"), "reason")
                .agg(F.count(F.lit(1)).alias("messages")))


__all__ = [
    "REASONS",
    "onboarding_times",
    "classify_edge_events",
    "valid_edge_events",
    "edge_event_rejects",
    "reject_report",
]
