"""Activity sessions: a user's events belong to one session while each follows the
previous one within a gap.

Sessions are merged as intervals, so the same function sessionizes a whole history
and folds a micro-batch of late or early events into stored sessions: stored sessions
and new events are all intervals ``[start, last]`` with counts, and intervals of one
user that lie within the gap of each other are merged.  The result does not depend
on how the events were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MS = 1_800_000


def event_intervals(events: DataFrame) -> DataFrame:
    """Edge events as one-point intervals: ``user1, start, last, events, follows``."""
    return events.select("user1", F.col("ts").alias("start"), F.col("ts").alias("last"),
                         F.lit(1).cast("long").alias("events"),
                         (F.col("op") == F.lit("follow")).cast("long").alias("follows"))


#: Width of the time buckets in which a user's intervals are merged first.
DEFAULT_BUCKET_MS = 86_400_000


def merge_intervals(intervals: DataFrame, gap_ms: int = SESSION_GAP_MS,
                    bucket_ms: int | None = DEFAULT_BUCKET_MS) -> DataFrame:
    """Merge each user's intervals whose distance is at most ``gap_ms``.

    Sorted by start, an interval opens a new session when it starts more than the gap
    after the latest end seen so far; a running sum of those openings numbers the
    sessions.  Merging is associative, so with ``bucket_ms`` the intervals are first
    merged within (user, time bucket of their start) and the much fewer results are
    then merged per user: a user with a huge number of events is spread over many
    tasks.  Columns: ``user1, start, last, events, follows``.
    """
    if bucket_ms:
        bucket = F.floor(F.col("start") / F.lit(int(bucket_ms)))
        first = _merge_within(intervals.withColumn("_b", bucket), ["user1", "_b"], gap_ms)
        return _merge_within(first.drop("_b"), ["user1"], gap_ms)
    return _merge_within(intervals, ["user1"], gap_ms)


def _merge_within(intervals: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start", "last")
    prev_last = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_last.isNull() | (F.col("start") - prev_last > F.lit(gap_ms)), 1).otherwise(0)
    numbered = intervals.withColumn("_open", opens).withColumn(
        "_session", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("last").alias("last"),
        F.sum("events").cast("long").alias("events"), F.sum("follows").cast("long").alias("follows"),
    ).drop("_session")


def session_rows(merged: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions in reporting form: ``user1, session_start, session_end`` (last event plus
    the gap), ``events, follows``."""
    return merged.select("user1", F.col("start").alias("session_start"),
                         (F.col("last") + F.lit(gap_ms)).alias("session_end"), "events", "follows")


def follow_activity_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of accepted edge events per acting user over a whole history."""
    return session_rows(merge_intervals(event_intervals(events), gap_ms), gap_ms)
