"""Live panels and feeds that every micro-batch brings up to date.

Each panel keeps its own tables (``sources.store``) and adds a batch's share to the rows that the
batch touches, so nothing it holds in memory grows with the stream, and a replayed batch replaces
its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.operators.events import decode_edge_events, decode_user_messages, distinct_messages
from followgraph.operators.messages import archive_rows
from followgraph.operators import sessions as S
from followgraph.operators.validity import classify_edge_events
from followgraph.sources.store import Kept, KeyedTable, write_batch
from followgraph.streaming.consumer import print_rows
from followgraph.streaming.seen import SeenMessages

HOUR_MS = 3_600_000
SESSION_GAP_MS = S.SESSION_GAP_MS


def hourly_follow_counts(messages: DataFrame, lateness_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Follow and unfollow counts per followed user and UTC hour of event time.

    Events arriving more than ``lateness_ms`` after their time are not counted.  That
    depends on each message alone, so the counts are the same however the stream is split.
    Columns: ``window_start, user2, follows, unfollows``.
    """
    ev = decode_edge_events(messages, dedupe=False, with_text=False)
    ev = ev.where(F.col("user2").isNotNull() & F.col("ts").isNotNull()
                  & ((F.unix_millis("arrival") - F.col("ts")) <= F.lit(lateness_ms)))
    return ev.groupBy(F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start"), "user2").agg(
        F.count_if(F.col("op") == F.lit("follow")).alias("follows"),
        F.count_if(F.col("op") == F.lit("unfollow")).alias("unfollows"))


def accepted_edge_events(stream: DataFrame, onboarding: DataFrame) -> DataFrame:
    """Accepted edge events of a stream (a stream-static join with onboarding times)."""
    ev = classify_edge_events(decode_edge_events(stream, dedupe=False), onboarding)
    return ev.where(F.col("reason").isNull()).drop("reason")


class CountPanel:
    """``foreachBatch`` sink that adds each batch's counts to the stored ones.

    ``count`` turns messages into one row per key; all columns but ``keys`` are added up.  Rows lie
    together by ``split_by``, a time, so a batch reads little but the latest rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType, split_by: str, count: Callable[[DataFrame], DataFrame]):
        self.seen = SeenMessages(spark, f"{root}/seen")
        self.table = KeyedTable(spark, f"{root}/counts", keys, schema, split_by=[split_by])
        self.count, self.kept = count, Kept()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        try:
            messages = self.seen.new_messages(batch, batch_id, self.kept)
            self.update(messages, batch_id)
        finally:
            self.kept.release()

    def update(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Add some messages; returns the rows that they changed."""
        new, keys = self.kept(self.count(messages)), self.table.keys
        touched = self.table.current(before=batch_id, keys=new).join(new.select(*keys), keys, "left_semi")
        counts = [f.name for f in self.table.schema.fields if f.name not in keys]
        total = self.kept(touched.unionByName(new).groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts]))
        self.table.write(total, batch_id)
        return total

    def result(self) -> DataFrame:
        return self.table.current()


class TrendPanel(CountPanel):
    """Hourly follow and unfollow counts per followed user.

    An hour is emitted once messages arrive that are later than its end by ``lateness_ms``; no
    event of it can count after that, if messages arrive in order.  If they do not, the emitted
    rows are corrected.  ``finish`` also emits the hours still open.
    """

    HOURS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("emitted", T.BooleanType())])
    COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("user2", T.LongType()),
                           T.StructField("follows", T.LongType()), T.StructField("unfollows", T.LongType())])
    CLOCK = T.StructType([T.StructField("clock", T.IntegerType()), T.StructField("latest", T.LongType()), T.StructField("batch", T.LongType())])

    def __init__(self, spark: SparkSession, root: str, lateness_ms: int = 2 * HOUR_MS):
        super().__init__(spark, root, ["window_start", "user2"], self.COUNTS, "window_start", lambda m: hourly_follow_counts(m, lateness_ms))
        self.lateness_ms = lateness_ms
        self.hours = KeyedTable(spark, f"{root}/hours", ["window_start"], self.HOURS)
        self.clock = KeyedTable(spark, f"{root}/clock", ["clock"], self.CLOCK, parts=1)
        self.emitted = KeyedTable(spark, f"{root}/emitted", ["window_start", "user2"], self.COUNTS, split_by=["window_start"])

    def update(self, messages: DataFrame, batch_id: int) -> DataFrame:
        total = super().update(messages, batch_id)
        before = self.clock.current(before=batch_id).select("latest")
        now = messages.select(F.unix_millis("timestamp").alias("latest")).unionByName(before).agg(F.max("latest").alias("latest"))
        self.clock.write(now.select(F.lit(0).alias("clock"), "latest", F.lit(batch_id).cast("long").alias("batch")), batch_id)
        latest = self.clock.current(before=batch_id + 1).first().latest

        known = self.hours.current(before=batch_id)  # one row an hour
        hours = total.select("window_start").distinct().join(known, "window_start", "full")
        over = F.unix_millis("window_start") + F.lit(HOUR_MS + self.lateness_ms) < F.lit(latest)
        hours = self.kept(hours.select("window_start", F.coalesce("emitted", F.lit(False)).alias("_was"), over.alias("emitted")))
        self.hours.write(hours.where(~F.col("_was")), batch_id)
        closing = hours.where(F.col("emitted") & ~F.col("_was"))
        corrected = total.join(hours.where("_was"), "window_start", "left_semi")
        self.emitted.write(self._rows(closing, batch_id + 1).unionByName(corrected), 2 * batch_id)
        return total

    def _rows(self, hours: DataFrame, before: int | None) -> DataFrame:
        return self.table.current(before, keys=hours).join(hours, "window_start", "left_semi")

    def finish(self) -> None:
        """Emit the hours still open with their counts so far; a resumed run completes them."""
        if clock := self.clock.current().first():
            self.emitted.write(self._rows(self.hours.current().where("not emitted"), None), 2 * clock.batch + 1)

    def result(self) -> DataFrame:
        """The emitted rows."""
        return self.emitted.current().select("user2", "window_start", "follows", "unfollows", (F.col("follows") - F.col("unfollows")).alias("net"))


class SessionSink:
    """``foreachBatch`` sink that folds each micro-batch of accepted edge events into the
    stored activity sessions of the users it touches.

    Stored sessions and new events are merged as intervals (``operators.sessions``), so
    late events extend, bridge or precede sessions exactly as in a batch run over the
    whole history.  Sessions replaced by a merge are marked removed in the same batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, gap_ms: int = SESSION_GAP_MS):
        full = T.StructType(list(schema.fields) + [T.StructField("_live", T.BooleanType())])
        self.table = KeyedTable(spark, path, ["user1", "session_start"], full, split_by=["user1"])
        self.gap_ms = gap_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        events = distinct_messages(batch).persist()
        try:
            users = events.select("user1").distinct()
            prior = self.table.current(before=batch_id, keys=users).where(F.col("_live")).join(users, "user1", "left_semi")
            prior_iv = prior.select("user1", F.col("session_start").alias("start"),
                                    (F.col("session_end") - F.lit(self.gap_ms)).alias("last"), "events", "follows")
            merged = S.session_rows(S.merge_intervals(prior_iv.unionByName(S.event_intervals(events)), self.gap_ms),
                                    self.gap_ms)
            fresh = merged.withColumn("_live", F.lit(True))
            stale = (prior.join(merged.select("user1", "session_start"), ["user1", "session_start"], "left_anti")
                          .withColumn("_live", F.lit(False)))
            self.table.write(fresh.unionByName(stale), batch_id)
        finally:
            events.unpersist()

    def result(self) -> DataFrame:
        return self.table.current().where(F.col("_live")).drop("_live")


class EnvelopeDebugSink:
    """``foreachBatch`` sink of the debug job: prints each batch's envelopes, keeps them
    by log position, and archives the decoded user events."""

    SCHEMA = T.StructType([
        T.StructField("key", T.BinaryType()), T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()), T.StructField("value_text", T.StringType())])

    def __init__(self, spark: SparkSession, root: str, show: bool = True):
        self.table = KeyedTable(spark, f"{root}/envelopes", ["topic", "partition", "offset"], self.SCHEMA)
        self.archive_path = f"{root}/archive"
        self.show = show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        msgs = distinct_messages(batch).persist()
        try:
            env = msgs.select("key", "topic", "partition", "offset", "timestamp",
                              F.col("value").cast("string").alias("value_text"))
            if self.show:
                print_rows(env)
            self.table.write(env, batch_id)
            users = decode_user_messages(msgs, dedupe=False).where(F.col("userId").isNotNull())
            write_batch(archive_rows(msgs, dedupe=False).join(
                users.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_semi"),
                self.archive_path, batch_id, ["day", "kind"])
        finally:
            msgs.unpersist()

    def result(self) -> DataFrame:
        return self.table.current().select("key", "topic", "partition", "offset", "timestamp", "value_text")
