"""Streaming jobs: consumers and live dashboards over the topics.

Each job streams the topic log with its own checkpoint under a fresh folder of the
session's work folder, runs until it has caught up, and returns its result table.
The ``run_*`` functions are the long-running entry points: they take the topic, store
and checkpoint locations and a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.operators.messages import topic_throughput as throughput
from followgraph.operators.users import enrich_users
from followgraph.plans.common import materialized, onboarding, tables
from followgraph.plans.users import run_signup_onboarding
from followgraph.schemas import FOLLOW_TOPIC, SIGNUP_TOPIC, UNFOLLOW_TOPIC
from followgraph.session import run_dir
from followgraph.sources.client import JsonLinesClientFactory, write_with_client as deliver
from followgraph.sources.hashes import stored_counters
from followgraph.sources.topics import file_source
from followgraph.streaming import history as H
from followgraph.streaming import live as L
from followgraph.streaming.consumer import EventConsumer
from followgraph.streaming.runner import run_to_end, start_foreach_batch, topic_stream

ALL_TOPICS = (SIGNUP_TOPIC, FOLLOW_TOPIC, UNFOLLOW_TOPIC)


def run_consumer(spark: SparkSession, topic_src: str, tables_dir: str, root: str, topics: tuple[str, ...],
                 counter_mode: str = "walk", checkpoint: str | None = None, trigger: dict | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None, show_counters: bool = False) -> EventConsumer:
    """Entry point of a consumer: stream ``topics`` from ``topic_src`` into the node,
    counter, edge, archive and rejects tables under ``root``, starting from the stores
    in ``tables_dir``; checkpoint at ``checkpoint`` (default ``root/_checkpoint`` and the
    topics).  Consumers of different topics may share ``root``, one after the other.
    With the default ``availableNow`` trigger it returns once caught up."""
    t = tables(spark, tables_dir)
    consumer = EventConsumer(spark, root, t.graph_nodes, t.graph_edges, t.counter_hashes, topics, counter_mode, show_counters)
    stream = topic_stream(spark, topic_src, consumer.source_topics, fmt=fmt, max_files_per_trigger=max_files_per_trigger, dedupe=False)
    query = start_foreach_batch(stream, consumer, checkpoint or f"{root}/_checkpoint-{'+'.join(topics)}", trigger)
    if trigger is None:
        run_to_end(query)
    return consumer


def _run(spark: SparkSession, tables_dir: str, name: str, topics: tuple[str, ...], mode: str = "walk", **kw) -> EventConsumer:
    return run_consumer(spark, tables(spark, tables_dir).path("topic_log"), tables_dir, run_dir(spark, name), topics, mode, **kw)


def follow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of every user named in an accepted follow, after the follow consumer has
    streamed the follow topic."""
    return _run(spark, tables_dir, "follow-stream", (FOLLOW_TOPIC,), "add").counters()


def unfollow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters that the unfollow consumer changed, after streaming the unfollow topic."""
    return _run(spark, tables_dir, "unfollow-stream", (UNFOLLOW_TOPIC,), "subtract").counters()


def shared_store_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter store, one row per key and field, after the follow consumer and then the
    unfollow consumer have worked on it; they also share the edge table."""
    return run_shared_store_consumers(spark, tables(spark, tables_dir).path("topic_log"), tables_dir, run_dir(spark, "shared-store"))


def run_shared_store_consumers(spark: SparkSession, topic_src: str, tables_dir: str, root: str, **kw) -> DataFrame:
    """Entry point of both consumers on the store under ``root``; may be run again."""
    run_consumer(spark, topic_src, tables_dir, root, (FOLLOW_TOPIC,), "add", **kw)
    store = run_consumer(spark, topic_src, tables_dir, root, (UNFOLLOW_TOPIC,), "subtract", **kw).counter_hashes()
    return store.select("key", F.explode("fields").alias("field", "value"))


def onboarding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node table after the onboarding consumer has streamed the signup topic."""
    return _run(spark, tables_dir, "onboarding-stream", (SIGNUP_TOPIC,)).nodes()


def unified_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters after one consumer has applied all three topics (nodes, then counters
    and edges, each step floored at zero)."""
    return _run(spark, tables_dir, "unified-stream", ALL_TOPICS).counters()


def preview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow consumer with each micro-batch's changed counters printed; returns the
    latest of the rows it printed for each user."""
    return _run(spark, tables_dir, "preview-stream", (FOLLOW_TOPIC,), "add", show_counters=True).counters()


def fan_out_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read of the topics feeds the archive, rejects, node, counter and edge sinks; the
    consumer is then started again on the same checkpoint and must not repeat a batch.
    Returns, per sink, its rows and the batch ids it holds."""
    t = tables(spark, tables_dir)
    root = run_dir(spark, "fan-out")
    for _ in range(2):
        consumer = run_consumer(spark, t.path("topic_log"), tables_dir, root, ALL_TOPICS, "walk")
    sinks = {
        "archive": consumer.archive(),
        "rejects": consumer.rejects(),
        "nodes_added": consumer.nodes_added.changes(),
        "counters": consumer.counter_table.changes(),
        "edges": consumer.edge_table.changes(),
    }
    out = None
    for name, df in sinks.items():
        row = df.agg(F.lit(name).alias("sink"), F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("batch_id").alias("batches"), F.max("batch_id").alias("last_batch"))
        out = row if out is None else out.unionByName(row)
    return out


def run_signup_stream(spark: SparkSession, requests_src: str, tables_dir: str, root: str, topic_dst: str,
                      trigger: dict | None = None, fmt: str = "parquet", topic: str = SIGNUP_TOPIC):
    """Entry point of the signup pipeline as a stream: each micro-batch of signup requests
    is admitted against the node table and the active-user set, looked up in the profile
    tables and published on the signup topic (``users.run_signup_onboarding``)."""
    t = tables(spark, tables_dir)
    schema = t.signup_requests.schema
    requests = file_source(spark, spark.readStream.schema(schema), requests_src)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            run_signup_onboarding(spark, batch, t.graph_nodes, t.accounts, t.cities, f"{root}/active_users",
                                  topic_dst, batch_id, topic=topic, fmt=fmt)

    query = start_foreach_batch(requests, handle, f"{root}/_checkpoint", trigger)
    if trigger is None:
        run_to_end(query)
    return query


THROUGHPUT = T.StructType([T.StructField("topic", T.StringType()), T.StructField("minute_start", T.TimestampType()),
                           T.StructField("messages", T.LongType()), T.StructField("bytes", T.LongType()),
                           T.StructField("blank_messages", T.LongType())])
SESSIONS = T.StructType([T.StructField("user1", T.LongType()), T.StructField("session_start", T.LongType()),
                         T.StructField("session_end", T.LongType()), T.StructField("events", T.LongType()),
                         T.StructField("follows", T.LongType())])


def _run_panel(spark: SparkSession, panel, topic_src: str, topics: tuple[str, ...], root: str, trigger: dict | None,
               fmt: str, max_files_per_trigger: int | None = None):
    """Stream topics into a panel that tells repeated deliveries by itself."""
    stream = topic_stream(spark, topic_src, topics, fmt=fmt, max_files_per_trigger=max_files_per_trigger, dedupe=False)
    query = start_foreach_batch(stream, panel, f"{root}/_checkpoint", trigger)
    if trigger is None:
        run_to_end(query)
    return panel


def run_live_follower_trends(spark: SparkSession, topic_src: str, root: str, trigger: dict | None = None,
                             fmt: str = "parquet", max_files_per_trigger: int | None = None) -> L.TrendPanel:
    """Entry point of the live trend panel: hourly follow/unfollow counts per followed
    user, each hour emitted once no more of its events can count.  A run that stops at the end
    of the log also emits the hours still open."""
    panel = _run_panel(spark, L.TrendPanel(spark, root), topic_src, (FOLLOW_TOPIC, UNFOLLOW_TOPIC), root, trigger, fmt, max_files_per_trigger)
    if trigger is None:
        panel.finish()
    return panel


def live_follower_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly follow and unfollow counts per followed user over the whole stream."""
    t = tables(spark, tables_dir)
    return run_live_follower_trends(spark, t.path("topic_log"), run_dir(spark, "live-trends")).result()


def run_topic_throughput(spark: SparkSession, topic_src: str, root: str, trigger: dict | None = None,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None) -> L.CountPanel:
    """Entry point of the load panel: messages and bytes per topic and minute."""
    panel = L.CountPanel(spark, root, ["topic", "minute_start"], THROUGHPUT, "minute_start", throughput)
    return _run_panel(spark, panel, topic_src, ALL_TOPICS, root, trigger, fmt, max_files_per_trigger)


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and blank messages per topic and minute over the whole stream."""
    t = tables(spark, tables_dir)
    return run_topic_throughput(spark, t.path("topic_log"), run_dir(spark, "throughput")).result()


def follow_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of accepted follow activity per user, sessions closed after 30 idle minutes."""
    t = tables(spark, tables_dir)
    root = run_dir(spark, "sessions")
    stream = topic_stream(spark, t.path("topic_log"), (FOLLOW_TOPIC, UNFOLLOW_TOPIC))
    sink = L.SessionSink(spark, f"{root}/sessions", SESSIONS)
    ref = materialized(onboarding(t))
    run_to_end(start_foreach_batch(L.accepted_edge_events(stream, ref), sink, f"{root}/_checkpoint"))
    return sink.result()


def signup_envelope_debug(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Every signup message with its envelope fields, each micro-batch printed; decoded
    events are archived."""
    t = tables(spark, tables_dir)
    root = run_dir(spark, "signup-debug")
    sink = L.EnvelopeDebugSink(spark, root, show)
    stream = topic_stream(spark, t.path("topic_log"), (SIGNUP_TOPIC,))
    run_to_end(start_foreach_batch(stream, sink, f"{root}/_checkpoint"))
    return sink.result()


def write_with_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the counter writes through a connector-less store client (one connection
    per partition, chunked requests) and return what the store received."""
    target = run_dir(spark, "client-store")
    deliver(tables(spark, tables_dir).counter_writes, JsonLinesClientFactory(target), chunk_size=200)
    schema = "write_seq long, userId string, followers string, followings string"
    return spark.read.schema(schema).json(target)



def live_connection_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real connection and disconnection with both users' places."""
    return run_live_connection_feed(spark, tables(spark, tables_dir).path("topic_log"), tables_dir, run_dir(spark, "connection-feed")).result()


def run_live_connection_feed(spark: SparkSession, topic_src: str, tables_dir: str, root: str, trigger: dict | None = None,
                             fmt: str = "parquet", max_files_per_trigger: int | None = None) -> H.ConnectionFeed:
    """Entry point of the connection feed: brought up to date, and corrected where late messages
    alter it, with every micro-batch."""
    t = tables(spark, tables_dir)
    places = enrich_users(t.accounts, t.cities).select(F.col("id").alias("userId"), "city", "state")
    return _run_panel(spark, H.ConnectionFeed(spark, root, t.graph_nodes, places), topic_src, ALL_TOPICS, root, trigger, fmt, max_files_per_trigger)


def counter_drift_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose running counters differ from their degrees in the live follow graph."""
    return run_counter_drift(spark, tables(spark, tables_dir).path("topic_log"), tables_dir, run_dir(spark, "counter-drift")).result()


def run_counter_drift(spark: SparkSession, topic_src: str, tables_dir: str, root: str, trigger: dict | None = None,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None) -> H.CounterDrift:
    """Entry point of the drift watch: flags come and go with every micro-batch."""
    t = tables(spark, tables_dir)
    drift = H.CounterDrift(spark, root, t.graph_nodes, t.graph_edges, stored_counters(t.counter_hashes))
    return _run_panel(spark, drift, topic_src, ALL_TOPICS, root, trigger, fmt, max_files_per_trigger)
