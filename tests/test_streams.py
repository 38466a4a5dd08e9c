"""Streams give the batch answer for any split into micro-batches, and a restart on the
same checkpoint neither loses nor repeats a batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from followgraph.operators.users import new_user_nodes
from followgraph.operators.events import decode_user_events
from followgraph.plans import common, streams, users
from followgraph.schemas import FOLLOW_TOPIC, SIGNUP_TOPIC, UNFOLLOW_TOPIC

from helpers import rows_of

SPLITS = 4


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split_log(spark, small):
    """The small topic log written as several files in arrival order, one per write."""
    folder = tempfile.mkdtemp(prefix="split-log-")
    log = spark.read.parquet(f"{small}/topic_log.parquet")
    ordered = log.withColumn("_ms", F.unix_millis("timestamp"))
    bounds = ordered.approxQuantile("_ms", [i / SPLITS for i in range(1, SPLITS)], 0.0)
    edges = [None] + bounds + [None]
    for i in reversed(range(SPLITS)):  # the newest messages first: no order of arrival may matter
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_ms") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("_ms") <= F.lit(edges[i + 1]))
        part.drop("_ms").coalesce(1).write.mode("append").parquet(folder)
    return folder


def consume(spark, small, split_log, topics, mode, root=None):
    return streams.run_consumer(spark, split_log, small, root or tempfile.mkdtemp(prefix="consumer-"), topics, mode, max_files_per_trigger=1)


def test_onboarding_stream_equals_batch_and_restarts(spark, small, split_log):
    t = common.tables(spark, small)
    expected = t.graph_nodes.unionByName(new_user_nodes(t.graph_nodes, common.user_events(t)))
    root = tempfile.mkdtemp(prefix="onboarding-")
    first = consume(spark, small, split_log, (SIGNUP_TOPIC,), "walk", root=root)
    batches = first.nodes_added.changes().select("batch_id").distinct().count()
    again = consume(spark, small, split_log, (SIGNUP_TOPIC,), "walk", root=root)
    assert again.nodes_added.changes().select("batch_id").distinct().count() == batches
    assert rows_of(again.nodes()) == rows_of(expected)
    archived = again.archive().groupBy("topic", "partition", "offset").count()
    assert archived.where(F.col("count") > 1).count() == 0


def test_live_trends_equal_batch(spark, small):
    t = common.tables(spark, small)
    got = streams.live_follower_trends(spark, small)
    ev = common.edge_events(t).where(F.col("user2").isNotNull() & F.col("ts").isNotNull()
                                     & ((F.unix_millis("arrival") - F.col("ts")) <= 7_200_000))
    expected = ev.groupBy("user2", F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start")).agg(
        F.count_if(F.col("op") == "follow").alias("follows"), F.count_if(F.col("op") == "unfollow").alias("unfollows")
    ).withColumn("net", F.col("follows") - F.col("unfollows"))
    assert rows_of(got) == rows_of(expected)


def test_sessions_stream_equal_batch(spark, small, split_log):
    from followgraph.operators.sessions import follow_activity_sessions
    from followgraph.streaming import live as L
    from followgraph.streaming.runner import run_to_end, start_foreach_batch, topic_stream
    t = common.tables(spark, small)
    expected = follow_activity_sessions(common.valid_events(t))
    root = tempfile.mkdtemp(prefix="sessions-")
    stream = topic_stream(spark, split_log, (FOLLOW_TOPIC, UNFOLLOW_TOPIC), max_files_per_trigger=1)
    sink = L.SessionSink(spark, f"{root}/sessions", streams.SESSIONS)
    run_to_end(start_foreach_batch(L.accepted_edge_events(stream, common.onboarding(t)), sink, f"{root}/_ck"))
    assert rows_of(sink.result()) == rows_of(expected)


def test_consumer_metrics_and_signup_stream(spark, small, split_log):
    consumer = consume(spark, small, split_log, (SIGNUP_TOPIC, FOLLOW_TOPIC, UNFOLLOW_TOPIC), "walk")
    assert sum(m.get("nodes_created", 0) for m in consumer.metrics) == consumer.nodes_added.current().count()
    created = sum(m.get("edges_created", 0) for m in consumer.metrics)
    assert created >= consumer.edge_table.changes().where("connected").select("user1", "user2").distinct().count() > 0
    t = common.tables(spark, small)
    root = tempfile.mkdtemp(prefix="signup-stream-")
    topic_dir = f"{root}/topic"
    streams.run_signup_stream(spark, t.path("signup_requests"), small, root, topic_dir)
    published = spark.read.parquet(topic_dir)
    messages = published.count()
    admitted = {r.user_id for r in users.admit_new_users(spark, small).collect()}
    assert {r.userId for r in decode_user_events(published).collect()} == admitted
    assert messages == len(admitted)
    # running again on the same checkpoint publishes nothing more
    streams.run_signup_stream(spark, t.path("signup_requests"), small, root, topic_dir)
    assert spark.read.parquet(topic_dir).count() == messages


def test_live_panels_do_not_depend_on_the_split(spark, small, split_log):
    for run, whole in ((streams.run_live_follower_trends, streams.live_follower_trends), (streams.run_topic_throughput, streams.topic_throughput)):
        assert rows_of(run(spark, split_log, tempfile.mkdtemp(prefix="panel-")).result()) == rows_of(whole(spark, small))


def test_stream_reads_files_and_folders_by_path_and_uri(spark, small, split_log):
    from followgraph.sources.topics import read_topic_stream
    expected = spark.read.parquet(f"{small}/topic_log.parquet").count()
    for n, src in enumerate((f"{small}/topic_log.parquet", f"file://{small}/topic_log.parquet", split_log, f"file://{split_log}")):
        read_topic_stream(spark, src).select("topic").writeStream.format("memory").queryName(f"read_{n}").trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"read_{n}").count() == expected
