"""The connection feed and the drift watch equal their batch results, however messages arrive."""

import tempfile

import pytest
from pyspark.sql import functions as F
from followgraph.operators.users import enrich_users
from followgraph.plans import common, graph, streams
from helpers import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def mixed_log(spark, small):
    """The small log in three files that mix early and late messages."""
    folder = tempfile.mkdtemp(prefix="mixed-log-")
    log = spark.read.parquet(f"{small}/topic_log.parquet")
    for n in range(3):
        log.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == n).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_connection_feed(spark, small, mixed_log):
    t = common.tables(spark, small)
    places = enrich_users(t.accounts, t.cities)
    expected = graph.connection_changes(spark, small)
    for n in ("1", "2"):
        expected = expected.join(places.select(F.col("id").alias(f"user{n}"), F.col("city").alias(f"city{n}"), F.col("state").alias(f"state{n}")), f"user{n}", "left")
    root = tempfile.mkdtemp()
    feed = streams.run_live_connection_feed(spark, mixed_log, small, root, max_files_per_trigger=1)
    assert rows_of(feed.result()) == rows_of(expected.select(*feed.COLUMNS))
    assert feed.feed.changes().where("not shown").count() > 0  # late messages withdrew some rows
    assert feed.admission.waiting.changes().where("data is not null").isEmpty()  # the feed never reads the text
    again = streams.run_live_connection_feed(spark, mixed_log, small, root, max_files_per_trigger=1)
    assert rows_of(again.feed.changes()) == rows_of(feed.feed.changes())
