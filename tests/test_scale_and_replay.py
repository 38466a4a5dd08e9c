"""Hot accounts are split, iterations run until they settle, replayed batches publish once."""

import io
from contextlib import contextmanager, redirect_stdout

import numpy as np
import pytest

from followgraph.operators import graph as G
from followgraph.operators import graph_algorithms as GA
from followgraph.operators import sketches as S
from followgraph.operators.events import decode_edge_events
from followgraph.operators.validity import onboarding_times, valid_edge_events
from followgraph.sources.topics import publish_topic

from builders import edge_log, edges, nodes


@contextmanager
def without_broadcasts(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    try:
        yield
    finally:
        for n, value in before.items():
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def plan_of(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def accepted(spark, events):
    users = {u for _, _, a, b, _ in events for u in (a, b)}
    unseen = spark.createDataFrame([], "userId long, ts long")
    return valid_edge_events(decode_edge_events(edge_log(spark, events)), onboarding_times(nodes(spark, [(u, 0) for u in users]), unseen))


def test_events_of_the_most_followed_account_are_spread_by_pair_and_time(spark):
    with without_broadcasts(spark):
        valid = accepted(spark, [(n, "follow", n, 1, n) for n in range(2, 9)])
        plan = plan_of(G.connection_changes(valid))
        assert "hashpartitioning(user1" in plan and "_bucket" in plan.split("hashpartitioning(user1", 1)[1].split(")")[0]
        # the last lookup leaves events spread by follower, so counting by account shuffles partial results
        for grouped in (S.approx_distinct_followers(valid), S.approx_top_followed(valid)):
            assert "Exchange hashpartitioning(user2" in plan_of(grouped).split("partial_", 1)[0].split("\n")[-2]


def test_follower_estimates_for_few_and_many(spark):
    sizes = {1: 1, 2: 2, 3: 3, 4: 40, 5: 3_000}
    rows = [("follow", 100 + n, user) for user, size in sizes.items() for n in range(size)]
    events = spark.createDataFrame(rows + rows[:50], "op string, user1 long, user2 long")
    for row in S.approx_distinct_followers(events).collect():
        assert abs(row.approx_followers - sizes[row.user2]) <= 0.05 * sizes[row.user2]


def test_kept_links_are_not_shuffled_again(spark):
    with without_broadcasts(spark):
        links = GA._kept_by_source(spark.createDataFrame([(n % 5, n) for n in range(50)], "src long, dst long"))
        scores = spark.createDataFrame([(n, 1.0) for n in range(5)], "src long, y double")
        assert plan_of(links.join(scores, "src")).count("ENSURE_REQUIREMENTS") == 1
        links.unpersist()


def test_pagerank_equals_power_iteration(spark):
    links = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (4, 5), (6, 6)]
    walk = np.zeros((6, 6))
    for a, b in links:
        walk[b - 1, a - 1] = 1 / sum(x == a for x, _ in links)
    walk[:, walk.sum(0) == 0] = 1 / 6
    scores = np.full(6, 1 / 6)
    for _ in range(200):
        scores = 0.15 / 6 + 0.85 * walk @ scores
    table = edges(spark, [(a, b, 0) for a, b in links])
    for row in GA.pagerank(table).collect():
        assert row.score == pytest.approx(scores[row.userId - 1], rel=1e-3)
    with pytest.raises(RuntimeError):
        GA.pagerank(table, max_iter=2)


def test_a_long_chain_is_one_community(spark):
    found = GA.connected_components(edges(spark, [(n, n + 1, 0) for n in range(1, 60)])).collect()
    assert len(found) == 60 and {(r.community, r.size) for r in found} == {(1, 60)}


def test_labels_are_worked_out_once_a_round(spark):
    links = edges(spark, [(n, n + 1, 0) for n in range(1, 9)])
    sc = spark.sparkContext
    sc.setJobGroup("communities", "")
    try:
        GA.connected_components(links)
        jobs = sc.statusTracker().getJobIdsForGroup("communities")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 60  # 44; each use of the labels working them out again takes 78


def test_replayed_batch_publishes_each_message_once(spark, tmp_path):
    topic = str(tmp_path / "topic")
    batch = spark.createDataFrame([("a",), ("b",), (None,)], "value string")
    for number in (0, 1, 0):
        publish_topic(batch, topic, topic="user-signups", batch_id=number)
    stored = spark.read.parquet(topic)
    assert stored.count() == 6 and stored.select("partition", "offset").distinct().count() == 6
    # an earlier attempt that stored only a part is completed
    publish_topic(batch.unionByName(spark.createDataFrame([("c",)], "value string")), topic, topic="user-signups", batch_id=1)
    assert sorted(r.v or "" for r in spark.read.parquet(topic).selectExpr("cast(value as string) v").collect()) == ["", "", "a", "a", "b", "b", "c"]
