"""Graph upkeep: the edge-history case, replay against a sequential model, admissions,
edge inserts and deletes, node dedupe and integrity counts."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from followgraph.operators import analytics as A
from followgraph.operators import graph as G
from followgraph.operators import graph_algorithms as GA
from followgraph.operators.events import decode_edge_events
from followgraph.operators.validity import onboarding_times, valid_edge_events

from builders import edge_log, edges, nodes

EDGE_HISTORY = [(1, "follow", 1, 2, 10), (2, "follow", 1, 2, 20), (3, "unfollow", 1, 2, 30), (4, "follow", 1, 2, 40),
      (5, "follow", 1, 2, 50), (6, "unfollow", 2, 3, 60), (7, "follow", 3, 3, 70), (8, "follow", 1, 4, 80),
      (9, "follow", 2, 3, 90)]


def history_valid(spark):
    ev = decode_edge_events(edge_log(spark, EDGE_HISTORY))
    nd = nodes(spark, [(1, 0), (2, 0), (3, 0), (4, 100)])
    empty = ev.sparkSession.createDataFrame([], "userId long, ts long")
    return valid_edge_events(ev, onboarding_times(nd, empty)), nd


def test_history_case(spark):
    valid, nd = history_valid(spark)
    assert sorted(r.offset for r in valid.collect()) == [1, 2, 3, 4, 5, 6, 9]
    kept = sorted(r.offset for r in G.connection_changes(valid).collect())
    assert kept == [1, 3, 4, 9]
    live = {(r.user1, r.user2): r.since_ts for r in G.live_graph(None, valid).collect()}
    assert live == {(1, 2): 40, (2, 3): 90}
    users = onboarding_times(nd, spark.createDataFrame([], "userId long, ts long"))
    card = {r.userId: (r.followers, r.followings, r.follower_ratio, r.followers_rank)
            for r in A.user_scorecard(users, G.live_graph(None, valid)).collect()}
    assert card == {1: (0, 1, 0.0, 3), 2: (1, 1, 1.0, 1), 3: (1, 0, None, 1), 4: (0, 0, None, 3)}


def replay(start, events):
    """Sequential model of the graph: pair -> since, one event at a time."""
    live = dict(start)
    for _, op, u1, u2, ts in sorted(events, key=lambda e: (e[4], 0 if e[1] == "follow" else 1, e[0])):
        if op == "follow" and (u1, u2) not in live:
            live[(u1, u2)] = ts
        elif op == "unfollow":
            live.pop((u1, u2), None)
    return live


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["follow", "unfollow"]), st.integers(1, 3), st.integers(1, 3),
                          st.integers(0, 300_000)), max_size=30),
       st.dictionaries(st.tuples(st.integers(1, 3), st.integers(1, 3)), st.integers(-5, 5), max_size=3))
def test_live_graph_equals_replay(spark, raw, start):
    events = [(i, op, a, b, ts) for i, (op, a, b, ts) in enumerate(raw) if a != b]
    start = {k: v for k, v in start.items() if k[0] != k[1]}
    schema = "topic string, partition int, offset long, op string, user1 long, user2 long, ts long"
    ev = spark.createDataFrame([("t", 0, s, o, a, b, t) for s, o, a, b, t in events], schema)
    st_edges = edges(spark, [(a, b, s) for (a, b), s in start.items()] + [(a, b, s + 1) for (a, b), s in start.items()])
    got = {(r.user1, r.user2): r.since_ts for r in G.live_graph(st_edges, ev, bucket_ms=40_000).collect()}
    assert got == replay(start, events)
    # the same events delivered twice give the same graph
    twice = G.live_graph(st_edges, ev.unionByName(ev), bucket_ms=40_000)
    assert {(r.user1, r.user2): r.since_ts for r in twice.collect()} == got
    # kept changes alternate per pair, starting with a follow from an empty graph
    changes = G.connection_changes(ev, bucket_ms=40_000).collect()
    per_pair = {}
    for r in sorted(changes, key=lambda r: (r.ts, 0 if r.op == "follow" else 1, r.offset)):
        per_pair.setdefault((r.user1, r.user2), []).append(r.op)
    for ops in per_pair.values():
        assert ops == ["follow", "unfollow"] * (len(ops) // 2) + (["follow"] if len(ops) % 2 else [])


def test_admissions_and_edge_upkeep(spark):
    valid, nd = history_valid(spark)
    stored = edges(spark, [(1, 2, 5), (1, 2, 6), (3, 2, 7), (2, 1, 8)])
    follows = valid.where(F.col("op") == "follow")
    admitted = {(r.user1, r.user2): r.offset for r in G.admit_new_follows(follows, stored).collect()}
    assert admitted == {(2, 3): 9}
    unf = valid.where(F.col("op") == "unfollow")
    acc = {r.offset: r.accepted for r in G.admit_unfollows(unf, stored).collect()}
    assert acc == {3: True, 6: False}
    after = sorted(tuple(r) for r in G.delete_follow_edges(stored, unf).collect())
    assert after == [(2, 1, 8), (3, 2, 7)]
    inserted = sorted(tuple(r) for r in G.insert_follow_edges(stored, G.admit_new_follows(follows, stored), nd).collect())
    assert inserted == [(1, 2, 5), (1, 2, 6), (2, 1, 8), (2, 3, 90), (3, 2, 7)]


def test_first_follows_without_positions_need_no_sort(spark):
    follows = decode_edge_events(edge_log(spark, [(0, "follow", 1, 2, 90), (1, "follow", 1, 2, 80), (2, "follow", 2, 1, 70), (3, "follow", 3, 1, 60)]))
    admitted = G.admit_new_follows(follows, edges(spark, [(2, 1, 5)]), with_position=False)
    assert sorted(tuple(r) for r in admitted.select("user1", "user2", "ts").collect()) == [(1, 2, 80), (3, 1, 60)]
    assert "SortAggregate" not in admitted._jdf.queryExecution().executedPlan().toString()


def test_node_dedupe_and_integrity(spark):
    nd = nodes(spark, [(1, 5), (1, 3), (1, 3), (2, 9)])
    assert {(r.userId, r.ts) for r in G.dedupe_graph_nodes(nd).collect()} == {(1, 3), (2, 9)}
    ed = edges(spark, [(1, 1, 1), (1, 2, 1), (1, 2, 2), (1, 2, 2), (2, 7, 1)])
    got = {r.check: r.rows for r in G.graph_integrity_report(nd, ed).collect()}
    assert got == {"self_edge": 1, "dangling_edge": 1, "parallel_pair": 1, "repeated_edge_row": 1, "duplicate_node": 1}


def test_graph_algorithms_small(spark):
    ed = edges(spark, [(1, 2, 0), (2, 3, 0), (3, 1, 0), (3, 4, 0), (5, 6, 0), (2, 1, 0)])
    tri = {r.userId: r.triangles for r in GA.triangle_counts(ed).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}
    cc = {r.userId: (r.community, r.size) for r in GA.connected_components(ed).collect()}
    assert cc == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 2), 6: (5, 2)}
    pr = {r.userId: r.score for r in GA.pagerank(ed, tol=1e-9).collect()}
    assert abs(sum(pr.values()) - 1) < 1e-9 and all(v > 0 for v in pr.values())
    sug = {(r.userId, r.position): (r.suggested, r.score) for r in GA.follow_suggestions(ed).collect()}
    assert sug[(1, 1)] == (3, 1) and sug[(2, 1)] == (4, 1)
    mutual = {(r.user_a, r.user_b) for r in A.mutual_follows(ed).collect()}
    assert mutual == {(1, 2)}


def test_parallel_edges_keep_repeated_follows(spark):
    valid, _ = history_valid(spark)
    got = sorted(tuple(r) for r in G.live_graph(None, valid, parallel=True).collect())
    assert got == [(1, 2, 40), (1, 2, 50), (2, 3, 90)]


def test_edge_changes(spark):
    valid, _ = history_valid(spark)
    start = edges(spark, [(1, 2, 5), (8, 9, 6)])
    got = {(r.user1, r.user2): (r.stored_since, r.since_ts, r.stored, r.connected, r.touched) for r in G.edge_changes(start, valid).collect()}
    assert got == {(1, 2): (5, 40, True, True, True), (2, 3): (None, 90, False, True, True), (8, 9): (6, 6, True, True, False)}
