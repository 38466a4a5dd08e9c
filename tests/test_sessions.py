"""Activity sessions: bucketed interval merging equals a sequential sessionizer."""

from hypothesis import given, settings, strategies as st

from followgraph.operators.sessions import follow_activity_sessions, merge_intervals, event_intervals, session_rows

GAP = 1_800_000


def sessionize(events):
    out = []
    for user in sorted({e[0] for e in events}):
        times = sorted((ts, op) for u, op, ts in events if u == user)
        cur = None
        for ts, op in times:
            if cur is None or ts - cur[2] > GAP:
                if cur:
                    out.append(tuple(cur))
                cur = [user, ts, ts, 0, 0]
            cur[2] = ts
            cur[3] += 1
            cur[4] += op == "follow"
        out.append(tuple(cur))
    return sorted((u, s, last + GAP, n, f) for u, s, last, n, f in out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["follow", "unfollow"]), st.integers(0, 20_000_000)),
                min_size=1, max_size=40))
def test_bucketed_sessions_equal_sequential(spark, events):
    df = spark.createDataFrame(events, "user1 long, op string, ts long")
    expected = sessionize(events)
    for bucket in (None, 3_000_000, 7_200_000):
        got = session_rows(merge_intervals(event_intervals(df), GAP, bucket), GAP)
        assert sorted(tuple(r) for r in got.collect()) == expected
    assert sorted(tuple(r) for r in follow_activity_sessions(df).collect()) == expected
