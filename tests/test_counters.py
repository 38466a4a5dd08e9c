"""Counter operators: the example batch, floors, partial upserts, and the floored replay
against a sequential fold."""

import random

from hypothesis import  strategies as st
from followgraph.operators.events import decode_edge_events

from builders import hashes

THREE_FOLLOWS = [(1, "follow", 1001, 1002, 10), (2, "follow", 1002, 1001, 11), (3, "follow", 1003, 1004, 12)]


def fold(start, events):
    """Sequential replay: one event at a time, floor at zero."""
    fr = {u: max(a, 0) for u, (a, b) in start.items()}
    fg = {u: max(b, 0) for u, (a, b) in start.items()}
    order = sorted(events, key=lambda e: (e[4], 0 if e[1] == "follow" else 1, e[0]))
    for _, op, u1, u2, _ in order:
        d = 1 if op == "follow" else -1
        fg[u1] = max(fg.get(u1, 0) + d, 0)
        fr[u2] = max(fr.get(u2, 0) + d, 0)
    users = set(fr) | set(fg)
    return {u: (fr.get(u, 0), fg.get(u, 0)) for u in users}


event_lists = st.lists(
    st.tuples(st.sampled_from(["follow", "unfollow"]), st.integers(1, 4), st.integers(1, 4), st.integers(0, 400_000)),
    min_size=0, max_size=40)


def test_setting_hash_fields_keeps_the_others(spark):
    from followgraph.sources.hashes import with_fields_set
    schema = "key string, fields map<string,string>"
    store = spark.createDataFrame([("a", {"followers": "1", "updatedAt": "9"}), ("b", {"x": "1"}), ("c", None)], schema)
    fresh = spark.createDataFrame([("a", {"followers": "2"}), ("c", {"followers": "3"}), ("d", {"followers": "4"})], schema)
    assert {r.key: r.fields for r in with_fields_set(store, fresh).collect()} == {
        "a": {"updatedAt": "9", "followers": "2"}, "b": {"x": "1"}, "c": {"followers": "3"}, "d": {"followers": "4"}}
