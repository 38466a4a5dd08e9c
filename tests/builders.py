"""Small input tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from followgraph.schemas import ENVELOPE, GRAPH_EDGE, GRAPH_NODE, KEYED_HASH

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, rows):
    """rows: (topic, partition, offset, payload text or None, arrival epoch ms)."""
    data = [(None, None if p is None else p.encode("utf-8"), t, part, off,
             BASE + dt.timedelta(milliseconds=ms)) for t, part, off, p, ms in rows]
    return spark.createDataFrame(data, ENVELOPE)


def edge_log(spark, events, arrival_ms=0):
    """events: (seq, op, user1, user2, ts) -> envelopes on the follow/unfollow topics."""
    rows = []
    for seq, op, u1, u2, ts in events:
        topic = "user-follow" if op == "follow" else "user-unfollow"
        rows.append((topic, 0, seq, f"{u1}|{u2}|{ts}", arrival_ms + seq))
    return envelopes(spark, rows)


def nodes(spark, rows):
    """rows: (userId, ts) -> graph nodes with the active label."""
    data = [(u, 1, 30, "Male", "A", "S", ts, True, ["ActiveUsers"]) for u, ts in rows]
    return spark.createDataFrame(data, GRAPH_NODE)


def edges(spark, rows):
    return spark.createDataFrame(rows, GRAPH_EDGE)


def hashes(spark, rows):
    """rows: (key, {field: text})."""
    return spark.createDataFrame(rows, KEYED_HASH)


def stats(spark, rows):
    schema = T.StructType([T.StructField("userId", T.LongType()), T.StructField("followers", T.LongType()),
                           T.StructField("followings", T.LongType())])
    return spark.createDataFrame(rows, schema)
