"""Approximate answers stay within their error allowances of the exact values."""

import os

from pyspark.sql import functions as F

from followgraph.operators import sketches as S
from followgraph.plans import common
from followgraph.sources.hashes import stored_counters
from followgraph.functions.timefmt import utc_day


def test_sketches_within_bounds(spark, data_root):
    t = common.tables(spark, os.path.join(data_root, "sf0.01"))
    ev = common.valid_events(t).cache()
    exact = {r.user2: r.n for r in ev.where("op = 'follow'").groupBy("user2")
             .agg(F.count_distinct("user1").alias("n")).collect()}
    for r in S.approx_distinct_followers(ev).collect():
        assert abs(r.approx_followers - exact[r.user2]) <= 0.05 * exact[r.user2]
    dau = {r.day: r.n for r in ev.groupBy(utc_day("ts").alias("day")).agg(F.count_distinct("user1").alias("n")).collect()}
    for r in S.approx_daily_active_users(ev).collect():
        assert abs(r.approx_active_users - dau[r.day]) <= 0.02 * dau[r.day]
    counts = sorted((r.n for r in ev.where("op = 'follow'").groupBy("user2").agg(F.count("*").alias("n")).collect()),
                    reverse=True)
    top = S.approx_top_followed(ev).collect()
    assert len(top) == min(20, len(counts))
    e = sum(counts)
    kth = counts[min(20, len(counts)) - 1]
    exact_counts = {r.user2: r.n for r in ev.where("op = 'follow'").groupBy("user2").agg(F.count("*").alias("n")).collect()}
    for r in top:
        assert abs(r.est_follows - exact_counts[r.user2]) <= 0.001 * e
        assert exact_counts[r.user2] >= kth - 0.001 * e


def test_quantiles_rank_bounds(spark, data_root):
    t = common.tables(spark, os.path.join(data_root, "sf0.01"))
    stats = stored_counters(t.counter_hashes)
    values = sorted(r.followers for r in stats.collect())
    n = len(values)
    got = {r.quantile: r.followers for r in S.approx_quantiles(stats, "followers", [0.5, 0.9, 0.99, 0.999, 1.0]).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        v = got[q]
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        assert lo <= q * n + 0.001 * n and hi >= q * n - 0.001 * n
