"""Approximate answers in bounded memory, for dashboards refreshed often.

Sketches are built per task and merged, so no task holds more than a sketch per key.
Daily HLL sketches are mergeable: a long history can be kept as one stored sketch per
day and re-estimated or unioned without rereading events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.timefmt import utc_day


def approx_distinct_followers(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct followers per followed user, from one HLL sketch each.

    A sketch lists its first few followers and only grows into registers (16 KiB for
    ``lg_config_k=14``, about 0.8% relative standard error) for users with many.
    """
    follows = events.where(F.col("op") == F.lit("follow"))
    return follows.groupBy("user2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user1", lg_config_k)).cast("double").alias("approx_followers"))


def daily_user_sketches(events: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """One mergeable HLL sketch of acting users per UTC day: ``day, sketch``."""
    return events.groupBy(utc_day("ts").alias("day")).agg(
        F.hll_sketch_agg("user1", lg_config_k).alias("sketch"))


def approx_daily_active_users(events: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """Estimated distinct acting users per UTC day, from per-day HLL sketches
    (``lg_config_k=18`` gives about 0.2% relative standard error in a 256 KiB sketch)."""
    return daily_user_sketches(events, lg_config_k).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_active_users"))


def approx_top_followed(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users receiving the most follow events, in one pass over the events.

    Counts per followee are combined map-side (one partial count per followee and task),
    then the top ``k`` is taken per partition and merged; the counts are exact, which is
    within any error allowance.  Columns: ``user2, est_follows``.
    """
    follows = events.where(F.col("op") == F.lit("follow"))
    counts = follows.groupBy("user2").agg(F.count(F.lit(1)).cast("double").alias("est_follows"))
    return counts.orderBy(F.col("est_follows").desc(), F.col("user2").asc()).limit(k)


def approx_quantiles(values: DataFrame, column: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column (rank error about ``1/accuracy`` of the count),
    plus the exact maximum for quantile 1.0.  Columns: ``quantile, <column>``."""
    qs = [q for q in quantiles if q < 1.0]
    agg = values.agg(F.percentile_approx(column, qs, accuracy).alias("_q"), F.max(column).alias("_max"))
    pairs = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].alias("value")) for i, q in enumerate(qs)]
    if any(q >= 1.0 for q in quantiles):
        pairs.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").alias("value")))
    return agg.select(F.inline(F.array(*pairs))).select("quantile", F.col("value").cast("long").alias(column))
