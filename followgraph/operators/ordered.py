"""Ordered replays that stay parallel when one key is hot.

Several results depend on the order of a key's events: whether a follow connects a
pair depends on the pair's previous event, and a counter floored at zero depends on
the running sum of its user's events.  A window over the whole key would put every
event of the most followed account into one task.  These helpers split each key's
events into time buckets: a window runs inside each (key, bucket), a small per-bucket
summary carries what the bucket hands to the next one, and a second window over the
summaries (one row per non-empty bucket) combines them.  Both steps are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the time buckets that split a key's events, in milliseconds.
DEFAULT_BUCKET_MS = 60_000

_BUCKET = "_bucket"


def _with_bucket(df: DataFrame, keys: list[str], ts_col: str, bucket_ms: int) -> DataFrame:
    """Add the time bucket and spread the rows by key and bucket.  Without that shuffle, rows
    that arrive gathered by a part of the key would stay so, and the buckets would split nothing."""
    return df.withColumn(_BUCKET, F.floor(F.col(ts_col) / F.lit(int(bucket_ms))).cast("long")).repartition(*keys, _BUCKET)


def with_previous_value(df: DataFrame, keys: list[str], order: list[Column], value: str, ts_col: str,
                        default: Column, out: str = "prev", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order``, or
    ``default`` for a key's first row.  ``order`` must start with ``ts_col``."""
    df = _with_bucket(df, keys, ts_col, bucket_ms)
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = (df.withColumn("_prev_in", F.lag(value).over(w_in))
            .withColumn("_bucket_last", F.last(value).over(w_all)))
    buckets = df.groupBy(*keys, _BUCKET).agg(F.first("_bucket_last").alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET)
    buckets = buckets.select(*keys, _BUCKET, F.lag("_last").over(w_b).alias("_prev_bucket"))
    joined = df.join(buckets, [*keys, _BUCKET], "left")
    prev = F.when(F.col("_prev_in").isNotNull(), F.col("_prev_in")) \
            .when(F.col("_prev_bucket").isNotNull(), F.col("_prev_bucket")) \
            .otherwise(default)
    return joined.withColumn(out, prev).drop("_prev_in", "_bucket_last", "_prev_bucket", _BUCKET)


def running_sum_extremes(rows: DataFrame, keys: list[str], order: list[Column], ts_col: str, delta: str,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per key: ``total`` = sum of ``delta`` and ``min_prefix`` = least running sum over
    the key's rows in ``order`` (each prefix ending at a row)."""
    return joined_buckets(bucket_sums(_with_bucket(rows, keys, ts_col, bucket_ms), [*keys, _BUCKET], order, delta), keys, _BUCKET)


def bucket_sums(rows: DataFrame, keys: list[str], order: list[Column], delta: str) -> DataFrame:
    """Per key: ``seg_total`` and ``seg_min``, the sum of ``delta`` and its least running sum.
    ``keys`` include the time bucket."""
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_run", F.sum(delta).over(w_in))
                .groupBy(*keys).agg(F.sum(delta).alias("seg_total"), F.min("_run").alias("seg_min")))


def joined_buckets(buckets: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """``total`` and ``min_prefix`` per key from the sums of its time buckets."""
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    seg = buckets.withColumn("_before", F.coalesce(F.sum("seg_total").over(w_b), F.lit(0)))
    return seg.groupBy(*keys).agg(F.sum("seg_total").alias("total"),
                                  F.min(F.col("_before") + F.col("seg_min")).alias("min_prefix"))
