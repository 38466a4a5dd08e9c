"""Clickstream jobs: session summaries, partner carts, traffic mix and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators import clickstream as K
from followgraph.plans.common import tables
from followgraph.session import run_dir


def clickstream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per clickstream session."""
    return K.clickstream_sessions(tables(spark, tables_dir).web_activity)


def partner_daily_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout activity per partner and day."""
    return K.partner_daily_carts(tables(spark, tables_dir).web_activity)


def partner_session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per partner that reach the cart and then the checkout."""
    return K.partner_session_funnel(tables(spark, tables_dir).web_activity)


def platform_page_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per platform and page type."""
    return K.platform_page_mix(tables(spark, tables_dir).web_activity)


def append_clickstream(df: DataFrame, dst: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append the twelve clickstream columns to the wide clickstream table.

    The table has no primary key, so appending the same rows twice stores them twice.
    ``fmt`` and ``options`` name the target store's connector (Parquet by default).
    """
    writer = K.clickstream_rows(df).write.mode("append").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(dst)


def write_clickstream(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Append the clickstream rows to the wide table and return the table as read back."""
    target = dst or run_dir(spark, "clickstream")
    append_clickstream(tables(spark, tables_dir).web_activity, target)
    return spark.read.parquet(target)
