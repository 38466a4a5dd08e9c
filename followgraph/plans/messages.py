"""Message-log jobs: re-sent messages, lateness, load and the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators import messages as M
from followgraph.plans.common import tables
from followgraph.session import run_dir


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored more than once at different log positions of one topic."""
    return M.duplicate_message_report(tables(spark, tables_dir).topic_log)


def drop_resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log without re-sent copies."""
    return M.drop_resent_messages(tables(spark, tables_dir).topic_log)


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lateness per topic and day."""
    return M.event_lateness(tables(spark, tables_dir).topic_log)


def event_archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable message of the three topics once, with its parsed fields."""
    return M.archive_rows(tables(spark, tables_dir).topic_log)


def run_event_archive_backfill(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Batch entry point: write the archive partitioned by day and kind.

    Partitions are replaced with dynamic overwrite, so rerunning over the same
    messages rewrites the same rows instead of adding copies.  Returns the archive as
    read back.
    """
    target = archive or run_dir(spark, "event-archive")
    rows = event_archive_backfill(spark, tables_dir).hint("rebalance", "day", "kind")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "kind").parquet(target))
    return spark.read.parquet(target).select(*M.ARCHIVE_COLUMNS)
