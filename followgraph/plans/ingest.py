"""Ingest jobs: reading the topics, decoding, validation and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import events as E
from followgraph.operators import validity as V
from followgraph.plans.common import edge_events, edge_facts, onboarding, tables, valid_events
from followgraph.sources.topics import publish_topic


def topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the three topics as text with its log position."""
    return E.topic_payloads(tables(spark, tables_dir).topic_log)


def decode_edge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed follow and unfollow events, one per message."""
    return edge_events(tables(spark, tables_dir))


def decode_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user events of the signup topic (payloads without a user id left out)."""
    return E.decode_user_events(tables(spark, tables_dir).topic_log)


def valid_edge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge events the platform accepts."""
    return valid_events(tables(spark, tables_dir), with_text=True)


def edge_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge events the platform drops, with the reason."""
    t = tables(spark, tables_dir)
    return V.edge_event_rejects(edge_events(t), onboarding(t))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages per topic, day and reason."""
    t = tables(spark, tables_dir)
    return V.reject_report(t.topic_log, t.graph_nodes)


def event_time_format(spark: SparkSession, tables_dir: str, now_ms: int = 1_772_719_629_250,
                      pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> DataFrame:
    """Edge events with missing times stamped with a fixed run time, and the time as text."""
    ev = edge_facts(tables(spark, tables_dir))
    return E.with_event_time(ev, now_ms, pattern).select("topic", "partition", "offset", "ts_filled", "ts_text")


def export_edge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted edge events rendered as ``user1|user2|ts`` messages routed to their topic."""
    return E.export_edge_events(valid_events(tables(spark, tables_dir)))


def run_export_edge_events(spark: SparkSession, tables_dir: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Entry point: publish the rendered edge messages, keyless, each to its target topic
    (``dst`` is a broker address for ``fmt="kafka"``, else an envelope folder)."""
    msgs = export_edge_events(spark, tables_dir)
    publish_topic(msgs.select(F.col("message").alias("value"), F.col("target_topic").alias("topic")), dst, fmt=fmt)
    return msgs


def run_valid_edge_events(spark: SparkSession, tables_dir: str, out: str, rejects_out: str) -> DataFrame:
    """Entry point: write the accepted edge events to ``out`` and the dropped ones, with
    their reason, to the rejects table ``rejects_out`` (both overwritten)."""
    t = tables(spark, tables_dir)
    classified = V.classify_edge_events(edge_events(t), onboarding(t))
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(out)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejects_out)
    return spark.read.parquet(out)


def run_decode_user_events(spark: SparkSession, tables_dir: str, out: str, rejects_out: str) -> DataFrame:
    """Entry point: write the decoded user events to ``out`` and the payloads without a
    user id, with their raw text, to the rejects table ``rejects_out``."""
    log = tables(spark, tables_dir).topic_log
    E.decode_user_events(log).write.mode("overwrite").parquet(out)
    E.rejected_user_messages(log).write.mode("overwrite").parquet(rejects_out)
    return spark.read.parquet(out)
