"""Shared derivations of the jobs: decoded and accepted events, the live graph.

Each job function takes ``(spark, tables_dir)``; these helpers build the frames most
of them start from, lazily, so every job is one Spark plan over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followgraph.operators.events import decode_edge_events, decode_user_events
from followgraph.operators.graph import live_graph
from followgraph.operators.validity import onboarding_times, valid_edge_events
from followgraph.session import apply_job_conf, work_dir
from followgraph.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables of a folder, with the session set up for the jobs."""
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def edge_events(t: Tables) -> DataFrame:
    """Decoded edge events with their payload text."""
    return decode_edge_events(t.topic_log)


def edge_facts(t: Tables) -> DataFrame:
    """Decoded edge events without the payload text, for jobs that only count, validate
    or replay them (the dedupe then shuffles numbers only)."""
    return decode_edge_events(t.topic_log, with_text=False)


def user_events(t: Tables) -> DataFrame:
    return decode_user_events(t.topic_log)


def onboarding(t: Tables) -> DataFrame:
    signups = decode_user_events(t.topic_log, dedupe=False)  # a repeated row alters no least time
    return onboarding_times(t.graph_nodes, signups)


def valid_events(t: Tables, with_text: bool = False) -> DataFrame:
    """Accepted edge events; with ``with_text`` they keep the payload text."""
    return valid_edge_events(edge_events(t) if with_text else edge_facts(t), onboarding(t))


def materialized(df: DataFrame) -> DataFrame:
    """Write a frame that a job reads several times to the shared checkpoint folder and
    read it from there: its lineage is computed once and cut, so a lost executor
    recomputes from the written files instead of from the whole event history."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _shared(t: Tables, key: str, build) -> DataFrame:
    memo = t.__dict__.setdefault("_shared", {})
    if key not in memo:
        memo[key] = materialized(build())
    return memo[key]


def shared_onboarding(t: Tables) -> DataFrame:
    """Onboarding times, materialised once per job (several branches read them)."""
    return _shared(t, "onboarding", lambda: onboarding(t))


def shared_valid_events(t: Tables) -> DataFrame:
    """Accepted edge events without text, materialised once per job.  Jobs that read
    them in several branches (the live graph reads them twice) then decode and
    validate the log once instead of once per branch."""
    return _shared(t, "valid", lambda: valid_edge_events(edge_facts(t), shared_onboarding(t)))


def live_edges(t: Tables) -> DataFrame:
    return live_graph(t.graph_edges, shared_valid_events(t))


def live_edges_materialized(t: Tables) -> DataFrame:
    """The live graph, computed once for jobs that traverse it several times."""
    return materialized(live_edges(t))
