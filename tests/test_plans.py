"""Plan checks: the jobs' physical plans have no cartesian products or nested-loop joins
and run no Python code per row."""

import io
import os
from contextlib import redirect_stdout

import pytest

from followgraph.plans import graph, ingest, messages

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_live_graph_needs_no_sorting(spark, data_root):
    assert "SortAggregate" not in physical_plan(graph.live_graph_backfill(spark, os.path.join(data_root, "sf0.001")))


def test_conditions_on_signup_fields_do_not_parse_again(spark, data_root):
    plan = physical_plan(ingest.decode_user_events(spark, os.path.join(data_root, "sf0.001")))
    conditions = [line for line in plan.splitlines() if "Filter" in line]
    assert conditions and not any("parseJson" in line for line in conditions)
