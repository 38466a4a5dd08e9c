"""Jobs over a few made-up rows whose results can be read off."""

import datetime as dt
import tempfile

import pytest

from builders import BASE, edges, envelopes, hashes, nodes
from followgraph.plans import clickstream, graph, ingest, messages, streams
from followgraph.schemas import CLICKSTREAM, GRAPH_NODE
from followgraph.sources.client import JsonLinesClientFactory, write_with_client

DAY = dt.date(2026, 3, 1)
LOG = [("user-signups", 0, 0, '{"userId":3,"ts":40,"city":"Á"}', 0), ("user-signups", 0, 1, "", 1), ("user-signups", 0, 2, None, 2), ("user-signups", 0, 3, '{"age":3}', 3),
       ("user-follow", 0, 0, "1|2|100", 4), ("user-follow", 0, 1, "1|2", 5), ("user-follow", 0, 2, "3|2|110", 86_400_000), ("user-unfollow", 0, 0, "2|1|120", 7),
       ("user-unfollow", 0, 1, "1|2|3", 8)]
CLICK = ("1", None, "2026-03-01", "agent", "p", "P", None, "s", " Cart ", None, "1,000", "web")


@pytest.fixture(scope="module")
def folder(spark):
    to = tempfile.mkdtemp(prefix="small-")
    log = envelopes(spark, LOG)
    later = nodes(spark, [(2, 50)]).selectExpr("userId", "cityId", "99 age", "gender", "'Later' city", "state", "ts", "isActive", "labels")
    written = {
        "topic_log": log.unionByName(log.where("offset = 0")),
        "graph_nodes": nodes(spark, [(1, 10), (2, 20)]).unionByName(spark.createDataFrame(later.collect(), GRAPH_NODE)),
        "graph_edges": edges(spark, [(1, 2, 9), (1, 2, 5), (2, 1, 30), (2, 1, 500), (2, 7, 1), (1, 1, 3)]),
        "counter_hashes": hashes(spark, [("followstats:2", {"followers": "5"})]),
        "accounts": spark.createDataFrame([(1, 4, 30, "F"), (2, 5, None, None), (3, None, 1, "M")], "id long, city_id int, age int, gender string"),
        "cities": spark.createDataFrame([(4, "Ávila ", None)], "city_id int, city string, state string"),
        "web_activity": spark.createDataFrame([CLICK, CLICK], CLICKSTREAM),
    }
    for name, df in written.items():
        df.write.parquet(f"{to}/{name}.parquet")
    return to


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_graph_query(spark, folder):
    assert rows(graph.graph_sql_query(spark, folder)) == [(1, 3, 3), (2, 2, 5)]  # user 7 has no node
    asked = "SELECT n.userId, COUNT(e.user2) FROM {nodes} n LEFT JOIN {edges} e ON e.user1 = n.userId WHERE n.ts < 50 GROUP BY 1"
    assert rows(graph.graph_sql_query(spark, folder, asked)) == [(1, 3), (2, 3)]


def test_follow_triplets(spark, folder):
    me = (30, "A", "S")
    assert rows(graph.follow_triplets(spark, folder)) == [(1, 1, 3, *me, *me), (1, 2, 5, *me, *me), (2, 1, 30, *me, *me)]


def test_removed_members(spark, folder):
    # only the unfollow of 2 to 1 at 120 is valid, and it comes before the follow at 500
    assert rows(graph.remove_follow_members(spark, folder)) == [(1, 1, 3), (1, 2, 5), (1, 2, 9), (2, 1, 500), (2, 7, 1)]


def test_labelled_nodes(spark, folder):
    node, to = (1, 4, 30, "F", "Ávila ", None, ["X"]), tempfile.mkdtemp() + "/nodes"
    for mode, copies in (("overwrite", 1), ("overwrite", 1), ("append", 2)):
        assert rows(graph.write_labelled_nodes(spark, folder, ("X",), mode, to)) == [node] * copies


def test_clickstream_table(spark, folder):
    to = tempfile.mkdtemp() + "/clicks"
    assert rows(clickstream.write_clickstream(spark, folder, to)) == [CLICK] * 2
    assert rows(clickstream.write_clickstream(spark, folder, to)) == [CLICK] * 4


def test_event_times(spark, folder):
    now = 1_772_719_629_250
    found = {r[:3]: r[3:] for r in rows(ingest.event_time_format(spark, folder, now))}
    assert len(found) == 5 and found["user-follow", 0, 0] == (100, "1970-01-01 00:00:00.100")
    assert found["user-follow", 0, 1] == (now, "2026-03-05 14:07:09.250")
    assert {r.ts_text for r in ingest.event_time_format(spark, folder, now, "yyyy/MM").collect()} == {"1970/01", "2026/03"}


def test_archive(spark, folder):
    to = tempfile.mkdtemp() + "/archive"
    for _ in range(2):
        found = {(r.kind, r.offset): (r.day, r.raw, r.user1, r.user2, r.ts) for r in messages.run_event_archive_backfill(spark, folder, to).collect()}
        assert found == {("signup", 0): (DAY, LOG[0][3], 3, None, 40), ("signup", 3): (DAY, LOG[3][3], None, None, None), ("follow", 0): (DAY, "1|2|100", 1, 2, 100),
                         ("follow", 1): (DAY, "1|2", 1, 2, None), ("follow", 2): (DAY + dt.timedelta(1), "3|2|110", 3, 2, 110),
                         ("unfollow", 0): (DAY, "2|1|120", 2, 1, 120), ("unfollow", 1): (DAY, "1|2|3", 1, 2, 3)}


def test_envelopes_are_shown_whole(spark, folder, capsys):
    found = {(r.offset, r.timestamp, r.value_text) for r in streams.signup_envelope_debug(spark, folder).collect()}
    assert found == {(offset, (BASE + dt.timedelta(milliseconds=ms)).replace(tzinfo=None), text) for topic, _, offset, text, ms in LOG if topic == "user-signups"}
    assert LOG[3][3] in capsys.readouterr().out


def test_printed_counters(spark, folder, capsys):
    assert rows(streams.preview_stream(spark, folder)) == [(1, 0, 1), (2, 7, 0), (3, 0, 1)]
    printed = capsys.readouterr().out.splitlines()
    assert {"userId\tfollowers\tfollowings", "1\t0\t1", "2\t7\t0", "3\t0\t1"} <= set(printed)


def test_fan_out(spark, folder):
    found = {r.sink: r.rows for r in streams.fan_out_restart(spark, folder).collect()}
    assert found["archive"] == 7 and found["nodes_added"] == 1
    assert found["rejects"] == 2 + 1 + 2  # blank, no user, undecodable and too early


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_delivery_to_a_path_or_uri(spark, scheme):
    to = tempfile.mkdtemp()
    write_with_client(spark.range(1000).repartition(3), JsonLinesClientFactory(f"{scheme}{to}/store"), chunk_size=70)
    assert sorted(r.id for r in spark.read.json(f"{to}/store").collect()) == list(range(1000))
