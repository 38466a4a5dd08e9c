"""The follow and the unfollow consumer on one store, and messages that arrive in any order."""

import tempfile

from pyspark.sql import functions as F

from builders import edges, envelopes, hashes, nodes
from followgraph.plans.streams import run_consumer, run_shared_store_consumers
from followgraph.schemas import FOLLOW_TOPIC, UNFOLLOW_TOPIC
from helpers import rows_of

# Made-up users and messages: (topic, partition, offset, payload, arrival in ms).
SIGNUPS = [("user-signups", 0, n, f'{{"userId":{user},"ts":{ts}}}', 900 + n) for n, (user, ts) in enumerate([(8, 50), (9, 400), (9, 60)])]
FOLLOWS = [("user-follow", 0, n, text, n) for n, text in enumerate(["1|7|100", "2|7|110", "1|7|120", "8|7|130", "9|8|140", "7|7|150", "5|7|160", "bad", None])]
UNFOLLOWS = [("user-unfollow", 0, n, text, 50 + n) for n, text in enumerate(["1|7|200", "2|1|210", "9|8|220", "6|1|230"])]


def tables(spark):
    folder = tempfile.mkdtemp(prefix="shared-")
    nodes(spark, [(1, 10), (2, 20), (7, 30)]).write.parquet(f"{folder}/graph_nodes.parquet")
    edges(spark, [(2, 1, 5), (7, 2, 6)]).write.parquet(f"{folder}/graph_edges.parquet")
    stored = [("followstats:7", {"followers": "n/a", "followings": "2", "updatedAt": "5"}), ("followstats:1", {"followings": "-4"}),
              ("session:1", {"x": "y", "z": None}), ("followstats:x", {}), ("followstats:3", {"followers": "9"})]
    hashes(spark, stored).write.parquet(f"{folder}/counter_hashes.parquet")
    return folder


def topic(spark, batches):
    folder = tempfile.mkdtemp(prefix="topic-")
    for batch in batches:
        envelopes(spark, batch).coalesce(1).write.mode("append").parquet(folder)
    return folder


STORE = sorted([("followstats:7", "userId", "7"), ("followstats:7", "followers", "3"), ("followstats:7", "followings", "2"), ("followstats:7", "updatedAt", "5"),
                ("followstats:1", "userId", "1"), ("followstats:1", "followers", "0"), ("followstats:1", "followings", "-2"),
                ("followstats:2", "userId", "2"), ("followstats:2", "followers", "0"), ("followstats:2", "followings", "0"),
                ("followstats:8", "userId", "8"), ("followstats:8", "followers", "0"), ("followstats:8", "followings", "1"),
                ("followstats:9", "userId", "9"), ("followstats:9", "followers", "0"), ("followstats:9", "followings", "0"),
                ("session:1", "x", "y"), ("session:1", "z", None), ("followstats:3", "followers", "9")], key=repr)


def test_any_split_gives_the_same_store(spark):
    folder = tables(spark)
    one = topic(spark, [SIGNUPS + FOLLOWS + UNFOLLOWS])
    split = topic(spark, [UNFOLLOWS, FOLLOWS[:3], FOLLOWS[3:] + SIGNUPS[:1], SIGNUPS[1:]])  # signups after the events that need them
    assert rows_of(run_shared_store_consumers(spark, one, folder, tempfile.mkdtemp())) == STORE
    root = tempfile.mkdtemp()
    for _ in range(2):  # the second run finds nothing new
        assert rows_of(run_shared_store_consumers(spark, split, folder, root, max_files_per_trigger=1)) == STORE
    last = run_consumer(spark, split, folder, root, (UNFOLLOW_TOPIC,), "subtract")
    assert {tuple(r) for r in last.live_edges().collect()} == {(7, 2, 6), (2, 7, 110), (8, 7, 130)}


def test_later_messages_go_on_with_the_shared_counters(spark):
    folder, root = tables(spark), tempfile.mkdtemp()
    src = topic(spark, [SIGNUPS + FOLLOWS + UNFOLLOWS])
    run_shared_store_consumers(spark, src, folder, root)
    envelopes(spark, [("user-follow", 0, 20, "2|7|300", 5000), ("user-unfollow", 0, 20, "8|7|310", 5001)]).write.mode("append").parquet(src)
    store = {(r.key, r.field): r.value for r in run_shared_store_consumers(spark, src, folder, root).collect()}
    assert store["followstats:7", "followers"] == "3" and store["followstats:2", "followings"] == "1" and store["followstats:8", "followings"] == "0"


def test_rejects(spark):
    consumer = run_consumer(spark, topic(spark, [FOLLOWS, SIGNUPS]), tables(spark), tempfile.mkdtemp(), (FOLLOW_TOPIC,), "add", max_files_per_trigger=1)
    assert {(r.offset, r.raw, r.reason) for r in consumer.rejects().collect()} == {
        (5, "7|7|150", "self"), (6, "5|7|160", "not_onboarded"), (7, "bad", "undecodable"), (8, None, "blank")}
    assert {r.offset for r in consumer.archive().select("offset").collect()} >= {0, 1, 2, 3, 4, 5, 6}


def test_the_archive_keeps_texts_and_signups_stay_out_of_the_way(spark):
    unfollows = [("user-unfollow", 0, n, text, n) for n, text in enumerate(["1|7|200", " 2|7|210", "bad", "", "1|7|220|x"])]  # made-up messages
    consumer = run_consumer(spark, topic(spark, [SIGNUPS + unfollows + unfollows[:1]]), tables(spark), tempfile.mkdtemp(), (UNFOLLOW_TOPIC,), "subtract")
    assert sorted((r.offset, r.raw) for r in consumer.archive().collect()) == [(0, "1|7|200"), (1, " 2|7|210"), (2, "bad"), (4, "1|7|220|x")]
    assert {r.topic for r in consumer.seen.table.current().select("topic").collect()} == {UNFOLLOW_TOPIC}  # repeated signups alter nothing
