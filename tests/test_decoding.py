"""Payload decoding: edge messages and JSON user events, bad input included."""

from followgraph.functions.parsing import whole_number
from followgraph.operators.events import (decode_edge_events, decode_user_events, decode_user_messages, export_edge_events,
                                          export_user_events,
                                          with_plain_text, without_plain_text)
from followgraph.sources.hashes import stored_counters

from builders import envelopes, hashes


def test_edge_payloads(spark):
    log = envelopes(spark, [
        ("user-follow", 0, 1, "1|2|30", 5),
        ("user-follow", 0, 2, "1|2|30|x", 5),
        ("user-follow", 0, 3, "1|2", 5),
        ("user-follow", 0, 4, "a|2|30", 5),
        ("user-follow", 0, 5, " 7|8 |9", 5),
        ("user-follow", 0, 6, "1|2|30.5", 5),
        ("user-follow", 0, 7, "", 5),
        ("user-follow", 0, 8, None, 5),
        ("user-follow", 0, 9, "99999999999999999999|2|3", 5),
        ("user-unfollow", 1, 1, "3|4|50", 5),
        ("user-unfollow", 1, 1, "3|4|50", 5),  # the same position delivered twice
        ("user-signups", 0, 1, '{"userId":1}', 5),
    ])
    got = {(r.topic, r.offset): (r.op, r.user1, r.user2, r.ts) for r in decode_edge_events(log).collect()}
    assert got == {
        ("user-follow", 1): ("follow", 1, 2, 30),
        ("user-follow", 2): ("follow", 1, 2, 30),
        ("user-follow", 3): ("follow", 1, 2, None),
        ("user-follow", 4): ("follow", None, 2, 30),
        ("user-follow", 5): ("follow", 7, 8, 9),
        ("user-follow", 6): ("follow", 1, 2, None),
        ("user-follow", 9): ("follow", None, 2, 3),
        ("user-unfollow", 1): ("unfollow", 3, 4, 50),
    }


def test_user_payloads(spark):
    # Made-up signup payloads, some deliberately malformed.
    log = envelopes(spark, [
        ("user-signups", 0, 1, '{"userId":7,"extra":1}', 5),
        ("user-signups", 0, 2, '{bad', 5),
        ("user-signups", 0, 3, '{"userId":"8"}', 5),
        ("user-signups", 0, 4, '{"userId":9,"age":"5","cityId":99999999999,"gender":5,"city":"Zürich","isActive":true}', 5),
        ("user-signups", 0, 5, '{"userId":10} junk', 5),
        ("user-signups", 0, 6, '{"UserId":11}', 5),
        ("user-signups", 0, 7, '{"userId":12,"cityId":-1,"age":-1,"ts":1772324670926,"isActive":true}', 5),
        ("user-signups", 0, 8, '{"userId":13,"city":"Ma', 5),
        ("user-signups", 0, 9, '', 5),
    ])
    got = {r.offset: r for r in decode_user_events(log).collect()}
    assert sorted(got) == [1, 4, 7]
    assert got[1].userId == 7 and got[1].age is None and got[1].isActive is None
    r = got[4]
    assert (r.age, r.cityId, r.gender, r.city, r.isActive) == (None, None, None, "Zürich", True)
    assert (got[7].cityId, got[7].age, got[7].ts) == (-1, -1, 1772324670926)


def test_exports_round_trip(spark):
    log = envelopes(spark, [("user-follow", 0, 1, "10|20|30", 5), ("user-unfollow", 0, 2, "20|10|40", 5)])
    ev = decode_edge_events(log)
    msgs = export_edge_events(ev).collect()
    assert {(m.target_topic, m.message) for m in msgs} == {("user-follow", "10|20|30"), ("user-unfollow", "20|10|40")}
    back = envelopes(spark, [(m.target_topic, 0, i, m.message, 5) for i, m in enumerate(msgs)])
    assert {(r.op, r.user1, r.user2, r.ts) for r in decode_edge_events(back).collect()} == \
        {(r.op, r.user1, r.user2, r.ts) for r in ev.collect()}
    users = decode_user_events(envelopes(spark, [
        ("user-signups", 0, 1, '{"userId":5,"cityId":3,"age":40,"gender":"F\\"x","city":"A","state":null,"ts":9,"isActive":true}', 1)]))
    value = export_user_events(users).collect()[0].value
    again = decode_user_events(envelopes(spark, [("user-signups", 0, 1, value, 1)])).collect()[0]
    assert (again.userId, again.gender, again.state, again.ts) == (5, 'F"x', None, 9)


def test_stored_counters(spark):
    h = hashes(spark, [
        ("followstats:1", {"userId": "1", "followers": "5", "followings": "2"}),
        ("followstats:2", {"followers": " 7 ", "followings": "n/a"}),
        ("followstats:3", {"followers": "-4", "followings": "1.5"}),
        ("followstats:x", {"followers": "1"}),
        ("FollowStats:4", {"followers": "1"}),
        ("followstats:5:old", {"followers": "1"}),
        ("session:9", {}),
        ("followstats:6", {}),
    ])
    got = {r.userId: (r.followers, r.followings) for r in stored_counters(h).collect()}
    assert got == {1: (5, 2), 2: (7, 0), 3: (-4, 0), 6: (0, 0)}


def test_published_positions_unique_across_writes(spark, tmp_path):
    from followgraph.sources.topics import publish_topic
    msgs = spark.createDataFrame([(f"{i}|{i + 1}|{i}",) for i in range(50)], "value string").repartition(3)
    dst = str(tmp_path / "topic")
    publish_topic(msgs, dst, topic="user-follow", batch_id=0)
    publish_topic(msgs, dst, topic="user-follow", batch_id=1)
    log = spark.read.parquet(dst)
    assert log.count() == 100
    assert log.select("topic", "partition", "offset").distinct().count() == 100
    assert decode_edge_events(log).count() == 100


def test_user_payload_must_be_one_whole_object(spark):
    from followgraph.functions.parsing import json_user_fields
    # made-up payloads: whole objects, then texts that only begin with one
    whole = ['{"userId":7}', ' {"userId":7}\n', '\t{"userId":7} ']
    others = ['{"userId":7} {"userId":8}', '{"userId":7} junk}', '{"userId":7},{"userId":8}', '{"userId":7}],[{"userId":8}',
              '{"userId":7}}', '[{"userId":7}]', '{"userId":7', "7", "", None]
    got = spark.createDataFrame([(t,) for t in whole + others], "text string").select(*json_user_fields("text"))
    assert [r.userId for r in got.collect()] == [7] * len(whole) + [None] * len(others)


def test_decoding_takes_no_detours(spark):
    """A payload is not described as a whole for every field, and plain numbers need no pattern."""
    log = envelopes(spark, [("user-signups", 0, 1, '{"userId":1}', 5)])
    plan = decode_user_events(log)._jdf.queryExecution().analyzed().toString()
    assert "schema_of_variant(_doc" not in plan
    assert "cast(try_cast(" in decode_edge_events(log)._jdf.queryExecution().analyzed().toString().replace("CAST", "cast").replace("TRY_", "try_")


def test_texts_that_nearly_are_one_object(spark):
    # made up for the test
    texts = {'{"userId":1}': 1, '{"userId":1}x': None, '{"userId":1}}': None, '{"userId":1} ': 1, ' {"userId":1}': 1, '{"a":{"b":2},"userId":1}': 1,
             '{"gender":"}","userId":1}': 1, '{"gender":"}': None, '[{"userId":1}]': None, '{"userId":1},{"userId":1}': None, '{"userId":"1"}': None, "{}": None, "1": None}
    log = envelopes(spark, [("user-signups", 0, n, text, 5) for n, text in enumerate(texts)])
    assert {r.raw: r.userId for r in decode_user_messages(log).collect()} == texts


def test_numbers_in_odd_spellings(spark):
    texts = {"5": 5, " 5": 5, "5\n": 5, "005": 5, "-0": 0, "+5": None, "5\x01": None, "5.0": None, str(2 ** 63 - 1): 2 ** 63 - 1, str(2 ** 63): None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", whole_number("text").alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts


def test_plain_texts_are_left_out_and_restored(spark):
    texts = ["1|2|3", " 1|2|3", "01|2|3", "1|2|3|4", "1|2", "", None, "-1|2|3"]  # made-up messages
    events = decode_edge_events(envelopes(spark, [("user-follow", 0, n, text, 0) for n, text in enumerate(texts)]), with_blank=True)
    short = without_plain_text(events)
    assert {r.offset for r in short.where("data is null").collect()} == {0, 6, 7}
    assert [r.data for r in with_plain_text(short).orderBy("offset").collect()] == texts
