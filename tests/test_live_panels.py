"""Live panels: hours are emitted in time, corrected when needed, and completed by a later run."""

import datetime as dt
import tempfile

from builders import BASE, envelopes
from followgraph.plans.streams import run_live_follower_trends, run_topic_throughput
from followgraph.streaming.live import TrendPanel

H = 3_600_000
START = int(BASE.timestamp() * 1000)


def follow(offset, user2, at, arrival=None, topic="user-follow"):
    """A made-up message about an event at ``at`` ms after the start."""
    return (topic, 0, offset, f"1|{user2}|{START + at}", at if arrival is None else arrival)


def rows(panel):
    return {(r.user2, (r.window_start - BASE.replace(tzinfo=None)) // dt.timedelta(hours=1)): (r.follows, r.unfollows, r.net) for r in panel.result().collect()}


def test_hours_are_emitted_once_they_are_over(spark):
    panel = TrendPanel(spark, tempfile.mkdtemp())
    panel(envelopes(spark, [follow(0, 7, 10), follow(1, 7, 20), follow(0, 7, 30, topic="user-unfollow"), follow(2, 7, 40, arrival=2 * H + 41), follow(3, 8, H)]), 0)
    assert rows(panel) == {}
    panel(envelopes(spark, [follow(4, 9, 3 * H + 1), follow(1, 7, 20)]), 1)  # the second one was delivered before
    assert rows(panel) == {(7, 0): (2, 1, 1)}
    for _ in range(2):
        panel(envelopes(spark, [follow(5, 7, 50), follow(6, 7, H + 5)]), 2)  # late, and again after a restart
        assert rows(panel) == {(7, 0): (3, 1, 2)}
    panel.finish()
    assert rows(panel) == {(7, 0): (3, 1, 2), (8, 1): (1, 0, 1), (7, 1): (1, 0, 1), (9, 3): (1, 0, 1)}
    panel(envelopes(spark, [follow(7, 9, 3 * H + 2)]), 3)
    panel.finish()
    assert rows(panel)[9, 3] == (2, 0, 2)


def test_a_resumed_run_completes_open_hours(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    for offset in range(3):
        envelopes(spark, [follow(offset, 7, offset), ("user-signups", 0, offset, None, 5)]).coalesce(1).write.mode("append").parquet(src)
        assert rows(run_live_follower_trends(spark, src, root)) == {(7, 0): (offset + 1, 0, offset + 1)}
    load = {(r.topic, r.messages, r.bytes, r.blank_messages) for r in run_topic_throughput(spark, src, tempfile.mkdtemp(), max_files_per_trigger=1).result().collect()}
    assert load == {("user-follow", 3, 3 * len(f"1|7|{START}"), 0), ("user-signups", 3, 0, 3)}
