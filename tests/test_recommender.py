"""The next-follow model ranks held-out users' later follows far above chance."""

import os

from followgraph.operators import recommender as R
from followgraph.plans import common


def test_held_out_ranking(spark, data_root):
    t = common.tables(spark, os.path.join(data_root, "sf0.01"))
    events = common.valid_events(t)
    cutoff = int(events.approxQuantile("ts", [0.8], 0.001)[0])
    rows = R.training_set(t.graph_edges, events, cutoff).cache()
    train_rows, held_out = R.held_out_users(rows)
    assert held_out.where("label = 1.0").count() > 0
    model = R.train(train_rows)
    assert R.area_under_roc(model, held_out) > 0.75
    top = R.recommend(model, common.live_edges(t), 5)
    assert top.groupBy("userId").count().where("count > 5").count() == 0
