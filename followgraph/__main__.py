"""Command-line entry for the jobs that write their results.

    spark-submit --py-files followgraph.zip -m followgraph counter-backfill \
        --tables /data/platform --out /data/platform/counter_hashes_v2

Batch jobs read the platform's tables from ``--tables`` and write to ``--out`` (and
``--rejects`` where they keep one).  Stream jobs read the topics from ``--topics``
(``--format kafka`` with a broker list, or a folder of envelope files), keep their
tables under ``--out`` and their checkpoint under ``--checkpoint``; without ``--every``
they stop once caught up, with it they run on that processing-time trigger.
"""

from __future__ import annotations

import argparse

from followgraph.plans import counters, graph, ingest, messages, streams, users
from followgraph.schemas import FOLLOW_TOPIC, SIGNUP_TOPIC, UNFOLLOW_TOPIC
from followgraph.session import build_session

CONSUMERS = {
    "onboarding-consumer": ((SIGNUP_TOPIC,), "walk"),
    "follow-consumer": ((FOLLOW_TOPIC,), "add"),
    "unfollow-consumer": ((UNFOLLOW_TOPIC,), "subtract"),
    "event-consumer": ((SIGNUP_TOPIC, FOLLOW_TOPIC, UNFOLLOW_TOPIC), "walk"),
}

BATCH = {
    "counter-backfill": lambda s, a: counters.run_counter_backfill(s, a.tables, a.out),
    "live-graph-backfill": lambda s, a: graph.run_live_graph_backfill(s, a.tables, a.out),
    "event-archive-backfill": lambda s, a: messages.run_event_archive_backfill(s, a.tables, a.out),
    "dedupe-graph-nodes": lambda s, a: graph.run_dedupe_graph_nodes(s, a.tables, a.out),
    "delete-follow-edges": lambda s, a: graph.run_delete_follow_edges(s, a.tables, a.out),
    "insert-follow-edges": lambda s, a: graph.run_insert_follow_edges(s, a.tables, a.out, a.batch_id),
    "upsert-counter-hashes": lambda s, a: counters.run_upsert_counter_hashes(s, a.tables, a.out),
    "valid-edge-events": lambda s, a: ingest.run_valid_edge_events(s, a.tables, a.out, a.rejects),
    "decode-user-events": lambda s, a: ingest.run_decode_user_events(s, a.tables, a.out, a.rejects),
    "admit-unfollows": lambda s, a: graph.run_admit_unfollows(s, a.tables, a.out),
    "node-profile-refresh": lambda s, a: users.run_node_profile_refresh(s, a.tables, a.out),
    "admit-new-users": lambda s, a: users.run_admit_new_users(s, a.tables, a.out, a.batch_id),
    "export-edge-events": lambda s, a: ingest.run_export_edge_events(s, a.tables, a.out, a.format),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="followgraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(BATCH) + sorted(CONSUMERS) + ["live-follower-trends", "live-connection-feed", "counter-drift",
                                                                           "topic-throughput", "signup-stream"])
    parser.add_argument("--tables", required=True, help="folder holding the platform's tables")
    parser.add_argument("--out", required=True, help="output table or state folder")
    parser.add_argument("--rejects", help="rejects table, for jobs that keep one")
    parser.add_argument("--topics", help="topic source: broker list (kafka) or envelope folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "kafka"])
    parser.add_argument("--checkpoint", help="stream checkpoint folder (default: <out>/_checkpoint)")
    parser.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'; default: run until caught up")
    parser.add_argument("--batch-id", type=int, default=0, help="batch number of a repeatable batch write")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    trigger = {"processingTime": args.every} if args.every else None
    if args.job in BATCH:
        BATCH[args.job](spark, args)
        return
    topics_src = args.topics or f"{args.tables.rstrip('/')}/topic_log.parquet"
    if args.job in CONSUMERS:
        topics, mode = CONSUMERS[args.job]
        streams.run_consumer(spark, topics_src, args.tables, args.out, topics, mode, checkpoint=args.checkpoint,
                             trigger=trigger, fmt=args.format)
    elif args.job == "live-follower-trends":
        streams.run_live_follower_trends(spark, topics_src, args.out, trigger, args.format)
    elif args.job == "live-connection-feed":
        streams.run_live_connection_feed(spark, topics_src, args.tables, args.out, trigger, args.format)
    elif args.job == "counter-drift":
        streams.run_counter_drift(spark, topics_src, args.tables, args.out, trigger, args.format)
    elif args.job == "topic-throughput":
        streams.run_topic_throughput(spark, topics_src, args.out, trigger, args.format)
    else:
        streams.run_signup_stream(spark, f"{args.tables.rstrip('/')}/signup_requests.parquet", args.tables,
                                  args.out, topics_src, trigger, args.format)
    if trigger is not None:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
