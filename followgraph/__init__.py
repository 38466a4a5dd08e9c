"""Follower-graph analytics on Spark.

Turns the signup, follow and unfollow topics of a social platform, together with the
relational profile tables and the stores the consumers update, into user profiles,
follower counters, the live who-follows-whom graph, an event archive and the
dashboards built on top of them.  Every operator is a DataFrame-to-DataFrame function,
so the same code serves a backfill over the whole history and a micro-batch of a stream.

Layout:

* ``functions`` - column expressions (payload parsing, labels, time formatting).
* ``sources``   - readers and writers: topic logs, key/value hashes, relational tables,
  graph tables, versioned keyed tables, client-delivered sinks.
* ``operators`` - the table operators: decoding, validation, counters, graph upkeep,
  analytics, graph algorithms, sketches, clickstream summaries.
* ``plans``     - one function per job, taking ``(spark, tables_dir)`` and returning the
  job's result table.
* ``streaming`` - Structured Streaming consumers built on the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
