"""Starting stream queries over the topics.

Every query has its own checkpoint location, so it resumes after a stop from the last
committed batch.  ``trigger`` defaults to ``availableNow`` (process what is there, then
stop), which is how backfills and tests run a stream; a long-running consumer passes
``{"processingTime": "10 seconds"}``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from followgraph.sources.topics import read_topic_stream

#: State that a stream keeps between micro-batches lies on disk, so it may outgrow memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def dedupe_positions(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of one log position, however far apart they arrive.

    No watermark: messages may reach the stream in any order, and none may be lost.
    """
    return stream.dropDuplicates(["topic", "partition", "offset"])


def topic_stream(spark: SparkSession, src: str, topics: list[str] | tuple[str, ...], fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, options: dict | None = None, dedupe: bool = True) -> DataFrame:
    """The envelopes of some topics as a stream, repeated deliveries removed.

    A broker never delivers a position twice within one query; an envelope dump may.  With
    ``dedupe=False`` the handler has to see to that (``streaming.seen``).
    """
    stream = read_topic_stream(spark, src, list(topics), fmt=fmt, max_files_per_trigger=max_files_per_trigger,
                               options=options)
    return dedupe_positions(stream) if dedupe and fmt != "kafka" else stream


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: dict | None = None, output_mode: str = "append",
                        name: str | None = None) -> StreamingQuery:
    """Start a stream whose micro-batches go to ``handler(batch, batch_id)``."""
    stream.sparkSession.conf.set(*STATE_STORE)
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raises a failure."""
    query.awaitTermination()
    return query
