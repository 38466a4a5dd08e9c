"""Loading the platform's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Readers return lazy DataFrames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The platform's tables and what they hold.
TABLE_NAMES = {
    "topic_log": "the three topics as a message-log dump, in the stream envelope shape",
    "accounts": "relational user table behind profile lookups",
    "cities": "relational city table (small, fixed size)",
    "signup_requests": "requests to onboard, as received",
    "counter_hashes": "stored per-user counters as key/value hashes",
    "counter_writes": "partial counter updates in write order",
    "graph_nodes": "user nodes of the graph store",
    "graph_edges": "follow edges of the graph store",
    "web_activity": "clickstream rows of partner pages",
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a table inside a tables folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).topic_log``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
