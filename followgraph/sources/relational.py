"""Relational profile tables.

Profiles come from a relational database.  Instead of one query per user, the tables
are read once with a partitioned JDBC read (``numPartitions`` range queries on a
numeric column) and joined in Spark.  The same functions take any DataFrame with the
table's columns, such as a Parquet export of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_relational(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Read a table or ``(subquery) alias`` over JDBC, split into range partitions on
    ``partition_column`` when bounds are given."""
    props = dict(properties or {})
    if partition_column is not None and lower_bound is not None and upper_bound is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_profile_tables(spark: SparkSession, src: str, fmt: str = "parquet", options: dict | None = None,
                        id_bounds: tuple[int, int] | None = None, num_partitions: int = 16) -> tuple[DataFrame, DataFrame]:
    """The ``accounts`` and ``cities`` tables.

    ``fmt="jdbc"``: ``src`` is the JDBC URL; accounts are read in ``num_partitions``
    ranges of ``id`` between ``id_bounds``.  ``fmt="parquet"``: ``src`` is a folder
    holding ``accounts.parquet`` and ``cities.parquet``.
    """
    if fmt == "jdbc":
        lo, hi = id_bounds if id_bounds else (None, None)
        accounts = read_relational(spark, src, "accounts", "id", lo, hi, num_partitions, options)
        cities = read_relational(spark, src, "cities", properties=options)
        return accounts, cities
    base = src.rstrip("/")
    return spark.read.parquet(f"{base}/accounts.parquet"), spark.read.parquet(f"{base}/cities.parquet")
