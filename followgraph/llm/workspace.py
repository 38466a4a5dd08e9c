"""Tables that a job writes between its steps.

An operator that reads an intermediate result more than once writes it as Parquet to the
shared work folder (``spark.checkpoint.dir``) and reads it back.  The files survive lost
executors, cut the lineage, and stay there for the lazily evaluated result; the folder's
owner clears it after the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from followgraph.session import run_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the work folder and read it back."""
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[Callable[[str], str]]:
    """Names new folders below the work folder, and removes them at the end.

    For tables that nothing lazily evaluated still reads by then.
    """
    made: list[str] = []

    def new(name: str) -> str:
        made.append(run_dir(spark, name))
        return made[-1]

    try:
        yield new
    finally:
        for folder in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
