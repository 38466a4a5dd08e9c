"""Delivering rows to a store that has no Spark connector.

Each partition opens one connection, sends its rows in chunks and closes the
connection; a partition with no rows opens nothing.  Delivery is at least once: a
retried task sends its rows again, so the store should upsert by key.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame


# The delivery code runs in executor Python workers, which may not have this package
# installed; ship this module's functions and classes with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StoreClient(Protocol):
    def send(self, rows: list[dict]) -> None: ...

    def close(self) -> None: ...


def _deliver(rows: Iterable, client_factory: Callable[[], StoreClient], chunk_size: int) -> None:
    client = None
    chunk: list[dict] = []
    try:
        for row in rows:
            chunk.append(row.asDict(recursive=True))
            if len(chunk) >= chunk_size:
                client = client or client_factory()
                client.send(chunk)
                chunk = []
        if chunk:
            client = client or client_factory()
            client.send(chunk)
    finally:
        if client is not None:
            client.close()


def write_with_client(df: DataFrame, client_factory: Callable[[], StoreClient], chunk_size: int = 500) -> None:
    """Send every row of a table from the executors through a client, one connection
    per partition, ``chunk_size`` rows per request."""
    df.foreachPartition(lambda rows: _deliver(rows, client_factory, chunk_size))


class JsonLinesClient:
    """A minimal store client: each request becomes one JSON-lines file in a shared
    folder, given as an absolute path or a URI.  It stands in for a store reached over the
    network and lets a job's deliveries be read back with ``spark.read.json``."""

    def __init__(self, folder: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.sent = 0

    def send(self, rows: list[dict]) -> None:
        with self.files.open_output_stream(f"{self.folder}/chunk-{uuid.uuid4().hex}.jsonl") as out:
            out.write("".join(json.dumps(r, default=str) + "\n" for r in rows).encode())
        self.sent += len(rows)

    def close(self) -> None:
        pass


class JsonLinesClientFactory:
    """Picklable factory for ``JsonLinesClient`` (shipped to the executors)."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self) -> JsonLinesClient:
        return JsonLinesClient(self.folder)
