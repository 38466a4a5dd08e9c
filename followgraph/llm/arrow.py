"""Rows made one by one inside ``mapInArrow`` functions, handed on in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 8 << 20


def batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``, counting text and binary values."""
    columns: list[list] = [[] for _ in schema]
    size = 0
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
            size += len(value) + 16 if isinstance(value, (bytes, str)) else 8
        if size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            columns, size = [[] for _ in schema], 0
    if columns[0]:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def rows_of(incoming: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples; each value becomes a Python object only when reached."""
    for batch in incoming:
        yield from zip(*((value.as_py() for value in column) for column in batch.columns))
