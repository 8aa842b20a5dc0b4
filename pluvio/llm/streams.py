"""Rows of Arrow batches as Python tuples, and back, without holding more than a batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa

ROWS = 1000
NAMES = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string", pa.float64(): "double"}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def packed(rows: Iterator[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, ROWS):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*part), fields.values())]
        yield pa.RecordBatch.from_arrays(columns, list(fields))


def ddl(fields: dict[str, pa.DataType]) -> str:
    """The fields as a Spark schema."""
    return ", ".join(f"{name} {NAMES[kind]}" for name, kind in fields.items())
