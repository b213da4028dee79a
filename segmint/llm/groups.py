"""Whole key groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by their first ``keys`` integer columns so that no group is cut.

    Yields tables with the row at which each of their groups starts.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if any(held[0].column(k)[0].as_py() != batch.column(k)[batch.num_rows - 1].as_py() for k in range(keys)):
            table = pa.Table.from_batches(held)
            starts = _starts(table, keys)
            yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table, keys)


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in range(keys):
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
