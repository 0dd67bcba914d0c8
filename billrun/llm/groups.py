"""Groups of rows in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[pa.Table]]:
    """For each run of batches the groups that are complete, given rows sorted by integer ``keys``.

    Memory is bounded by a batch and the largest group.
    """
    waiting: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        values = np.column_stack([rows.column(key).to_numpy() for key in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        waiting = rows.slice(cuts[-1])
        if len(cuts) > 1:
            yield [rows.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
    if waiting is not None:
        yield [waiting]
