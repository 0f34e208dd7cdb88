"""Sorted groups of rows that fit a task's memory, and links between their members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Joins batches sorted by ``key`` so that no group is cut; each table holds one or more whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and held and held[-1][key][-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        if held:
            same = int(np.searchsorted(keys, held[-1][key][-1].as_py(), "right"))
            yield pa.Table.from_batches([*held, batch.slice(0, same)])
            held = []
            if last > same:
                yield pa.Table.from_batches([batch.slice(same, last - same)])
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members is linked to, directly or not, by links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
