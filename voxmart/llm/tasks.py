"""Helpers for passing objects and bounded groups of rows to Python code running on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame


class _Pickled:
    def __init__(self, value: object):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def pickle_by_value(value: object) -> object:
    """Return a broadcastable wrapper that unpickles to `value`, even where its class cannot be imported."""
    return _Pickled(value)


def map_groups(
    df: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, with each group sorted by `sort_cols`.

    Unlike `applyInArrow`, this avoids a call per group, which matters when groups are small. `key`
    must be an integer column, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            group_end = int(
                np.searchsorted(
                    batch[key].to_numpy(), pending[key][-1].as_py(), "right"
                )
            )
            pending = pa.concat_batches([pending, batch.slice(0, group_end)])
            batch = batch.slice(group_end)
            if not len(batch):
                continue
            yield pending
        pending = batch
    if pending is not None:
        yield pending


def group_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
