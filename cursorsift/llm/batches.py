"""Helpers for processing Arrow batches in Spark tasks with bounded memory."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Document text that is safe to pass to Python: nulls become empty and invalid UTF-8 is replaced.
SANITIZED_TEXT = "make_valid_utf8(coalesce(text, ''))"


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices, each with a total size below ``limit`` excluding its first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Yield slices of about ``max_bytes``. Texts are never split, so a long one can exceed this."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def release_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
    release_memory()


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group by a sorted integer column, yielding ``(key, batches)`` without buffering a group."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[key_col].to_numpy(), return_index=True)
            for key, (start, stop) in zip(
                keys.tolist(), pairwise([*starts, len(batch)])
            ):
                yield key, batch[start:stop]

    for key, group in groupby(iter_key_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of adjacent offsets; empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition.

    Each Python worker deserializes it once and reuses it across tasks, including any cached state.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))
