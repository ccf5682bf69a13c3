"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchIterator = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def bounded(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> BatchIterator:
    """Cut batches so that each holds about ``max_bytes`` of a text column, or else one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, followed by the end of the last."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n - 1`` for each length ``n``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key among sorted ``keys``, or zero."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[places] * (keys[places] == wanted)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, in which every bit affects every other."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ mixed >> 30) * _MIXERS[0]
    mixed = (mixed ^ mixed >> 27) * _MIXERS[1]
    return mixed ^ mixed >> 31


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per slice of an array; far cheaper to shuffle than a row per number."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary or text column end to end, and how many each row holds."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per ``shard``, holding its part of each array in packed form."""
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    bounds = run_bounds(shards)
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[bounds[:-1]].astype(np.int64), **packed})


def release_freed_memory() -> None:
    """Hand back to the system what Arrow's allocator and the C library's keep for reuse."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    task: Callable[[BatchIterator], BatchIterator],
) -> Callable[[BatchIterator], BatchIterator]:
    """Make a task hand freed memory back when it ends, as its worker idles through later stages."""

    def run(batches: BatchIterator) -> BatchIterator:
        yield from task(batches)
        release_freed_memory()

    return run
