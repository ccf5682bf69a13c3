"""Fixed-depth suffix sorting, and minimizer anchors for co-locating identical windows."""

import numpy as np

from meterhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    lengths_to_offsets,
    run_start_mask,
)

# Maximum q-gram size in bytes for the initial buckets (one machine word).
Q = 8
MAX_RUN_WINDOWS = 127

_SLAB_BYTES = 1 << 15


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes share a pointer if and only if their first ``depth`` bytes match; pointers for
    shorter suffixes are undefined. Uses bucket-pointer refinement (Schürmann and Stoye, 2007):
    buckets of equal q-grams are refined by sorting on the pointer at a later offset. Each pass
    updates the pointers that the next pass sorts on, nearly doubling the sorted depth.
    """
    pointers = np.zeros(len(data) + depth, np.int32)

    def refine(target_depth: int) -> np.ndarray:
        """Sort to ``target_depth`` and return the suffixes that still share a bucket."""
        if target_depth <= Q:
            suffixes = np.arange(len(data), dtype=np.int32)
            keys = _words(np.append(data, np.zeros(Q - 1, np.uint8)), ">u8") >> 8 * (
                Q - target_depth
            )
        else:
            suffixes = refine(target_depth - target_depth // 2)
            keys = pointers[suffixes].astype(np.int64) << 32
            keys |= pointers[suffixes + target_depth // 2]
        suffixes = suffixes[np.argsort(keys)]
        keys.sort()
        is_bucket_start = run_start_mask(keys)
        previous = pointers[suffixes]
        pointers[suffixes] = (
            previous + _latest(is_bucket_start) - _latest(run_start_mask(previous))
        )
        return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    refine(depth)
    return pointers[: len(data)]


def find_anchored_runs(
    data: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, length and anchor of each run of windows sharing an anchor.

    ``data`` holds the concatenated texts of the given lengths. A window's anchor is its minimum
    n-gram hash, so identical windows get the same anchor regardless of position. A run also ends
    when its anchor slides out of the window, so two identical windows never share a run.
    """
    n_words = max(1, width // (3 * Q))
    boundaries = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for slab_start in range(0, len(data) - width + 1, _SLAB_BYTES):
        hashes = _ngram_hashes(
            data[slab_start : slab_start + _SLAB_BYTES + width], n_words
        )
        minimizers = _sliding_minimum(hashes, width - n_words * Q + 1)
        is_run_end = (minimizers[:-1] != minimizers[1:]) | (
            minimizers[:-1] == hashes[: len(minimizers) - 1]
        )
        run_starts = np.flatnonzero(np.append(slab_start == 0, is_run_end))
        boundaries.append(slab_start + run_starts)
        anchors.append(minimizers[run_starts])
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors)

    offsets = lengths_to_offsets(lengths)
    starts = np.sort(np.concatenate([boundaries, offsets[:-1][lengths >= width]]))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_indices + 1] - width + 1
    )
    n_parts = np.maximum(-((starts - stops) // MAX_RUN_WINDOWS), 0)
    starts = np.repeat(starts, n_parts) + concat_ranges(n_parts) * MAX_RUN_WINDOWS
    text_indices = np.repeat(text_indices, n_parts)
    sizes = np.repeat(stops, n_parts) - starts
    run_anchors = anchors[np.searchsorted(boundaries, starts, "right") - 1]
    return (
        text_indices,
        starts - offsets[text_indices],
        np.minimum(sizes, MAX_RUN_WINDOWS),
        run_anchors,
    )


def _latest(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.maximum.accumulate(np.arange(len(mask), dtype=np.int32) * mask)


def _words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the overlapping 8-byte words at each byte offset."""
    return np.ndarray(len(data) - Q + 1, dtype, data, strides=(1,))


def _ngram_hashes(data: np.ndarray, n_words: int) -> np.ndarray:
    words = _words(data, "<u8") * GOLDEN_RATIO_64
    words ^= words >> 29
    hashes = np.ones(len(words) - Q * (n_words - 1), np.uint64)
    for shift in range(0, Q * n_words, Q):
        hashes += words[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
