"""Depth-limited two-stage suffix sorting (Itoh and Tanaka 1999) of a single block of bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.arrays import concat_ranges

# Most adjacent suffixes differ within this many bytes, so only ties are compared to full depth.
_INITIAL_COMPARE_BYTES = 16


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions in ``starts``, sorted by the first ``depth`` bytes of their suffixes.

    Only S-type suffixes (smaller than their successor) are sorted by string comparison. They come
    last in their *bucket*, the suffixes with the same first byte. L-type suffixes (larger than
    their successor) are placed by induced sorting: a single scan over the buckets reaches the
    successor first and appends the suffix to its own bucket.
    """
    text = _pad_text(text, depth)
    is_s_type = _s_type_mask(text)
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    needs_sorting = _include_inducing_suffixes(is_requested, is_s_type)
    is_induced = needs_sorting & ~is_s_type

    s_suffixes = _sort_directly(text, np.flatnonzero(needs_sorting & is_s_type), depth)
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    bucket_sizes = s_counts + np.bincount(text[is_induced], minlength=256)
    bucket_ends = bucket_sizes.cumsum()
    next_free = bucket_ends - bucket_sizes
    s_starts = bucket_ends - s_counts
    suffix_array = np.empty(bucket_ends[-1], np.int64)
    suffix_array[concat_ranges(s_starts, s_counts)] = s_suffixes

    scan_start = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_start < bucket_ends[byte]:
            # A run of equal bytes appends to the bucket currently being scanned.
            scan_end = (
                next_free[byte]
                if next_free[byte] < s_starts[byte]
                else bucket_ends[byte]
            )
            predecessors = suffix_array[scan_start:scan_end] - 1
            predecessors = predecessors[is_induced[predecessors]]
            buckets = text[predecessors]
            n_added = np.bincount(buckets, minlength=256)
            suffix_array[concat_ranges(next_free, n_added)] = predecessors[
                buckets.argsort(kind="stable")
            ]
            next_free += n_added
            scan_start = scan_end
    return suffix_array[is_requested[suffix_array]]


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``.

    Every suffix must be at least ``depth`` bytes long.
    """
    lcp = np.full(max(len(suffix_array) - 1, 0), depth)
    tied = np.arange(len(lcp))
    for width in (min(_INITIAL_COMPARE_BYTES, depth), depth):
        prefixes = sliding_window_view(text, width)
        mismatches = prefixes[suffix_array[tied]] != prefixes[suffix_array[tied + 1]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(tied)), first_mismatch]
        lcp[tied[has_mismatch]] = first_mismatch[has_mismatch]
        tied = tied[~has_mismatch]
    return lcp


def _pad_text(text: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([text, np.full(depth, 255, np.uint8)])


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark S-type positions, where the next differing byte is larger. Padding counts as S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], True)
    return is_s_type_run.repeat(np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _include_inducing_suffixes(
    is_requested: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Extend each run of requested suffixes to the S-type suffix it is induced from."""
    run_ends = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    s_positions = np.flatnonzero(is_s_type)
    needs_sorting = is_requested.copy()
    needs_sorting[
        concat_ranges(
            run_ends, s_positions[s_positions.searchsorted(run_ends)] - run_ends + 1
        )
    ] = True
    return needs_sorting


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    prefixes = pa.py_buffer(sliding_window_view(text, depth)[starts].ravel())
    strings = pa.Array.from_buffers(pa.binary(depth), len(starts), [None, prefixes])
    return starts[pc.sort_indices(strings).to_numpy()]
