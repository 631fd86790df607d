"""Per-task steps of suffix-array deduplication: segmenting texts by minimizer and sorting one block of suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tasador.llm.arrays import (
    changes,
    pack_uint64_windows,
    mix_hash64,
    get_bytes_and_offsets,
    find_run_starts,
)

# Number of windows per chunk, small enough for the working arrays to fit in the CPU cache.
CHUNK = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
MAX_LENGTH = int(_POSITION_MASK) - CHUNK


class Segments(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row index, byte range, and whether the anchor repeats in it."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _doubling_offsets(length: int, target_length: int) -> Iterator[int]:
    """Yield offsets that each double ``length``, capping the last so the total is exactly ``target_length``."""
    while length < target_length:
        yield min(length, target_length - length)
        length *= 2


def _extract_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Return the n-gram of ``width`` bytes (at most eight) at each position, packed into a uint64."""
    return pack_uint64_windows(data) >> np.uint64(64 - 8 * width)


def segment_by_minimizer(texts: pa.Array, length: int, width: int) -> Segments:
    """Assign every window of ``length`` bytes to exactly one segment.

    A window's anchor is the hash of its minimizer, the ``width``-byte n-gram with the lowest hash (Schleimer et al.
    2003). It depends only on the window's content, so identical windows have the same anchor at any position.
    """
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = np.union1d(offsets, offsets - length + 1)
    segments = [Segments(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))]
    for chunk_start in range(0, len(data) - length + 1, CHUNK):
        chunk = data[chunk_start : chunk_start + CHUNK + length - 1]
        seed_width = min(width, 8)
        hashes = _extract_byte_ngrams(chunk, seed_width)[: len(chunk) - seed_width + 1]
        for step in _doubling_offsets(seed_width, width):
            hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        hashes = mix_hash64(hashes)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_offsets(1, length - width + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        is_boundary = np.zeros(len(minimizers), bool)
        is_boundary[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(changes(minimizers) | is_boundary)
        anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
        first_runs = np.flatnonzero(changes(anchors) | is_boundary[run_starts])
        start = chunk_start + run_starts[first_runs]
        end = np.append(start[1:], chunk_start + len(minimizers)) + length - 1
        row = np.searchsorted(offsets, start, "right") - 1
        periodic = np.diff(first_runs, append=len(run_starts)) > 1
        in_bounds = end <= offsets[row + 1]
        columns = (
            row,
            start - offsets[row],
            end - offsets[row],
            anchors[first_runs],
            periodic,
        )
        segments.append(Segments(*(column[in_bounds] for column in columns)))
    return Segments(*map(np.concatenate, zip(*segments)))


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key and update their bucket ``pointers`` in place. Return the suffixes that are still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_bucket_start = changes(keys[order])
    old_pointers = pointers[suffixes]
    pointers[suffixes] = (
        old_pointers
        + find_run_starts(is_bucket_start)
        - find_run_starts(changes(old_pointers))
    )
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def find_tied_suffixes(
    data: np.ndarray, remaining_bytes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share a ``length``-byte prefix with another, in sorted order, and their buckets.

    Uses bucket-pointer refinement (Schürmann and Stoye 2007). Suffixes are first bucketed by their leading q-gram,
    and each points to its bucket's position in the suffix array. A bucket is refined by sorting it on the pointers
    of the suffixes at a fixed offset. Those pointers are already refined, so the depth doubles in each iteration.
    ``remaining_bytes`` is the distance from each position to the end of its text; comparisons never go past it.
    """
    depth = min(length, 8)
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.flatnonzero(remaining_bytes >= depth)
    suffixes = _refine_buckets(
        pointers, suffixes, _extract_byte_ngrams(data, depth)[suffixes]
    )
    for offset in _doubling_offsets(depth, length):
        depth += offset
        suffixes = suffixes[remaining_bytes[suffixes] >= depth]
        suffixes = _refine_buckets(
            pointers, suffixes, pointers[suffixes] << 32 | pointers[suffixes + offset]
        )
    return suffixes, pointers[suffixes]
