"""Helpers for converting Arrow string arrays to NumPy bytes, words and hashes during per-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2**19


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` row offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slice_bounds(
    offsets: np.ndarray, slice_size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges that each span about ``slice_size`` in ``offsets``. Rows are never split."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // slice_size)) + 1
    return pairwise([0, *boundaries.tolist(), len(offsets) - 1])


def map_slices(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to each slice of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[start:end])
            for start, end in iter_slice_bounds(get_bytes_and_offsets(texts)[1])
        ]
    )


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """For each element, return the index of the nearest run start at or before it."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The multiplier is 2**64 divided by the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a big-endian (order-preserving) uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _hash_prefix_suffix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by its length and its first and last eight bytes."""
    lengths = (ends - starts).astype(np.uint64)
    windows = pack_uint64_windows(data)
    unused_bits = 8 * (8 - np.minimum(lengths, 8))
    prefix = windows[starts] >> unused_bits
    suffix = windows[np.maximum(ends - 8, starts)] >> unused_bits
    return mix_hash64(mix_hash64(mix_hash64(prefix) + suffix) + lengths)


def hash_middles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes between each range's first and last eight bytes. Ranges of 16 bytes or fewer hash to zero."""
    chunk_counts = np.maximum(ends - starts - 9, 0) // 8
    range_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = 8 * (
        np.arange(len(range_ids)) - np.searchsorted(range_ids, range_ids) + 1
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(
        hashes,
        range_ids,
        mix_hash64(
            mix_hash64(pack_uint64_windows(data)[starts[range_ids] + offsets])
            + offsets.astype(np.uint64)
        ),
    )
    return hashes


class WordIndex:
    """Reusable exact-match hash index over an array of distinct words. Arrow would rebuild its index on every lookup.

    Each hash slot points to one word. The few words displaced by collisions are searched separately.
    """

    def __init__(self, words: pa.Array):
        self.words = words
        self.bits = (4 * len(words) + 1).bit_length()
        slots = self._slots(words)
        word_ids = np.arange(len(words), dtype=np.int32)
        self.owners = np.zeros(2**self.bits, np.int32)
        self.owners[slots] = word_ids
        self.displaced = pa.array(word_ids[self.owners[slots] != word_ids])

    def _slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(words)
        # Pad by one byte, because a trailing empty word starts past the end of the buffer.
        hashes = _hash_prefix_suffix(
            np.append(data, np.uint8(0)), offsets[:-1], offsets[1:]
        )
        return (hashes >> (64 - self.bits)).view(np.int64)

    def _in_own_slot(self, words: pa.Array) -> pa.Array:
        candidate_ids = pa.array(self.owners[self._slots(words)])
        return pc.if_else(
            pc.equal(self.words.take(candidate_ids), words), candidate_ids, -1
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the position of each word, or -1 if it is not in the index."""
        if not len(self.words) or not len(words):
            return np.full(len(words), -1)
        positions = map_slices(words, self._in_own_slot).to_numpy().copy()
        miss_indices = np.flatnonzero(positions < 0)
        displaced_indices = pc.index_in(
            words.take(miss_indices), self.words.take(self.displaced)
        )
        positions[miss_indices] = (
            self.displaced.take(displaced_indices).fill_null(-1).to_numpy()
        )
        return positions


@dataclass(frozen=True)
class TokenizedWords:
    """The words in a batch of texts, in order, each with its byte range, row index and ASCII case-insensitive hash.

    The hash covers only a word's length and its first and last eight bytes. It is suitable for filtering and feature
    hashing, but equal hashes do not guarantee equal words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first_of_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedWords:
        data, offsets = get_bytes_and_offsets(texts)
        translation_table = bytes(
            0 if byte in separators else byte or 1 for byte in bytes(range(256)).lower()
        )
        lowercased = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        in_word = lowercased != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        word_offsets = np.searchsorted(starts, offsets)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        return cls(
            data,
            starts,
            ends,
            row_indices,
            _hash_prefix_suffix(lowercased, starts, ends),
            word_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each row."""
        return np.diff(self.first_of_row)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. Shingles never span rows."""
        n_windows = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:n_windows]
        for shift in range(1, width):
            hashes = mix_hash64(hashes) + self.hashes[shift : shift + n_windows]
        start_indices = np.flatnonzero(
            self.rows[:n_windows] == self.rows[width - 1 : width - 1 + n_windows]
        )
        return start_indices, hashes[start_indices]
