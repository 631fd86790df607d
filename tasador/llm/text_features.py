"""Text features for the quality classifier: heuristic measures for the labellers and hashed features for the scorer."""

from __future__ import annotations

import string
import unicodedata

import numpy as np
import pyarrow as pa

from tasador.llm.arrays import (
    TokenizedWords,
    changes,
    hash_middles,
    mix_hash64,
    build_struct_array,
)

MEASURE_NAMES = (
    "plain",
    "fluent",
    "symbolic",
    "doubled_marks",
    "capitals",
    "stutter",
    "echo",
    "new_pairs",
    "sentences",
)
# A word's weight grows by one per this many bytes, so junk packed into a few long words is not underweighted.
LONG_WORD_BYTES = 64

_LOWER, _UPPER, _DIGIT, _STOP, _MARK, _SYMBOL = range(6)
_STOPS, _ASCII_MARKS = ".!?؟।", ",;:'\"()-"


def _classify_character(character: str) -> int:
    """Return the character class. Caseless letters, combining marks and joiners count as lowercase.

    This lets words in any script qualify as plain. Wide punctuation also counts as lowercase, because it appears
    inside the tokens of scripts written without spaces.
    """
    category = unicodedata.category(character)
    is_wide = unicodedata.east_asian_width(character) in ("W", "F")
    if category[0] in "LM" or category == "Cf" or (category[0] == "P" and is_wide):
        return _UPPER if category in ("Lu", "Lt") else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in _STOPS:
        return _STOP
    is_mark = (
        character in _ASCII_MARKS
        or character.isspace()
        or (category[0] == "P" and not character.isascii())
    )
    return _MARK if is_mark else _SYMBOL


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte of UTF-8 text, the code point and byte length of the character it belongs to."""
    code_points = data.astype(np.int32)
    widths = np.ones(len(data), np.int8)
    lead_indices = np.flatnonzero(data >= 0xC0)
    for width, low, high in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xF4)):
        byte_indices = np.minimum(
            lead_indices[
                (data[lead_indices] >= low) & (data[lead_indices] <= high), None
            ]
            + np.arange(width),
            len(data) - 1,
        )
        bits = data[byte_indices] & [0x7F >> width, *[0x3F] * (width - 1)]
        code_points[byte_indices], widths[byte_indices] = (
            np.minimum(bits @ 64 ** np.arange(width)[::-1], 0x10FFFF)[:, None],
            width,
        )
    return code_points, widths


class WordShapes:
    """A batch of tokenized texts, with a full-content hash and a shape for each word.

    A word's shape is the character classes of its first two and last two characters. If the word contains a symbol
    anywhere, all four are set to the symbol class.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedWords.of(texts, string.whitespace.encode())
        self.hashes = words.hashes + hash_middles(words.data, words.starts, words.ends)
        self.sizes = 1 + (words.ends - words.starts) // LONG_WORD_BYTES
        self.totals = np.maximum(np.bincount(words.rows, self.sizes, len(texts)), 1)

        code_points, widths = _decode_code_points(words.data)
        unique_code_points = np.union1d(np.arange(128), code_points[widths > 1])
        class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
        class_lookup[unique_code_points] = [
            _classify_character(chr(code_point)) for code_point in unique_code_points
        ]
        char_classes = class_lookup[code_points]
        first = words.starts
        last = words.ends - 1
        has_symbol = np.zeros(len(first), bool)
        has_symbol[
            np.searchsorted(first, np.flatnonzero(char_classes == _SYMBOL), "right") - 1
        ] = True

        second = np.minimum(first + widths[first], last)
        before_last = np.maximum(last - widths[last], first)
        shape = (
            np.where(has_symbol, _SYMBOL, char_classes[position])
            for position in (first, second, before_last, last)
        )
        self.first, self.second, self.before_last, self.last = shape
        self.several = first + widths[first] <= last
        self.doubled = (
            (code_points[before_last] == code_points[last])
            & self.several
            & (char_classes[last] >= _STOP)
        )

    def _earlier(self, values: np.ndarray, lag: int = 1) -> np.ndarray:
        """Shift per-word values by ``lag`` words within each text, padding with zeros."""
        shifted = np.roll(values, lag)
        for offset in range(lag):
            pad_indices = self.words.first_of_row + offset
            shifted[pad_indices[pad_indices < len(values)]] = 0
        return shifted

    def _repeats(self, lag: int) -> np.ndarray:
        return self.hashes == self._earlier(self.hashes, lag)

    def _mean(self, word_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.words.rows, word_values * self.sizes, len(self.totals))
            / self.totals
        )

    def measures(self) -> pa.StructArray:
        """Return each text's ``n_words`` and the fraction of its words with each property in ``MEASURE_NAMES``."""
        words = self.words
        repeats_previous = self._repeats(1)
        is_uppercase = (self.first == _UPPER) & (self.second == _UPPER) & self.several
        has_valid_ending = (self.last <= _DIGIT) | (self.last <= _MARK) & ~self.doubled
        is_plain = (
            (np.minimum(self.first, self.second) <= _UPPER)
            & has_valid_ending
            & ~is_uppercase
        )
        masks = {
            "plain": is_plain,
            "fluent": is_plain & ~self._earlier(~is_plain) & ~repeats_previous,
            "symbolic": self.first == _SYMBOL,
            "doubled_marks": self.doubled,
            "capitals": is_uppercase,
            "stutter": repeats_previous,
            "echo": self._repeats(2),
            "sentences": is_plain
            & (self.first == _UPPER)
            & self._earlier(is_plain & (self.last == _STOP))
            & ~repeats_previous,
        }
        fractions = {name: self._mean(mask) for name, mask in masks.items()}
        bigram_hashes = (
            (mix_hash64(self._earlier(self.hashes)) + self.hashes) >> 24
        ).view(np.int64)
        bigram_keys = np.sort(words.rows << 40 | bigram_hashes)
        distinct_bigram_counts = np.bincount(
            bigram_keys[changes(bigram_keys)] >> 40, minlength=len(self.totals)
        )
        fractions["new_pairs"] = distinct_bigram_counts / np.maximum(words.counts, 1)
        return build_struct_array(
            n_words=words.counts, **{name: fractions[name] for name in MEASURE_NAMES}
        )

    def _slots(self, bits: int) -> list[np.ndarray]:
        """Return three hashed feature indices per word: the word, its shape, and a shape bigram with the previous word."""
        shape = np.ones(len(self.first), np.uint32)
        has_doubled_mark = self.doubled & (self.last != _SYMBOL)
        for component in (
            self.first,
            self.second,
            self.before_last,
            self.last,
            has_doubled_mark,
            self._repeats(1),
        ):
            shape = shape * 8 + component
        coarse_shape = 1 + 2 * (6 * self.first + self.last) + self._repeats(2)
        shape_bigram = (
            coarse_shape.astype(np.uint64) << 40
            | self._earlier(coarse_shape).astype(np.uint64) << 32
        )
        features = (
            self.hashes,
            mix_hash64(shape.astype(np.uint64)),
            mix_hash64(shape_bigram),
        )
        return [
            (mix_hash64(feature) >> (64 - bits)).view(np.int64) for feature in features
        ]

    def hashed(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return length-normalised feature counts as a sorted COO matrix (rows, columns, values), 2**``bits`` wide."""
        flat_indices = np.concatenate(
            [self.words.rows << bits | indices for indices in self._slots(bits)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        counts = np.bincount(inverse, np.resize(self.sizes, len(inverse)))
        return (
            flat_indices >> bits,
            flat_indices & (2**bits - 1),
            counts / self.totals[flat_indices >> bits],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the :meth:`hashed` matrix by a weight vector."""
        word_scores = sum(
            weights[indices] for indices in self._slots(len(weights).bit_length() - 1)
        )
        return self._mean(word_scores)
