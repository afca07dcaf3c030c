"""Words and word windows of Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Texts are read in slices of bounded size, so a task holds a few
small arrays whatever the size of its partition. Words and windows are
represented by 64-bit polynomial hashes, which are computed for a whole slice
at once: the hash of a run is a difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column; ``offsets`` bound
    each row's bytes in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """``start`` and ``end`` of each word in the slice's bytes, and the index
    of each row's first word (one entry more than rows)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of about ``limit`` bytes; a longer text is a slice of its own.
    Null counts as empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(text: TextSlice, between: np.ndarray = WHITE_SPACE) -> Words:
    """Runs of bytes that are not ``between`` words (a table of 256 flags)."""
    n = len(text.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[text.data]
    # Where the next text begins, a word ends even without white space.
    cut = np.zeros(n + 1, bool)
    cut[text.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(start, end, np.searchsorted(start, text.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of words and of windows of words; another ``seed`` gives an
    independent family. ``fold_case`` makes A-Z equal to a-z."""

    def __init__(self, seed: int = 1, fold_case: bool = False):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = mix(codes + np.uint64(seed * 1_000_003))
        self.base = int(mix(np.array([seed], np.uint64))[0]) & ~7 | 5  # odd, of the longest period
        self.power = self.inverse = np.empty(0, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.power):
            n = max(n, 2 * len(self.power), SLICE_BYTES + 1)
            for name, base in (("power", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def _runs(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[: len(values)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def words(self, text: TextSlice, words: Words) -> np.ndarray:
        return self._runs(self.codes[text.data], words.start, words.end)

    def stems(self, text: TextSlice, words: Words, length: int) -> np.ndarray:
        """The hash of each word's first ``length`` bytes; 0 for words that are no longer."""
        end = np.minimum(words.end, words.start + length)
        return np.where(words.end > end, self._runs(self.codes[text.data], words.start, end), np.uint64(0))

    def windows(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The hash of the window that starts at each word; windows are not
        held within one text, see ``window_fits``."""
        start = np.arange(max(0, len(hashes) - length + 1))
        return self._runs(hashes, start, start + length)


def row_of_word(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def window_fits(words: Words, length: int) -> np.ndarray:
    """For each window that ``Hasher.windows`` hashes: does it lie within one text?"""
    n = max(0, len(words.start) - length + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + length <= last


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (``np.minimum`` or ``np.maximum``) over each ``length`` neighbours."""
    width = 1
    while 2 * width <= length and len(values) > width:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = length - width
    if len(values) <= rest:
        return values[:0]
    return pick(values[: len(values) - rest], values[rest:]) if rest else values
