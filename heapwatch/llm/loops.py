"""Find the stretches of a text that repeat the same words over and over.

A run is a stretch of words with period ``q``: each word equals the one ``q`` places on,
four times around or more, and no neighbouring word continues it.

Runs with periods of one to three words are found directly. For longer ones, positions
are selected at dyadic scales. At scale ``t`` a position is selected if, of the windows of
``t`` words that begin there and at the next ``t`` places, the first or the last has the
least hash. Whether a position is selected depends only on the ``2 t`` words from there,
its context, so a run selects the same positions in each of its rounds. The distance from a
position to the next one with an equal context is a period to look into, and fingerprints
of all stretches tell how far it reaches.

Windows that themselves repeat something short are never selected, as every one of
them would be. Runs of periods from ``t`` to ``2 t`` do not need them, and shorter periods
are known from smaller scales. So a text selects about ``2 / t`` of its positions, and the
scales together take time in proportion to its length times the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.words import Hasher, find_words, mix, sliding, text_slices

ROUNDS = 4
LONGEST_DIRECT = 3
NEVER = np.uint64(2**64 - 1)


class Prints:
    """Fingerprints of all stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        self.power = np.full(self.n + 1, 0x9E3779B97F4A7C15, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(values * self.power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.power[self.n - start]

    def alike(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many values are equal from ``a`` and from ``b`` > ``a`` on, or before them."""
        low, high = np.zeros(len(a), np.int64), a.copy() if back else self.n - b
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            equal = self.of(a - shift, middle) == self.of(b - shift, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _direct(values: np.ndarray, period: int) -> np.ndarray:
    """Start, length and period of each run of one short period."""
    edges = np.zeros(max(0, len(values) - period) + 2, np.int8)
    edges[1:-1] = values[period:] == values[: max(0, len(values) - period)]
    start, end = (np.flatnonzero(np.diff(edges) == step) for step in (1, -1))
    return np.stack([start, end - start + period, np.full(len(start), period)], axis=1)


def _selected(prints: Prints, scale: int, known: np.ndarray) -> np.ndarray:
    """The positions selected at a scale; ``known`` has all runs of periods below it."""
    code = mix(prints.of(np.arange(prints.n - scale + 1), scale))
    short = known[(ROUNDS * known[:, 2] <= scale) & (known[:, 1] >= scale)]
    inside = np.zeros(len(code) + 1, np.int64)
    np.add.at(inside, short[:, 0], 1)
    np.add.at(inside, short[:, 0] + short[:, 1] - scale + 1, -1)
    code[np.cumsum(inside)[:-1] > 0] = NEVER
    least = sliding(code, scale + 1, np.minimum)
    return np.flatnonzero((least != NEVER) & ((code[: len(least)] == least) | (code[scale:] == least)))


def find_runs(values: np.ndarray, longest: int | None = None) -> np.ndarray:
    """The start, length and smallest period of each run, in this order.

    No run is longer than ``longest``, which saves looking for longer periods.
    """
    runs = np.concatenate([_direct(values, p) for p in range(1, LONGEST_DIRECT + 1)])
    runs = runs[runs[:, 1] >= ROUNDS * runs[:, 2]]
    longest = min(len(values), longest or len(values))
    scale, prints = LONGEST_DIRECT + 1, Prints(values)
    while ROUNDS * scale <= longest:
        at = _selected(prints, scale, runs)
        context = prints.of(at, 2 * scale)
        order = np.argsort(context, kind="stable")
        a, b = at[order[:-1]], at[order[1:]]
        near = (context[order[:-1]] == context[order[1:]]) & (b - a >= scale) & (b - a < 2 * scale)
        a, b = a[near], b[near]
        before = prints.alike(a, b, back=True)
        found = np.stack([a - before, before + prints.alike(a, b) + b - a, b - a], axis=1)
        runs = np.concatenate([runs, found[found[:, 1] >= ROUNDS * found[:, 2]]])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also shows at multiples of its period, and from each of its rounds.
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([[True], ~again])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                words = find_words(part)
                rows, count = len(part.offsets) - 1, np.diff(words.first)
                # A value of its own between texts keeps runs within them.
                ends = mix(np.arange(1, rows, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                runs = find_runs(np.insert(hasher.words(part, words), words.first[1:-1], ends), int(count.max()))
                runs = runs[runs[:, 1] >= least_words]
                first = words.first[:-1] + np.arange(rows)
                row = np.searchsorted(first, runs[:, 0], "right") - 1
                again = np.zeros(len(words.start) + 1, np.int64)
                start = runs[:, 0] - row
                np.add.at(again, start + runs[:, 2], 1)
                np.add.at(again, start + runs[:, 1], -1)
                kept = np.cumsum(again) == 0
                changed, data, left = np.bincount(row, minlength=rows) > 0, part.data.tobytes(), []
                for i in range(rows):
                    split = data[part.offsets[i] : part.offsets[i + 1]].split()
                    if changed[i]:
                        split = [split[k] for k in np.flatnonzero(kept[words.first[i] : words.first[i + 1]])]
                    left.append(b" ".join(split))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - first[row], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
                bounds = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
                columns = [ids.slice(part.first, rows), pa.array(count), pa.ListArray.from_arrays(bounds, spans), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    return run


def collapse_loops(docs: DataFrame, *, least_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of each whole text, and leave one round of each.

    Words are runs of anything but ASCII white space, compared as they are. A run goes
    around four times or more and has ``least_words`` or more.

    Returns one row for each row of ``docs``: ``id``, ``n_words``, ``runs`` (by start, then
    period: ``start`` as a word number from 0, ``length`` and ``period`` in words) and
    ``collapsed``: the words that lie in no run after its first round, joined by one
    space. A null or empty text has no runs and collapses to an empty one. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(_collapse(least_words), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {runs}, collapsed string")
