"""Find benchmark texts in a corpus by greedy string tiling.

A document may hold a benchmark text whole, in part, or with its sentences in another
order. Words are compared without case and punctuation.

1. Seeds: every run of five words of a benchmark text is hashed by Karp-Rabin. Documents
   are scanned once, and the runs they share with a benchmark text are its seeds.
2. Tiling: seeds in a row form a match. The longest match is marked as a tile, what
   overlaps it in either text is dropped, and the longest of what remains follows,
   until no match is left.
3. The share of a benchmark text's words under tiles tells if it has leaked.

A benchmark is small next to a corpus, but its size is not taken for granted: it is
sent to the tasks in blocks of bounded size, with one scan of the corpus for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.words import Hasher, TextSlice, find_words, row_of_word, text_slices, window_fits

BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
#: Pairs of places with one seed that are looked at together.
PAIRS = 1 << 20
#: Stand for no seed beside one in a benchmark text and in a document.
_IN_ITEM, _IN_TEXT = np.uint64(0), np.uint64(1)
#: ASCII characters that are neither letters nor digits.
BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def tile(at: np.ndarray, to: np.ndarray, count: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts that share ``count`` seeds in a row from the
    words ``at`` and ``to`` on.

    Returns the tiles as (first word here, first word there, length), longest first.
    """
    tiles = []
    while len(at):
        longest = np.flatnonzero(count == count.max())
        best = longest[np.lexsort((at[longest], (at - to)[longest]))[0]]
        a, b, n = int(at[best]), int(to[best]), int(count[best]) + seed - 1
        tiles.append((a, b, n))
        # Of each match, the seeds that overlap the tile here or there lie in two stretches.
        begin = np.sort([a - seed + 1 - at, b - seed + 1 - to], axis=0)
        end = np.maximum(begin + n + seed - 1, 0)
        first = np.concatenate([np.zeros(len(at), np.int64), *end])
        left = np.minimum(np.concatenate([*begin, count]), np.tile(count, 3)) - first
        free = left > 0
        at, to, count = np.tile(at, 3)[free] + first[free], np.tile(to, 3)[free] + first[free], left[free]
    return tiles


class Seeds:
    """The seeds of some benchmark texts, sorted by hash."""

    def __init__(self, texts: list[str], length: int) -> None:
        self.length, self.hasher = length, Hasher(fold_case=True)
        hashes, items, places, self.n_words = [], [], [], []
        for item, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            found, words = self._hash(TextSlice(0, 1, data, np.array([0, len(data)])))
            hashes.append(found)
            items.append(np.full(len(found), item))
            places.append(np.arange(len(found)))
            self.n_words.append(len(words.start))
        hashes = np.concatenate(hashes)
        items, places = np.concatenate(items), np.concatenate(places)
        before, after = _beside(hashes, np.diff(items, prepend=-1) != 0, _IN_ITEM)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.places, self.before, self.after = (x[order] for x in (hashes, items, places, before, after))
        # Tells at a glance that most runs of words are no seeds.
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes & np.uint64(len(self.maybe) - 1)] = True

    def _hash(self, text: TextSlice):
        words = find_words(text, BETWEEN)
        return self.hasher.windows(self.hasher.words(text, words), self.length), words

    def shared(self, text: TextSlice) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Row, benchmark text, and their matches: the words from which they share seeds in
        a row, and how many."""
        hashes, words = self._hash(text)
        fits = window_fits(words, self.length)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)] & fits)
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return
        row = row_of_word(words)
        before, after = _beside(np.where(fits, hashes, _IN_TEXT), np.diff(row[: len(fits)], prepend=-1) != 0, _IN_TEXT)
        # A word that is repeated here and there shares a seed at every pair of places. Only
        # where a match begins or ends is kept, from a bounded number of pairs at a time.
        begins, ends = [], []
        total = np.cumsum(count)
        for part in np.split(np.arange(len(at)), np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))):
            here = np.repeat(at[part], count[part])
            seed = np.repeat(low[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(len(here))
            for found, edge in ((begins, before[here] != self.before[seed]), (ends, after[here] != self.after[seed])):
                found.append(np.stack([here[edge], self.places[seed[edge]], self.items[seed[edge]]]))
        begins, ends = (x[:, np.lexsort((x[0], x[0] - x[1], x[2]))] for x in (np.concatenate(begins, axis=1), np.concatenate(ends, axis=1)))
        (at, to, item), count = begins, ends[0] - begins[0] + 1
        order = np.lexsort((at, item, row[at]))
        at, to, item, count = at[order], to[order], item[order], count[order]
        bounds = np.flatnonzero(np.r_[True, (np.diff(row[at]) != 0) | (np.diff(item) != 0), True])
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield int(row[at[a]]), int(item[a]), at[a:b] - words.first[row[at[a]]], to[a:b], count[a:b]


def _beside(hashes: np.ndarray, first: np.ndarray, none: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The hashes before and after each one, or ``none`` beyond the ends of its text."""
    before, after = np.roll(hashes, 1), np.roll(hashes, -1)
    before[first] = after[np.roll(first, -1)] = none
    return before, after


def _scan(items: list, texts: list[str], seed: int, coverage: float, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(texts, seed)
        tiles_type = pa.list_(pa.struct([("word", pa.int64()), ("item_word", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            ids, docs = batch.columns
            rows, found, shares, tiles = [], [], [], []
            for part in text_slices(docs):
                for row, item, *matches in seeds.shared(part):
                    tiling = tile(*matches, seed)
                    share = sum(n for _, _, n in tiling) / seeds.n_words[item]
                    if share >= coverage:
                        rows.append(part.first + row)
                        found.append(items[item])
                        shares.append(share)
                        tiles.append([{"word": a, "item_word": b, "length": n} for a, b, n in tiling])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(found, kind), pa.array(shares, pa.float64()), pa.array(tiles, tiles_type)],
                ["id", "item_id", "coverage", "tiles"],
            )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    coverage: float = 0.5,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents that hold at least ``coverage`` of the words of a benchmark text.

    Returns one row for each such pair: ``id``, ``item_id``, ``coverage`` (0 to 1) and
    ``tiles``, the matches of ``seed`` words and more, longest first, by their first
    word in either text.

    Texts that are null or have fewer than ``seed`` words match nothing. Rows that
    repeat an id or a benchmark text are matched each for themselves. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    kind = rows.schema[0].dataType.simpleString()
    found = []
    for items, texts, item_type, item_kind in _blocks(benchmark, item_col, item_text_col, block_bytes):
        schema = f"id {kind}, item_id {item_kind}, coverage double, tiles array<struct<word: long, item_word: long, length: long>>"
        found.append(rows.mapInArrow(_scan(items, texts, seed, coverage, item_type), schema))
    return reduce(DataFrame.unionByName, found)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[tuple[list, list[str], pa.DataType, str]]:
    """The benchmark's ids and texts in blocks of about ``block_bytes``, at least one."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).filter("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield part.column("item").to_pylist(), part.column("text").to_pylist() or [""], part.schema.field("item").type, items.schema[0].dataType.simpleString()


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.5, seed: int = 5, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows of ``docs`` that ``find_leaks`` would not report, with all their columns."""
    at = docs.columns.index(text_col)
    for items, texts, kind, _ in _blocks(benchmark, item_col, item_text_col, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], items: list = items, texts: list[str] = texts, kind: pa.DataType = kind) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                pair = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch.column(at)], ["id", "text"])
                for leaks in _scan(items, texts, seed, coverage, kind)(iter([pair])):
                    clean[leaks.column("id").to_numpy()] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
