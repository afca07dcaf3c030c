"""Pack documents into as few training sequences of equal length as possible.

Documents become token ids. Those longer than a sequence are cut into pieces, and pieces
are packed whole. How well they fit depends on their lengths alone, of which there are no
more than a sequence has tokens. So the packing is found on the number of pieces of each
length, and only these numbers reach the application:

1. Small sets of lengths that no other choice can beat are fixed for good: a piece that
   nothing fits beside, two that fill a sequence exactly, and two or three next to which
   every other company of the longest one is worse (Martello and Toth's dominance).
   Each takes as many sequences as there are such sets, and the instance shrinks.
2. The rest is packed from the longest piece down, each into the fullest sequence that has
   room for it.

The result is a list of patterns, which say how many pieces of which lengths share a
sequence, and how many sequences are alike. Pieces of one length are numbered, and their
numbers tell which sequence each goes to.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.ordering import numbered
from heapwatch.sources.workspace import saved

#: How byte-level vocabularies split a text before they look for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths that share a sequence, each with its number of pieces; and how many sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file, whose ids are in order of merging.

    Gives the same ids as the library that the file is made for, in a fifth of the time.
    """
    described = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    # Bytes that are not printable stand as the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encode(vocabulary: str, capacity: int, end_id: int):
    names = ["id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            of, rows, size = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                of += [i] * (len(edges) - 1)
                rows += [(piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
                size += len(ids)
                if size > 1 << 20 or i == len(batch) - 1:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *columns], names)
                    of, rows, size = [], [], 0

    return run


def encode_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each whole text, followed by ``end_id``, in pieces of at most
    ``capacity``.

    ``tokenizer_file`` describes a byte-level BPE as JSON. Only longer documents are cut.
    All their pieces have ``capacity`` ids but for the first, which may have fewer.

    Returns one row for each piece: ``id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text is the end id alone. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        vocabulary = source.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode(vocabulary, capacity, end_id), f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def fix_dominant(counts: list[int], capacity: int) -> list[Pattern]:
    """Take sets that no other choice can beat out of ``counts`` (pieces of each length)."""
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length] and (best := _dominant(counts, length, capacity - length)):
            pattern = tuple(Counter(best).items())
            times = min(counts[x] // n for x, n in pattern)
            for x, n in pattern:
                counts[x] -= n * times
            fixed.append((pattern, times))
    return fixed


def _dominant(counts: list[int], length: int, room: int) -> list[int] | None:
    """The company of a piece that is as good as any other, if one is."""

    def others(lengths: range, most: int) -> list[int]:
        """The first pieces of some lengths, without the piece itself."""
        found: list[int] = []
        for x in lengths:
            found += [x] * min(counts[x] - (x == length), most - len(found))
            if len(found) == most:
                break
        return found

    partner = others(range(room, 0, -1), 1)
    if not partner:
        return [length]
    if partner[0] == room:
        return [length, room]
    least = others(range(1, room + 1), 3)
    if len(least) < 2 or least[0] + least[1] > room:
        return [length, *partner]
    if len(least) == 3 and sum(least) <= room:
        return None
    # Two more fit at most. With the longest that fits goes the longest beside it, unless
    # two others fit that are both longer than that.
    third = [x for x in others(range(room - partner[0], 0, -1), 2) if x != partner[0] or counts[x] - (x == length) > 1][:1]
    longer = others(range(third[0] + 1 if third else 1, room + 1), 2)
    if len(longer) == 2 and sum(longer) <= room:
        return None
    return [length, *partner, *third]


def best_fit(counts: list[int], capacity: int) -> list[Pattern]:
    """Pack pieces from the longest down, each into the fullest sequence with room for it."""
    #: By the room that is left: sequences that are alike, and what they hold.
    open_: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = counts[length]
        for room in [*sorted(r for r in open_ if length <= r), capacity]:
            most = room // length
            if room == capacity and left:
                open_[room].append(((), -(-left // most)))
            waiting = open_.pop(room, [])
            while waiting and left:
                held, times = waiting.pop()
                full = min(times, left // most)
                part = left - full * most if full < times else 0
                for n, alike in ((most, full), (part, 1 if part else 0), (0, times - full - (part > 0))):
                    if alike:
                        open_[room - n * length].append(((*held, (length, n)) if n else held, alike))
                left -= full * most + part
            open_[room] += waiting
            if not left:
                break
    return [pattern for patterns in open_.values() for pattern in patterns]


def plan_sequences(counts: list[int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows of length, first piece of that length, first sequence, pieces in a sequence, and
    offset in it. There are at most some hundred for each length, however many pieces.
    """
    counts = list(counts)
    used, sequence, plan = [0] * (capacity + 1), 0, []
    for held, times in fix_dominant(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, n in held:
            plan.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray):
    first = plan[:, 0] << 48 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, start, sequence, n, offset = plan[np.searchsorted(first, length << 48 | number, "right") - 1].T
            where = (sequence + (number - start) // n, offset + (number - start) % n * length)
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, where)], [*kept.schema.names, "sequence", "offset"])

    return run


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Give each piece a sequence, and an offset in it.

    ``pieces`` has ``id``, ``piece`` and ``length`` (1 to ``capacity``) and any other
    columns, all of which are kept. Adds ``sequence`` (from 0) and ``offset``: the pieces
    of a sequence follow each other without a gap, and are ``capacity`` long in all at
    most. Rows that repeat an id are all placed. Without rows there are no sequences.
    """
    rows = saved(pieces, "pieces")
    counts = [0] * (capacity + 1)
    for r in rows.groupBy("length").count().collect():
        counts[r.length] = r["count"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = numbered(rows, ["length", "id", "piece"], "number", within="length")
    return placed.mapInArrow(_place(plan_sequences(counts, capacity)), f"{schema}, sequence long, offset long")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence (``sequence``, ``ids``), from pieces with their ``ids``."""
    held = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence").agg(F.unhex(F.concat_ws("", F.transform(held, lambda p: p["ids"]))).alias("ids"))
