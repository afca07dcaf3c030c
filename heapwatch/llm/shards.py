"""Cut a corpus into shards of nearly equal size without splitting groups.

Groups of equal texts are atomic and stay in the order of their first id. The
smallest capacity that lets them fit ``shards`` contiguous shards is found by
binary search; whether a capacity is feasible is checked by filling the shards
greedily. The corpus is then cut where that filling cuts it.

The search runs on sums, not on groups: the ordered groups are summed in at most
``SEGMENTS`` segments, and only the segments in which a cut may fall are looked
at again at a finer width, until they are single groups. What the application
itself holds is bounded, and each look is one aggregate over a narrow table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.ordering import numbered
from heapwatch.sources.workspace import saved

SEGMENTS = 4096


class Segment(NamedTuple):
    """Groups ``first`` to ``last`` (exclusive), their total and largest size."""

    first: int
    last: int
    total: int
    largest: int


def fill(segments: list[Segment], capacity: int, fluid: bool = False) -> list[int]:
    """Fill shards greedily and return where each begins, but for the first.

    Segments are not split, so no filling of the groups themselves cuts earlier.
    With ``fluid``, segments of several groups are split anywhere, and a cut is
    placed after its segment, so no filling of the groups cuts later.
    """
    cuts, room = [], capacity
    for s in segments:
        if s.total <= room:
            room -= s.total
        elif fluid and s.last - s.first > 1:
            rest = s.total - room
            cuts += [s.last] * -(-rest // capacity)
            room = -rest % capacity
        elif s.total > capacity:
            cuts += [s.first] * (2 * -(-s.total // capacity))
            room = 0
        else:
            cuts.append(s.first)
            room = capacity - s.total
    return cuts


def least_capacity(segments: list[Segment], shards: int, fluid: bool = False) -> int:
    """The smallest capacity with which ``fill`` needs no more than ``shards``."""
    total = sum(s.total for s in segments)
    low = max([s.largest if fluid else s.total for s in segments] + [-(-total // shards)])
    high = max(total, low)
    while low < high:
        middle = (low + high) // 2
        if len(fill(segments, middle, fluid)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def find_cuts(groups: DataFrame, shards: int, segments: int = SEGMENTS) -> list[int]:
    """Where the shards begin, but for the first, in a table with the columns
    ``place`` (0, 1, 2 ...) and ``total``."""
    n = groups.agg(F.max("place")).first()[0]
    if n is None:
        return []
    width = -(-(n + 1) // segments)
    known = _look(groups, [(0, n + 1)], width)
    while True:
        low, high = least_capacity(known, shards, fluid=True), least_capacity(known, shards)
        # Any feasible filling between the two cuts within these ranges.
        early, late = fill(known, low), fill(known, high, fluid=True)
        late += [n + 1] * (len(early) - len(late))
        open_ = {s for s in known if s.last - s.first > 1 and any(a < s.last and s.first < b for a, b in zip(early, late))}
        if not open_:
            return fill(known, high)
        width = max(1, min(width // 2, -(-sum(s.last - s.first for s in open_) // segments)))
        finer = _look(groups, [(s.first, s.last) for s in open_], width)
        known = sorted([s for s in known if s not in open_] + finer)


def _look(groups: DataFrame, ranges: list[tuple[int, int]], width: int) -> list[Segment]:
    """Sums over ``width`` places each in some ranges."""
    joined: list[list[int]] = []
    for first, last in sorted(ranges):
        if joined and joined[-1][1] == first:
            joined[-1][1] = last
        else:
            joined.append([first, last])
    place = F.col("place")
    start = F.coalesce(*(F.when(place.between(a, b - 1), F.lit(a)) for a, b in joined))
    rows = (
        groups.withColumn("start", start)
        .filter("start is not null")
        .groupBy("start", F.floor((place - F.col("start")) / width).alias("step"))
        .agg(F.min("place"), F.max("place"), F.sum("total"), F.max("total"))
        .collect()
    )
    return sorted(Segment(a, b + 1, total, largest) for _, _, a, b, total, largest in rows)


def cut_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text", segments: int = SEGMENTS) -> DataFrame:
    """Give each document a shard, with equal texts together.

    The size of a document is its UTF-8 bytes plus one for a separator. The
    largest shard is as small as contiguous whole groups allow.

    Returns one row for each row of ``docs``: ``id``, ``size``, ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (0, 1, 2 ... within the shard, by id).

    A null text counts as empty. Rows without an id are left out, rows that
    repeat an id are all placed. Other columns are ignored. Without rows there
    are no shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.filter(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("text_sha256"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("text_sha256").agg(F.min("id").alias("first"), F.sum("size").alias("total"))
    # Rows that repeat an id may begin several groups.
    groups = saved(numbered(groups, ["first", "text_sha256"], "place"), "shard-groups")
    cuts = find_cuts(groups, shards, segments)
    shard = sum((F.when(F.col("place") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    dealt = rows.join(groups.select("text_sha256", shard.cast("int").alias("shard")), "text_sha256")
    return numbered(dealt.select("id", "size", "text_crc32", "shard"), ["shard", "id"], "slot", within="shard")
