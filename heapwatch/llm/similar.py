"""Link texts with similar sets of word shingles: a join in the Jaccard metric space.

One minus the Jaccard similarity of two sets is a metric. Pivots cut its space into
Voronoi regions, so that only texts of one region are compared, and the triangle
inequality tells which of those need not be.

Two texts on unrelated matters are at distance one from each other, the largest
there is. With texts as the first pivots, nearly every text would thus be as
far from one as from another, lie on every boundary, and be copied to every region.
So there are two levels:

1. The first pivots are sets of one shingle, and a text is as near to one of its own
   shingles as to another. Shingles are therefore put in one order, rare ones first.
   The first one is the text's region, and the next ones are the boundaries it lies on.
   Two linked sets have all but ``100 - percent`` per cent of either in common, so that many
   first shingles and one more hold one that they share. With a few more to each text
   they share several: texts that share fewer with any others are done, and the rest leave
   their largest regions. No link is lost, and passages that many texts have bring none together.
2. Within a region, the pivot is its most central text. All others are measured against
   it exactly, and linked to it if they are within the threshold. Regions whose texts
   are then not all connected are searched for every other link. By the triangle
   inequality, two texts can only be linked if their distances to the pivot differ by
   no more than the threshold.

A large region that stays apart holds texts that are somewhat similar, such as letters
on one template. There, every two texts that are not yet connected are compared by short
bitmaps of their sets, which differ in no more bits than the sets do in shingles. So
they rule out most pairs and never a link; the others are measured exactly. Large
regions are compared in blocks, so that none is left to a single task.

Texts with equal sets are one text throughout, and a group of similar texts is
compared with few pivots, not pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.llm.components import components
from heapwatch.llm.words import Hasher, TextSlice, find_words, text_slices, window_fits
from heapwatch.sources.workspace import discard, saved

#: Shingles are counted by the first bits of their hashes.
COUNTED_BITS = 16
#: One in so many shingles of a text is looked up beyond those that hold a common one.
MORE = 20
#: Texts whose copies a task knows at a time.
KNOWN_TEXTS = 1 << 17
SMALL = 8
#: Texts in a block of a large region. Each text is copied once for every block.
BLOCK = 2000
#: Bytes of texts that a task takes at a time.
BATCH_BYTES = 2 << 20


def shingle_rows(text: TextSlice, hasher: Hasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of a slice, and where each text's begin (one entry
    more than texts). A text of fewer words is one shingle."""
    words = find_words(text)
    hashes = hasher.words(text, words)
    fits = np.flatnonzero(window_fits(words, length))
    found = hasher.windows(hashes, length)[fits]
    first = np.searchsorted(fits, words.first)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < length))
    whole = [hasher.windows(hashes[words.first[i] : words.first[i + 1]], count[i])[0] for i in short]
    found = np.insert(found, first[short], np.array(whole, np.uint64))
    first = first + np.searchsorted(short, np.arange(len(first)))
    return found, first


def rare_first(texts: DataFrame, length: int) -> np.ndarray:
    """What to put in place of the first bits of a shingle's hash, so that shingles with
    rarer bits have lower numbers. Counts the shingles of all texts."""
    rest = np.uint64(64 - COUNTED_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(fold_case=True), np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount((shingle_rows(part, hasher, length)[0] >> rest).astype(np.int64), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bits", "n"])

    count, order = np.zeros(1 << COUNTED_BITS, np.int64), np.empty(1 << COUNTED_BITS, np.uint64)
    for r in texts.select("text").mapInArrow(run, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).collect():
        count[r.bits] = r.n
    order[np.argsort(count, kind="stable")] = np.arange(len(order), dtype=np.uint64) << rest
    return order


def _profile(length: int, percent: int, order: np.ndarray):
    """For each text its set's size and digest, and the regions it lies in; these only
    once for texts with equal sets, as far as the task remembers."""
    rest = np.uint64(64 - COUNTED_BITS)
    low = (np.uint64(1) << rest) - np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = Hasher(fold_case=True), set()
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                hashes, first = shingle_rows(part, hasher, length)
                placed = order[(hashes >> rest).astype(np.int64)] | hashes & low
                sizes, digests, regions = [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    shingles = np.unique(placed[a:b])
                    sizes.append(n := len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None)
                    regions.append(shingles[: 0 if digests[-1] in known else n * (100 - percent) // 100 + 1 + n // MORE].view(np.int64))
                    if len(known) == KNOWN_TEXTS:
                        known.clear()
                    known.add(digests[-1])
                columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(regions, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([ids.slice(part.first, len(sizes)), *columns], ["id", "size", "digest", "regions"])

    return run


def _bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each remainder of the hashes, set if an odd number of them have it.

    There are four to eight bits a shingle. Half the length is the exclusive or of both halves.
    """
    bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    count = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((count & 1).astype(bool)).tobytes()


def _sets(length: int):
    """The set of each text, its size and its bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(fold_case=True)
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                hashes, first = shingle_rows(part, hasher, length)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.first, len(sets)),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_bitmap(s) for s in sets], pa.binary()),
                    ],
                    ["id", "shingles", "size", "bitmap"],
                )

    return run


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similarity of each text to its pivot."""
    for batch in batches:
        pivot, other = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("pivot_shingles", "shingles"))
        common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(pivot, other)]
        union = [len(x) + len(y) - n for x, y, n in zip(pivot, other, common)]
        yield pa.RecordBatch.from_arrays([*batch.select(["pivot", "id"]).columns, pa.array(common, pa.int64()), pa.array(union, pa.int64())], ["pivot", "id", "common", "union"])


def _possible_links(percent: int, every: bool):
    """Pairs within two blocks of a region that are not connected, but may be linked.

    If not ``every`` one, then for each text only the pair with the first such text.
    """

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        low, high, part, size, distance = (block.column(c).to_numpy() for c in ("low", "high", "part", "size", "distance"))
        component = block.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        bitmaps = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("bitmap")]
        length = np.array([len(x) for x in bitmaps])
        across = low[0] != high[0]
        taken = np.zeros(len(block), bool)
        pivots, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n in np.unique(length) if component.any() else ():
            longer = np.flatnonzero(length >= n)
            folded = np.stack([np.bitwise_xor.reduce(bitmaps[i].reshape(-1, n), axis=0) for i in longer])
            for i in np.flatnonzero(length == n):
                differ = np.bitwise_count(folded ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
                differ = np.maximum(differ, np.abs(size[longer] - size[i]))
                may = (100 + percent) * differ <= (100 - percent) * (size[longer] + size[i])
                # Unknown distances rule nothing out.
                may &= ~(np.abs(distance[longer] - distance[i]) > 1 - percent / 100 + 1e-9)
                may &= (component[longer] != component[i]) & ((length[longer] > n) | (longer > i))
                if across:
                    may &= part[longer] != part[i]
                if not every:
                    may &= ~taken[longer]
                    taken[longer[may]] = True
                others.append(longer[may])
                pivots.append(np.full(len(others[-1]), i))
        ids, pivot, other = block.column("id"), np.concatenate(pivots), np.concatenate(others)
        return pa.table({"pivot": ids.take(pivot), "pivot_size": size[pivot], "id": ids.take(other), "size": size[other]})

    return run


def link_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 75) -> DataFrame:
    """Group texts that are linked by similarity, directly or through others.

    A text's set holds its distinct shingles of ``length`` words, which are runs of
    anything but ASCII white space, with A-Z lower-cased. A text of fewer words is one
    shingle. Two texts are linked if their common shingles are at least ``percent``
    per cent of all their shingles.

    Returns one row for each id: ``id``, ``size`` (of the set) and ``component`` (the
    smallest id that links lead to, the text's own included).

    A text that is null or has no words has an empty set and no links. Rows without an
    id are left out, rows that repeat an id count once. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_profile(length, percent, rare_first(texts, length)), f"id {kind}, size long, digest binary, regions array<long>")
    profile = saved(found, "similar-profile", BATCH_BYTES)
    sizes = saved(profile.select("id", "size", "digest").dropDuplicates(["id"]), "similar-sizes")
    # Texts with equal sets are told apart by their smallest id; ``shown`` has their regions.
    shown = F.min(F.when(F.size("regions") > 0, F.col("id")))
    classes = saved(profile.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), shown.alias("shown"), F.min("size").alias("size")), "similar-classes")
    members = _members(profile.select("id", F.explode("regions").alias("region")), classes, percent)
    discard(profile)
    ids = saved(members.select("id").distinct(), "similar-ids")
    near = texts.join(ids, "id").dropDuplicates(["id"]).mapInArrow(_sets(length), f"id {kind}, shingles binary, size long, bitmap binary")
    sets = saved(near, "similar-sets", BATCH_BYTES)
    groups = _join_regions(members, sets, percent)
    discard(ids, sets)
    return (
        sizes.join(classes.select("digest", "first"), "digest", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("id", "size", F.coalesce("component", "first", "id").alias("component"))
    )


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows of regions with several texts, and how many these are (``n``)."""
    # Written first, here and below, as only then can Spark split a region with very many
    # texts in the join that follows.
    regions = saved(rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "similar-regions")
    shared = saved(rows.join(regions, "region"), name)
    discard(regions)
    return shared


def _members(rows: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The texts of each region that share enough shingles with others to be linked."""
    rows = _shared(rows, "similar-shared")
    shared = rows.groupBy("id").agg(F.count(F.lit(1)).alias("shared")).withColumnRenamed("id", "shown")
    # Linked sets share more regions than this, which depends on the smaller one.
    spare = F.floor(F.ceil(F.col("size") * percent / 100) / MORE)
    near = saved(classes.join(shared, "shown").filter(F.col("shared") > spare).select("shown", "first", "size"), "similar-near")
    # So a text can do without that many of its largest regions, in one order for all texts.
    largest = Window.partitionBy("shown").orderBy(F.desc("n"), "region")
    members = rows.join(near, F.col("id") == F.col("shown")).withColumn("place", F.row_number().over(largest)).filter(F.col("place") > spare)
    members = saved(members.select("region", F.col("first").alias("id"), "size"), "similar-members")
    discard(rows, near)
    kept = _shared(members, "similar-members")
    discard(members)
    return kept


def _join_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The smallest text that each can reach by the links within regions."""
    kind = sets.schema["id"].dataType.simpleString()
    shingles = sets.select("id", "shingles")
    pivot_shingles = shingles.toDF("pivot", "pivot_shingles")

    def measure(pairs: DataFrame) -> DataFrame:
        """The similarity of pairs whose sizes allow a link."""
        alike = 100 * F.least("size", "pivot_size") >= percent * F.greatest("size", "pivot_size")
        # Written first, so that Spark knows their size and leaves the sets in place if it can.
        pairs = saved(pairs.filter(alike).select("pivot", "id").distinct(), "similar-pairs")
        both = pairs.join(shingles, "id").join(pivot_shingles.join(pairs.select("pivot").distinct(), "pivot", "left_semi"), "pivot")
        measured = saved(both.mapInArrow(_measure, f"pivot {kind}, id {kind}, common long, union long"), "similar-measured")
        discard(pairs)
        return measured

    def linked(measured: DataFrame) -> DataFrame:
        return measured.filter(100 * F.col("common") >= percent * F.col("union")).select(F.col("pivot").alias("a"), F.col("id").alias("b"))

    def still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows of regions whose texts are not all connected, with their ``component``."""
        rows = saved(rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "similar-rest")
        apart = rows.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
        regions = saved(apart.select("region"), "similar-regions")
        apart = saved(rows.join(regions, "region"), "similar-apart")
        discard(rows, regions)
        return apart

    def possible(rows: DataFrame, every: bool) -> DataFrame:
        """Pairs of large regions; each two blocks of a region meet once."""
        parts = F.ceil(F.col("n") / BLOCK)
        rows = rows.join(sets.select("id", "bitmap"), "id").withColumn("part", F.pmod(F.xxhash64("id"), parts))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "n")
        return rows.groupBy("region", "low", "high").applyInArrow(_possible_links(percent, every), f"pivot {kind}, pivot_size long, id {kind}, size long")

    # The text that meets most others is the most central one, such as the original of
    # many edited copies. It is also the pivot of most regions with these texts.
    near = members.groupBy("id").agg(F.sum("n").alias("weight"))
    best = members.join(near, "id").groupBy("region").agg(F.max(F.struct("weight", "id", "size")).alias("p"))
    pivot = saved(best.select("region", F.col("p.id").alias("pivot"), F.col("p.size").alias("pivot_size")), "similar-pivots")
    rows = saved(members.join(pivot, "region"), "similar-rows")
    discard(members, pivot)
    measured = measure(rows.filter("id != pivot"))
    groups = components(linked(measured)).toDF("id", "component")

    far = measured.select("pivot", "id", (1 - F.col("common") / F.col("union")).alias("distance"))
    distance = F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.col("distance")).alias("distance")
    rest = still_apart(rows.join(far, ["pivot", "id"], "left").select("region", "id", "size", "n", distance), groups)
    discard(rows)
    few, many = rest.filter(F.col("n") <= SMALL), rest.filter(F.col("n") > SMALL)
    others = few.toDF("region", "pivot", "pivot_size", "n", "pivot_distance", "other").drop("n")
    near = F.coalesce(F.abs(F.col("distance") - F.col("pivot_distance")), F.lit(0)) <= 1 - percent / 100 + 1e-9
    pairs = few.join(others, "region").filter("pivot < id and component != other").filter(near).select("pivot", "pivot_size", "id", "size")
    # One link for each text connects most groups, so that few pairs are left to measure.
    found = linked(measure(pairs.unionByName(possible(many, every=False))))
    groups = components(groups.toDF("a", "b").unionByName(found)).toDF("id", "component")
    many = still_apart(many.drop("component"), groups)
    found = linked(measure(possible(many, every=True)))
    return components(groups.toDF("a", "b").unionByName(found)).toDF("id", "component")
