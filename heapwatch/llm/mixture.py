"""Mix the sources of a corpus to target weights.

1. ``targets``: how many words the mix takes from each source. The weights share
   out the wanted total; no source is taken more often than ``most_epochs``
   allows, and what it can't give is shared out again among the others.
2. Each source is dealt by a hash of the id to ``BLOCKS`` blocks, in an order that
   is a random permutation. The mix takes whole passes over the source, then
   blocks until the target is met, and from the last block as many documents as come
   nearest to it. Documents are taken whole, so a target is missed by half a document at most.
3. A splitting tree shares the blocks out among the output shards. At each
   node the blocks of all sources together are divided between the two halves of
   its shards by a multivariate hypergeometric draw, as if they had been
   shuffled and cut in two. The quotas of all shards add up to the blocks taken.
4. Each shard draws its quota of each source's permuted blocks, disjoint from those
   of other shards, and shuffles what it has drawn by ``place``.

Only one row for each source ever reaches the application; the documents are
read once and keep their partitions.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heapwatch.sources.workspace import saved

BLOCKS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: list[float], share: float, most_epochs: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` times all words, by weight, but
    never over ``most_epochs`` times a source's own.

    Sources take the weights in turn, repeating, in order of their names by
    code point, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, cycle(weights)))
    limit = {s: float(most_epochs * sizes[s]) for s in order}
    found: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while free := [s for s in order if s not in found]:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total >= limit[s]]
        if not full:
            found |= {s: left * weight[s] / total for s in free}
        found |= {s: limit[s] for s in full}
        left -= sum(limit[s] for s in full)
    return found


def split_blocks(blocks: list[int], shards: int, rng: np.random.Generator) -> list[list[int]]:
    """Each shard's number of blocks of each source; they add up to ``blocks``."""
    if shards == 1:
        return [blocks]
    left = shards // 2
    total = sum(blocks)
    part = rng.multivariate_hypergeometric(blocks, total * left // shards, method="marginals").tolist()
    rest = [b - p for b, p in zip(blocks, part)]
    return split_blocks(part, left, rng) + split_blocks(rest, shards - left, rng)


def _block(id_col: Column, seed: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(F.lit(seed), id_col), 20), F.lit(BLOCKS)).cast("int")


def plan_mix(
    docs: DataFrame,
    *,
    weights: list[float],
    share: float,
    most_epochs: float = 2,
    shards: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often, and in which shards, the mix takes each document.

    Returns one row for each row of ``docs``: ``id``, ``size`` (words, that is runs
    of anything but ASCII white space), ``source_size``, ``target`` (words the mix
    takes from its source) and ``draws``: an array with, for each time it is taken,
    the ``shard``, the ``place`` to sort by within the shard, and ``words``, which is
    always ``size``: the last document of a source is taken whole or not at all,
    whichever comes nearer to the target.

    A null text has no words, and a document without words is never taken. A null
    source is a source of its own. Rows without an id are left out; rows that repeat
    an id are taken or left together. Other columns are ignored. The same ``seed``
    gives the same mix. There must be few enough sources for their names to be
    held in memory.
    """
    spark = docs.sparkSession
    rows = saved(
        docs.filter(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _block(F.col(id_col), seed).alias("block"),
        ),
        "mix-sizes",
    )
    by_block = Window.partitionBy("source").orderBy("block")
    # At most BLOCKS rows for each source.
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(by_block) - F.col("words"))
    sizes = {r.source: r.words for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    target = targets(sizes, weights, share, most_epochs)
    goals = []
    for source, size in sizes.items():
        passes, rest = divmod(round(target[source]), size) if size else (0, 0)
        goals.append((source, size, target[source], passes, rest))
    columns = f"source {rows.schema['source'].dataType.simpleString()}, source_size long, target double, passes int, rest long"
    goal = spark.createDataFrame(goals, columns)
    # The block of each source in which its last words lie.
    last = {
        r.source: (r.block, r.rest - r.before)
        for r in blocks.join(F.broadcast(goal), blocks.source.eqNullSafe(goal.source))
        .filter("before < rest and rest <= before + words")
        .select(blocks.source, "block", "before", "rest")
        .collect()
    }
    drawn = [passes * BLOCKS + (last[source][0] + 1 if source in last else 0) for source, _, _, passes, _ in goals]
    quotas = np.array(split_blocks(drawn, shards, np.random.default_rng(seed))).reshape(shards, len(goals))
    ends = quotas.cumsum(axis=0).T.tolist()
    plan = spark.createDataFrame(
        [(*g, *last.get(g[0], (-1, 0)), e) for g, e in zip(goals, ends)],
        f"{columns}, last_block int, last_words long, ends array<long>",
    ).withColumnRenamed("source", "of")
    planned = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Only the last block of each source needs its documents in order.
    order = F.xxhash64(F.lit(seed + 1), "id")
    before = F.sum("size").over(Window.partitionBy("source").orderBy(order, "id").rowsBetween(Window.unboundedPreceding, -1))
    missing = F.col("last_words") - F.coalesce(before, F.lit(0))
    inside = planned.filter("block = last_block").withColumn("extra", F.when(2 * missing >= F.col("size"), F.col("size")).otherwise(0))
    outside = planned.filter("block != last_block").withColumn("extra", F.when(F.col("block") < F.col("last_block"), F.col("size")).otherwise(0))

    def draw(time: Column) -> Column:
        rank = time * BLOCKS + F.col("block")
        return F.struct(
            F.size(F.filter("ends", lambda end: end <= rank)).alias("shard"),
            F.xxhash64(F.lit(seed + 2), "id", time).alias("place"),
            F.when(time < F.col("passes"), F.col("size")).otherwise(F.col("extra")).alias("words"),
        )

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.col("passes")), draw), lambda d: d["words"] > 0)
    return inside.unionByName(outside).select("id", "size", "source_size", "target", draws.alias("draws"))


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each time it is taken, in shards.

    Takes the arguments of ``plan_mix`` and returns the columns of ``docs``. Rows of
    one shard lie together in one order, shuffled.
    """
    draws = plan_mix(docs, id_col=id_col, text_col=text_col, **how).dropDuplicates(["id"])
    drawn = draws.select(F.col("id").alias("__id"), F.explode("draws").alias("__draw"))
    rows = docs.join(drawn, F.col(id_col) == F.col("__id")).repartitionByRange("__draw.shard", "__draw.place").sortWithinPartitions("__draw.shard", "__draw.place")
    return rows.select(docs.columns)
