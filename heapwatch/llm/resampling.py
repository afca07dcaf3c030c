"""Draw the documents of a corpus that are most like a target collection.

Features are short runs of words, hashed to buckets. A bucket's gain is how much more
often it is met in the target than in the corpus: the logarithm of the ratio of its two
shares, in thousandths. A document's weight is the sum of the gains of its features, and
adding Gumbel noise to the weights makes the highest scores a sample without replacement
in proportion to the importance of each document.

The sums are taken by bits. A document's bucket counts are sliced into planes, one for
each binary digit, which have a bit for each bucket; so are the signed gains, in two's
complement. The buckets that plane ``i`` of the counts and plane ``j`` of the gains have
in common add two to the power of ``i + j`` each. All is in integers, so weights are
exact and do not depend on how the rows are dealt out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.ordering import numbered
from heapwatch.llm.words import TextSlice, find_words, row_of_word, text_slices, window_fits
from heapwatch.sources.workspace import saved

_BYTES = np.arange(256)
#: Words are runs of ASCII letters, digits and whatever is not ASCII.
BETWEEN_WORDS = ~(np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)]) | (_BYTES >= 128))
LOWER = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES).astype(np.uint8)
#: Longer features are left to zlib one by one.
STEPS = 48


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC = _crc_table()


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of bytes, a byte of all runs at a time."""
    length = end - start
    order = np.argsort(-np.minimum(length, STEPS + 1), kind="stable")
    at, longer = start[order], np.bincount(np.minimum(length, STEPS + 1), minlength=STEPS + 2)[::-1].cumsum()[::-1]
    code = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for step in range(STEPS):
        n = longer[step + 1]
        code[:n] = CRC[(code[:n] ^ data[at[:n] + step]) & 0xFF] ^ (code[:n] >> 8)
    code = ~code
    for i in range(longer[STEPS + 1]):
        code[i] = zlib.crc32(data[at[i] + STEPS : end[order[i]]], int(code[i]))
    found = np.empty_like(code)
    found[order] = code
    return found


def bucketed(text: TextSlice, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and the bucket of each feature of a slice, and each row's number of words."""
    words = find_words(text, BETWEEN_WORDS)
    size = words.end - words.start
    # The same words, joined by one space.
    start = np.cumsum(size + 1) - size - 1
    joined = np.repeat(words.start - start, size + 1) + np.arange(int((size + 1).sum()))
    joined = LOWER[text.data[np.minimum(joined, len(text.data) - 1)]]
    joined[start + size] = 32
    rows, found = row_of_word(words), []
    for n in range(1, longest + 1):
        first = np.flatnonzero(window_fits(words, n))
        found.append((rows[first], crc32(joined, start[first], (start + size)[first + n - 1]) % np.uint32(buckets)))
    row, bucket = (np.concatenate(x) for x in zip(*found))
    return row, bucket.astype(np.int64), np.diff(words.first)


def bit_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes of signed integers, 64 buckets to a row, and the value of each plane."""
    digits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    bits = np.zeros((-(-len(gains) // 64) * 64, digits), np.uint64)
    bits[: len(gains)] = gains[:, None] >> np.arange(digits) & 1
    planes = np.bitwise_or.reduce(bits.reshape(-1, 64, digits) << np.arange(64, dtype=np.uint64)[:, None], axis=1)
    values = 1 << np.arange(digits)
    values[-1] *= -1
    return planes, values


def weigh(row: np.ndarray, bucket: np.ndarray, rows: int, planes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of gains over the features of each row."""
    width = len(planes)
    at, count = np.unique(row * (64 * width) + bucket, return_counts=True)
    weight = np.zeros(rows, np.int64)
    for digit in range(int(count.max(initial=0)).bit_length()):
        here = at[(count >> digit & 1).astype(bool)]
        word, first = np.unique(here >> 6, return_index=True)
        if len(word):
            plane = np.bitwise_or.reduceat(np.uint64(1) << (here & 63).astype(np.uint64), first)
            common = np.bitwise_count(plane[:, None] & planes[word % width])
            np.add.at(weight, word // width, (common @ values) << digit)
    return weight


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(bucketed(part, longest, buckets)[1], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for r in texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[r.bucket] = r.n
    return found


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, from its counts in both collections, with one added to each."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh_all(longest: int, buckets: int, planes: np.ndarray, values: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                row, bucket, n_words = bucketed(part, longest, buckets)
                columns = (n_words, np.bincount(row, minlength=len(n_words)), weigh(row, bucket, len(n_words), planes, values))
                yield pa.RecordBatch.from_arrays([ids.slice(part.first, len(n_words)), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    return run


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by their likeness
    to the texts of ``target``.

    Features are all runs of one to ``longest`` words, with A-Z lower-cased and repeats
    counted. Returns one row for each row of ``docs``: ``id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` (the weight with noise that only ``seed`` and
    the id decide) and ``rank``: 1, 2, 3 ... from the highest score, ties to the
    smaller id, and null for documents that are not drawn.

    A null or empty text has no features and weight 0. Rows without an id are left out,
    rows that repeat an id each count. An empty ``target`` favours the buckets that the
    corpus lacks. Other columns are ignored. Only the bucket counts reach the application.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    gains = gains_of(bucket_counts(rows, "text", longest, buckets), bucket_counts(target, target_col, longest, buckets))
    weighed = rows.mapInArrow(_weigh_all(longest, buckets, *bit_planes(gains)), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighed.withColumn("score", score).withColumns({"left_out": F.col("n_words") < least_words, "below": -F.col("score")}), "likeness")
    drawn = scored.filter("not left_out").count() * percent // 100
    placed = numbered(scored, ["left_out", "below", "id"], "place")
    return placed.select("id", "n_words", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
