"""Remove passages that repeat across documents, by level-wise doubling.

A passage of ``window`` words can only repeat if its halves do. So half-length
windows are compared first, and only those found in several documents are
extended to the full length, where the comparison decides:

1. Every document gives the half-length windows that have the least hash
   among the halves of some full window. Each full window thus holds one of
   them, the same in every copy, and about one word in thirteen gives a row.
2. Halves found in one document only end there. Around the others, the
   full windows are hashed (128 bits) and matched with the smallest id that
   starts the same window.
3. Words under a window that an earlier document also has are cut.

Documents with the same words as an earlier one need no windows: all their
words go. Copies therefore cost one narrow row each, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.words import Hasher, find_words, row_of_word, sliding, text_slices, window_fits
from heapwatch.sources.workspace import saved

NOTHING = np.uint64(2**64 - 1)


def _halves(text, words, hasher: Hasher, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-length windows, and for each full window the least
    hash among its halves (0 where none fits the text)."""
    half = (window + 1) // 2
    halves = np.where(window_fits(words, half), hasher.windows(hasher.words(text, words), half), NOTHING)
    least = sliding(halves, window - half + 1, np.minimum)
    return halves, np.where(window_fits(words, window), least, np.uint64(0))


def _profile(window: int):
    """One row for each text: its words' count and digest, and its selected halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                words = find_words(part)
                halves, least = _halves(part, words, hasher, window)
                reach = window - (window + 1) // 2
                # A half is selected if it is the least of some full window around it.
                around = np.zeros(len(least) + 2 * reach, np.uint64)
                around[reach : reach + len(least)] = least
                chosen = np.flatnonzero((sliding(around, reach + 1, np.maximum)[: len(halves)] == halves) & (halves != NOTHING)) if len(least) else np.empty(0, int)
                cut = np.searchsorted(chosen, words.first)
                raw = part.data.tobytes()
                rows = len(part.offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.first, rows),
                        pa.array(np.diff(words.first)),
                        pa.array([hashlib.sha256(b" ".join(raw[a:b].split())).digest() for a, b in zip(part.offsets[:-1], part.offsets[1:])], pa.binary()),
                        pa.array([np.unique(halves[chosen[a:b]]).view(np.int64) for a, b in zip(cut[:-1], cut[1:])], pa.list_(pa.int64())),
                    ],
                    ["id", "n_words", "words_sha256", "halves"],
                )

    return run


def _windows(window: int):
    """The full windows around repeated halves: hash, text and first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, second = Hasher(), Hasher(2)
        for batch in batches:
            ids, texts, halves = batch.columns
            for part in text_slices(texts):
                rows = len(part.offsets) - 1
                words = find_words(part)
                _, least = _halves(part, words, hasher, window)
                repeated = np.unique(halves.slice(part.first, rows).flatten().to_numpy()).view(np.uint64)
                at = np.flatnonzero(np.isin(least, repeated) & (least != 0))
                row = row_of_word(words)[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hasher.windows(hasher.words(part, words), window)[at].view(np.int64)),
                        pa.array(second.windows(second.words(part, words), window)[at].view(np.int64)),
                        ids.slice(part.first, rows).take(pa.array(row)),
                        pa.array((at - words.first[row]).astype(np.int32)),
                    ],
                    ["hash", "hash2", "id", "word"],
                )

    return run


def _cut(window: int):
    """The spans under repeated windows, and the words outside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, starts = batch.columns
            kept, removed, spans = [], [], []
            for text, first in zip(texts, starts):
                words = (text.as_py() or "").encode().split()
                first = np.unique(first.values.to_numpy())
                first = first[first + window <= len(words)]
                gap = np.flatnonzero(np.diff(first) > window)
                begin = first[np.r_[0, gap + 1]] if len(first) else first
                end = first[np.r_[gap, -1]] + window if len(first) else first
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(begin, end)])
                removed.append(int((end - begin).sum()))
                bounds = [0, *np.stack([begin, end], 1).ravel().tolist(), len(words)]
                kept.append(b" ".join(w for a, b in zip(bounds[::2], bounds[1::2]) for w in words[a:b]).decode())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())], ["id", "n_removed", "spans", "kept"])

    return run


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Find the passages of ``window`` words that an earlier document also has.

    Words are runs of anything but ASCII white space, compared as they are.
    A word is cut if a window over it also starts in a document with a smaller
    id; windows are judged on the input, not on what is left.

    Returns one row for each id: ``id``, ``n_words``, ``n_removed``, ``spans``
    (word ranges that are cut; null for a copy of an earlier document, which is
    cut whole), ``kept`` (the remaining words joined by one space; null where
    nothing is cut) and ``words_sha256`` (of all words joined by one space).

    A null or empty text has no words. Rows without an id are left out, rows
    that repeat an id count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    profile = saved(
        texts.mapInArrow(_profile(window), f"id {kind}, n_words long, words_sha256 binary, halves array<long>"), "repeats-profile"
    ).dropDuplicates(["id"])
    first = profile.groupBy("words_sha256").agg(F.min("id").alias("first"))
    halves = profile.join(first.select("first"), F.col("id") == F.col("first"), "left_semi").select("id", F.explode("halves").alias("half"))
    # Written first, here and below, as only then can Spark split a passage that very
    # many documents share in the join that follows.
    repeated = saved(halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("half"), "repeats-halves")
    extend = halves.join(repeated, "half").groupBy("id").agg(F.collect_list("half").alias("halves"))
    near = saved(texts.join(extend, "id"), "repeats-texts")
    windows = saved(near.mapInArrow(_windows(window), f"hash long, hash2 long, id {kind}, word int"), "repeats-windows")
    earliest = windows.groupBy("hash", "hash2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    earliest = saved(earliest, "repeats-earliest")
    starts = windows.join(earliest, ["hash", "hash2"]).filter("first < id").groupBy("id").agg(F.collect_list("word").alias("starts"))
    cut = near.select("id", "text").join(starts, "id").mapInArrow(
        _cut(window), f"id {kind}, n_removed long, spans array<struct<start: long, end: long>>, kept string"
    ).dropDuplicates(["id"])
    copy = (F.col("id") != F.col("first")) & (F.col("n_words") >= window)
    return (
        profile.drop("halves")
        .join(first, "words_sha256")
        .join(cut, "id", "left")
        .select(
            "id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(~copy, F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>"))).alias("spans"),
            F.when(copy, "").otherwise(F.col("kept")).alias("kept"),
            "words_sha256",
        )
    )
