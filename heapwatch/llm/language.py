"""Identify the language of texts with averaged subword embeddings.

A subword is a run of two to four bytes of a lower-cased word, where the white
space beside a word belongs to it. Subwords are hashed to rows of an embedding
table; a text is the average of its subwords' rows, and a linear softmax layer
gives each language's probability. Both are trained by stochastic gradient descent,
one text at a time, on a bounded number of labelled texts for each language.

A tenth of these texts is not trained on. It sets the temperature that makes the
probabilities of the answers true: of those given with 0.9, nine in ten are
right. Texts whose best answer is still unlikely can then be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.words import WHITE_SPACE, TextSlice, text_slices

SUBWORDS = (2, 3, 4)
UNDETERMINED = "und"

_CODES = np.arange(256, dtype=np.uint32)
_CODES[65:91] += 32
_CODES[WHITE_SPACE] = 32
_CODES = (_CODES + 1) * np.uint32(2654435761)


def subwords(text: TextSlice, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The table row of the subword that starts at each byte, and whether there is one."""
    n = len(text.data)
    if n < length:
        return np.empty(0, np.uint32), np.empty(0, bool)
    codes, space = _CODES[text.data], WHITE_SPACE[text.data]
    size = n - length + 1
    hashed, valid = np.zeros(size, np.uint32), np.ones(size, bool)
    for i in range(length):
        hashed = hashed * np.uint32(0x01000193) ^ codes[i : i + size]
        if 0 < i < length - 1:
            valid &= ~space[i : i + size]
    # No subword holds two texts.
    for edge in text.offsets[1:-1]:
        valid[max(0, edge - length + 1) : edge] = False
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    return hashed >> np.uint32(32 - bits), valid


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has the share of each language in the score of each subword: the
    embeddings times the output layer, which together are linear."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: TextSlice) -> np.ndarray:
        """One row for each text of the slice."""
        rows = len(text.offsets) - 1
        bits = int(np.log2(len(self.table) - 1))
        total, count = np.zeros((rows, len(self.languages))), np.zeros(rows)
        for length in SUBWORDS:
            at, valid = subwords(text, length, bits)
            if not len(at):
                continue
            # The last row is zero; it stands for bytes where no subword starts, and for the end.
            values = self.table[np.append(np.where(valid, at, len(self.table) - 1), len(self.table) - 1)]
            start = np.minimum(text.offsets[:-1], len(at))
            empty = (np.diff(text.offsets) == 0) | (text.offsets[:-1] >= len(at))
            total += np.where(empty[:, None], 0, np.add.reduceat(values, start, axis=0))
            count += np.where(empty, 0, np.add.reduceat(np.append(valid, False), start, dtype=np.int64))
        return softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], *, bits: int = 16, width: int = 16, epochs: int = 5, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit a model to labelled texts. Without any, it knows no language."""
    if not texts:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros(0, np.float32), 1.0)
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, ((1 << bits) + 1, width)).astype(np.float32)
    vectors[-1] = 0
    output, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = [at[valid] for at, valid in (subwords(TextSlice(0, 1, data, np.array([0, len(data)])), n, bits) for n in SUBWORDS)]
        at, count = np.unique(np.concatenate(found), return_counts=True)
        bags.append((at, (count / max(1, count.sum())).astype(np.float32)))
    truth = np.array([languages.index(x) for x in labels], int)
    order = rng.permutation(len(texts))
    held, seen = order[: len(order) // 10], order[len(order) // 10 :]
    steps, step = max(1, epochs * len(seen)), 0
    for _ in range(epochs):
        for i in rng.permutation(seen):
            at, weight = bags[i]
            text = weight @ vectors[at]
            error = softmax(text @ output + bias)
            error[truth[i]] -= 1
            now = np.float32(rate * (1 - step / steps))
            back = output @ error
            output -= now * np.outer(text, error)
            bias -= now * error * np.float32(0.1)
            # Scaled by the number of subwords, since each has that small a share.
            vectors[at] -= now * np.outer(weight * len(weight) ** 0.5, back)
            step += 1
    scores = np.array([bags[i][1] @ vectors[bags[i][0]] @ output + bias for i in held]).reshape(len(held), len(languages))
    scales = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(held)), truth[held]] + 1e-9).sum() for t in scales]
    return LanguageModel(languages, vectors @ output, bias, float(scales[int(np.argmin(loss))]) if len(held) else 1.0)


def train_on(docs: DataFrame, *, rows_per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", **how) -> LanguageModel:
    """Fit a model to about ``rows_per_language`` rows of each language, chosen by a
    hash of the id. Rows without a text or a language teach nothing."""
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language")).filter("text is not null and language is not null")
    counts = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return train([], [], **how)
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*(F.lit(x) for language, n in counts.items() for x in (language, rows_per_language / n)))
    sample = sorted(rows.filter(part < share[F.col("language")]).collect())
    return train([r.text for r in sample], [r.language for r in sample], **how)


def _identify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                rows = len(part.offsets) - 1
                if model.languages:
                    chances = model.probabilities(part)
                    best = chances.argmax(axis=1)
                    score, names = chances[np.arange(rows), best], [model.languages[i] for i in best]
                else:
                    score, names = np.zeros(rows), [UNDETERMINED] * rows
                for row in range(rows):
                    data = part.data[part.offsets[row] : part.offsets[row + 1]]
                    # Latin letters are found at a glance.
                    if not ((data[:64] | 32) - np.uint8(97) < 26).any() and not any(map(str.isalpha, data.tobytes().decode())):
                        names[row], score[row] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([ids.slice(part.first, rows), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["id", "language", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text.

    Returns one row for each row of ``docs``: ``id``, ``language`` and ``score``, the
    calibrated probability that the answer is right. A text that is null or has no
    letter is ``und`` with score 0, as is every text for a model without languages.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_identify(model), f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, *, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is known with at least ``least_score``.

    Rejects texts without letters, and those whose likeliest language is more likely
    wrong than right. Rows keep their columns and partitions.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = pa.RecordBatch.from_arrays([batch.column(names.index(id_col)), batch.column(names.index(text_col))], ["id", "text"])
            found = pa.Table.from_batches(_identify(model)(iter([pair]))) if len(batch) else None
            if found:
                yield batch.filter(pa.array([name != UNDETERMINED and s >= least_score for name, s in zip(*(found.column(c).to_pylist() for c in ("language", "score")))]))

    return docs.mapInArrow(run, docs.schema)
