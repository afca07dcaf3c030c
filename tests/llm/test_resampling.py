"""Importance resampling against a plain computation, feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from heapwatch.llm.queries import target_like_texts
from heapwatch.llm.resampling import bit_planes, crc32, draw_like, weigh


def features(text: str | None, longest: int) -> list[int]:
    folded = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return [zlib.crc32(b" ".join(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts: dict, target: list, *, percent: int, least_words: int, longest: int, buckets: int) -> dict:
    found = {i: [c % buckets for c in features(t, longest)] for i, t in texts.items()}
    corpus, wanted = Counter(b for f in found.values() for b in f), Counter(c % buckets for t in target for c in features(t, longest))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = {}
    for i, f in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i in texts if len(features(texts[i], 1)) >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[: percent * len(long) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 77)])
def test_weights_and_draw_match_plain_sums(spark, docs, texts, longest, buckets):
    like = [texts[1], "W1 w2", None, "", "x" * 3000]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(like)], "item_id long, text string")
    how = {"percent": 30, "least_words": 20, "longest": longest, "buckets": buckets}
    rows = {r.id: (r.n_features, r.weight, r.score, r["rank"]) for r in draw_like(docs, target, **how).collect()}
    assert rows == expected(texts, like, **how)
    assert sum(r[3] is not None for r in rows.values()) > 5


def test_query(spark, tmp_path, docs, texts):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[4])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = target_like_texts(spark, str(tmp_path))
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in rows.dtypes} == {"bigint"}
    want = expected(texts, [texts[4]], percent=10, least_words=20, longest=1, buckets=10_000)
    assert {r.doc_id: tuple(r)[1:] for r in rows.collect()} == want


def test_sums_by_bits_are_exact():
    rng = np.random.default_rng(1)
    gains = rng.integers(-20_000, 20_000, 1000)
    row, bucket = np.sort(rng.integers(0, 9, 50_000)), rng.integers(0, 1000, 50_000) % rng.integers(1, 1000, 50_000)
    assert weigh(row, bucket, 10, *bit_planes(gains)).tolist() == [gains[bucket[row == r]].sum() for r in range(10)]


def test_crc32_of_runs():
    data = np.random.default_rng(2).integers(0, 256, 5000).astype(np.uint8)
    ends = np.array([0, 1, 49, 48, 47, 50, 3000, 7])
    assert crc32(data, np.zeros(8, int) + 3, ends + 3).tolist() == [zlib.crc32(data[3 : e + 3].tobytes()) for e in ends]


def test_no_rows(no_docs, docs):
    assert draw_like(no_docs, docs).count() == 0
    assert draw_like(docs, no_docs).count() == docs.count()


def test_repeated_rows_are_all_weighed(docs, texts):
    rows = draw_like(docs.union(docs), docs).collect()
    assert len(rows) == 2 * len(texts) and len({(r.id, r.score) for r in rows}) == len(texts)
