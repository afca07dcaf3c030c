"""Periodic runs against brute force, on words drawn from few so that runs abound."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from heapwatch.llm.loops import collapse_loops, find_runs
from heapwatch.llm.queries import looping_texts


def brute_force(words: list, least_words: int = 4) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, unless a smaller period explains it."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            end = i
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(least_words, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(rng: np.random.Generator) -> np.ndarray:
    """Loops within loops between random words."""
    parts = []
    for _ in range(rng.integers(1, 6)):
        part = rng.integers(0, rng.integers(2, 50), rng.integers(1, 40))
        for _ in range(rng.integers(0, 3)):
            part = np.tile(part, rng.integers(1, 7))[: rng.integers(1, 900)]
            if rng.random() < 0.3:
                part[rng.integers(len(part))] = 99
        parts.append(part)
    return np.concatenate(parts)


@pytest.mark.parametrize("seed", range(150))
def test_runs_match_brute_force(seed):
    values = made_up(np.random.default_rng(seed))
    assert [tuple(r) for r in find_runs(values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7)).tolist()] == brute_force(values.tolist())


def test_texts_with_loops(spark, docs, texts):
    rng = np.random.default_rng(5)
    loops = {100 + i: " \n".join(f"w{x}" for x in made_up(rng)) for i in range(40)} | {200: "a a a a a", 201: "a a a a a a", 202: "é b " * 3 + "É b"}
    rows = docs.select("doc_id", "text", "id", "size").union(spark.createDataFrame([(i, t, "a", "b") for i, t in loops.items()], "doc_id long, text string, id string, size string"))
    found = {r.id: r for r in collapse_loops(rows.coalesce(2)).collect()}
    assert found.keys() == texts.keys() | loops.keys()
    for i, text in (texts | loops).items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words, 6) if len(words) < 5000 else []
        assert [tuple(r) for r in found[i].runs] == runs, i
        again = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found[i].n_words == len(words) and found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    assert len(found[14].runs) == len(found[201].runs) == 1 and not found[200].runs


def test_digests(spark):
    # Made up: a loop of two words, one of one word that is as long, and no text.
    rows = looping_texts(spark.createDataFrame([(1, "x" + " a b" * 5 + " c" * 10), (2, None)], "doc_id long, text string")).collect()
    empty = hashlib.sha256(b"").hexdigest()
    runs, kept = (hashlib.sha256(x).hexdigest() for x in (b"1,10,2\n11,10,1\n", b"x a b c"))
    assert sorted(map(tuple, rows)) == [(1, 2, 1, 10, 2, 5000, runs, kept), (2, 0, None, None, None, None, empty, empty)]


def test_no_rows(no_docs):
    assert collapse_loops(no_docs).count() == 0
