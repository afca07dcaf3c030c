"""Packing: no better packing exists of small instances, and every id comes back."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from heapwatch.llm.packing import best_fit, encode_pieces, fix_dominant, join_sequences, pack_pieces, plan_sequences
from heapwatch.llm.queries import packed_sequences


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=None)
def fewest(pieces: tuple[int, ...], capacity: int) -> int:
    """Sequences needed, by trying every company of the longest piece."""
    if not pieces:
        return 0
    best = len(pieces)

    def fill(first: int, room: int, left: tuple[int, ...]) -> None:
        nonlocal best
        best = min(best, 1 + fewest(left, capacity))
        for i in range(first, len(left)):
            if left[i] <= room and (i == first or left[i] != left[i - 1]):
                fill(i, room - left[i], left[:i] + left[i + 1 :])

    fill(0, capacity - pieces[0], pieces[1:])
    return best


def listed(counts: list[int]) -> tuple[int, ...]:
    return tuple(x for x in range(len(counts) - 1, 0, -1) for _ in range(counts[x]))


@pytest.mark.parametrize("seed", range(60))
def test_fixed_sets_never_cost_a_sequence(seed):
    rng = random.Random(seed)
    capacity = rng.choice([9, 14, 23])
    counts = [0] * (capacity + 1)
    for _ in range(9):
        counts[rng.randint(rng.choice([1, 2, 4]), capacity)] += 1
    best, left = fewest(listed(counts), capacity), list(counts)
    fixed = fix_dominant(left, capacity)
    assert sum(times for _, times in fixed) + fewest(listed(left), capacity) == best
    for held, _ in fixed:
        assert sum(length * n for length, n in held) <= capacity


def test_best_fit_is_the_plain_one():
    rng = random.Random(4)
    for capacity in (10, 31, 100):
        counts = [0] + [rng.choice([0, 0, 1, 5, 40]) for _ in range(capacity)]
        rooms: list[int] = []
        for length in listed(counts):
            best = min((r for r in rooms if r >= length), default=None)
            if best is not None:
                rooms.remove(best)
            rooms.append((capacity if best is None else best) - length)
        found = best_fit(counts, capacity)
        assert sorted(rooms) == sorted(capacity - sum(x * n for x, n in held) for held, times in found for _ in range(times))


def test_the_plan_does_not_grow_with_the_pieces():
    rng = np.random.default_rng(0)
    sizes = [len(plan_sequences([0, *rng.poisson(mean, 512)], 512)) for mean in (100, 100_000)]
    assert max(sizes) < 512 * 63


def test_every_id_comes_back_from_the_sequences(spark, docs, texts):
    # Made up: text that looks like a special token, and white space of all kinds.
    odd = {100: "a<|endoftext|> b", 101: "  two  \n\n three  \t", 102: "it's 12345 　日本 ß́ 👩‍👩‍👧", 103: " " * 5000}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    placed = pack_pieces(encode_pieces(rows, vocabulary(), capacity=500), capacity=500)
    sequences = {r.sequence: np.frombuffer(r.ids, "<u4") for r in join_sequences(placed).collect()}
    tokenizer, total, of = Tokenizer.from_file(vocabulary()), 0, defaultdict(list)
    for r in placed.collect():
        of[r.id].append((r.piece, r.start, r.length, sequences[r.sequence][r.offset : r.offset + r.length].tolist()))
    for i, text in (texts | odd).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(of.pop(i))
        assert [x for *_, part in pieces for x in part] == ids
        assert [p for p, *_ in pieces] == list(range(-(-len(ids) // 500))) and all(n == 500 for _, _, n, _ in pieces[1:])
        assert [start for _, start, *_ in pieces] == np.cumsum([0] + [n for _, _, n, _ in pieces[:-1]]).tolist()
        total += len(ids)
    assert not of and sum(map(len, sequences.values())) == total
    assert sorted(sequences) == list(range(len(sequences))) and max(map(len, sequences.values())) <= 500
    # With so few pieces, one sequence more than the tokens fill may be needed.
    assert len(sequences) <= -(-total // 500) + 1


def test_query(spark, tmp_path, docs, texts):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = packed_sequences(spark, str(tmp_path)).collect()
    found = {(r.doc_id, r.piece): r for r in rows}
    pieces = 0
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        start, piece = 0, 0
        while start < len(ids):
            end = start + (len(ids) - start - 1) % 2048 + 1
            r = found[i, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, end - start, zlib.crc32(ids[start:end].tobytes()))
            start, piece, pieces = end, piece + 1, pieces + 1
    assert len(rows) == pieces


def test_no_rows(no_docs):
    assert pack_pieces(encode_pieces(no_docs, vocabulary())).count() == 0


def test_repeated_rows_are_all_packed(docs, texts):
    few = docs.filter("doc_id in (8, 9, 11)")
    assert pack_pieces(encode_pieces(few.union(few), vocabulary())).count() == 6
