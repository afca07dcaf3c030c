"""Mixing, shards and token files: exact laws and round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heapwatch.llm.mixture import mix, plan_mix, split_blocks, targets
from heapwatch.llm.shards import cut_shards
from heapwatch.llm.tokens import read_tokens, write_tokens
from heapwatch.sources.workspace import run_dir, saved

HOW = {"weights": [5, 2, 1], "share": 1.5, "most_epochs": 2}


def test_targets_are_shared_by_weight_up_to_the_limit():
    # "a" weighs 5 of 8 but can give 200 words at most; 2:1 share the other 1300.
    found = targets({"b": 500, "a": 100, None: 400}, [5, 2, 1], 1.5, 2)
    assert found == pytest.approx({"a": 200, "b": 866.6666666, None: 433.3333333}, rel=1e-6)
    assert targets({}, [1], 1.5, 2) == {}
    assert targets({"a": 0}, [1], 1.5, 2) == {"a": 0}


def test_the_splitting_tree_uses_every_block_once():
    blocks = [1000, 0, 37, 5]
    parts = split_blocks(blocks, 7, np.random.default_rng(1))
    assert np.sum(parts, axis=0).tolist() == blocks
    sizes = [sum(p) for p in parts]
    assert max(sizes) - min(sizes) <= 2


def test_mix_meets_every_target(docs, texts):
    rows = plan_mix(docs, **HOW).collect()
    again = plan_mix(docs.repartition(3), **HOW).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, longest = Counter(), {}, Counter()
    for r in rows:
        assert r.size == len((texts[r.id] or "").encode().split())
        assert len(r.draws) <= 2 and all(d.words == r.size for d in r.draws)
        taken[source[r.id]] += sum(d.words for d in r.draws)
        target[source[r.id]] = r.target
        longest[source[r.id]] = max(longest[source[r.id]], r.size)
    assert len(rows) == len(texts)
    assert all(abs(taken[s] - target[s]) <= 0.5 + longest[s] / 2 for s in target)


def test_mix_comes_as_near_to_a_target_as_whole_documents_can(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', 10) as text", "concat('s', id % 3) as source")
    rows = plan_mix(docs, weights=[5, 2, 1], share=0.77).groupBy("source_size", "target").agg(F.sum(F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)")).alias("taken")).collect()
    assert len(rows) == 3
    assert all(r.taken == 10 * round(r.target / 10) for r in rows)


def test_mixed_rows_keep_their_columns(docs):
    rows = mix(docs, **HOW)
    assert rows.columns == docs.columns
    plan = {r.id: r for r in plan_mix(docs, **HOW).collect()}
    found = defaultdict(list)
    for r in rows.collect():
        found[r.doc_id].append(len(r.text.encode().split()))
        assert r.n_chars == len(r.text)
    assert {i: sorted(w) for i, w in found.items()} == {i: sorted(d.words for d in r.draws) for i, r in plan.items() if r.draws}


@pytest.mark.parametrize("segments", [4096, 4])
def test_shards_are_as_small_as_whole_groups_allow(docs, texts, segments):
    groups: dict[str, list] = {}
    for i in sorted(texts):
        groups.setdefault(texts[i] or "", [i, 0])[1] += len((texts[i] or "").encode()) + 1
    sizes = [size for _, size in sorted(groups.values())]

    def fits(capacity: int) -> bool:
        shards, room = 1, capacity
        for size in sizes:
            if size > room:
                shards, room = shards + 1, capacity
            room -= size
        return shards <= 5

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
    total, slots, of = Counter(), defaultdict(list), {}
    for r in cut_shards(docs, 5, segments=segments).collect():
        text = texts[r.id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert of.setdefault(text, r.shard) == r.shard
        total[r.shard] += r.size
        slots[r.shard].append((r.slot, r.id))
    assert max(total.values()) == best
    assert all([s for s, _ in sorted(x)] == list(range(len(x))) and [i for _, i in sorted(x)] == sorted(i for _, i in x) for x in slots.values())


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_token_files_give_back_every_text(spark, docs, texts, name, by_word):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Made up: text that looks like a special token, in both cases.
    odd = {100: "a <|endoftext|> b", 101: "A <|ENDOFTEXT|> B", 102: "It's <|startoftext|>x"}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    corpus = run_dir(spark, "test-tokens")
    write_tokens(rows, corpus, file, end_id=2, by_word=by_word)
    tokenizer, start = Tokenizer.from_file(file), 0
    found = {r.id: r for r in read_tokens(spark, corpus, batch_tokens=500).collect()}
    assert found.keys() == texts.keys() | odd.keys()
    for i, text in sorted((texts | odd).items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i].start == start and found[i].n_tokens == len(ids)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_a_shuffled_mix_keeps_its_order_in_the_files(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mixed, corpus = saved(mix(docs, **HOW), "test-mix"), run_dir(spark, "test-mixed-tokens")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        write_tokens(mixed, corpus, file, end_id=2, by_word=True, as_stored=True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    drawn = plan_mix(docs, **HOW).select("id", F.explode("draws").alias("draw")).orderBy("draw.shard", "draw.place").collect()
    rows = read_tokens(spark, corpus).orderBy("start").collect()
    assert [r.id for r in rows] == [r.id for r in drawn] != sorted(r.id for r in drawn)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()


def test_no_rows(spark, no_docs):
    assert plan_mix(no_docs, **HOW).count() == mix(no_docs, **HOW).count() == cut_shards(no_docs, 8).count() == 0
    corpus = run_dir(spark, "test-no-tokens")
    write_tokens(no_docs, corpus, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert read_tokens(spark, corpus).count() == 0
