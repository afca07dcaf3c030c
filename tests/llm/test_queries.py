"""The corpus queries over whole tables: every column against a plain definition."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from heapwatch.llm import queries
from heapwatch.sources.workspace import saved
from tests.llm.conftest import words


@pytest.fixture(scope="session")
def folder(spark, docs, texts, tmp_path_factory) -> str:
    """Tables of made-up texts, pages and labels."""
    to = str(tmp_path_factory.mktemp("corpus"))
    items = [(0, words(random.Random(1), 40)), (1, None), (2, texts[2])]
    pages = [(1, "u", "<article><p>One &amp; two</p><p>three</p></article>"), (2, None, None), (3, "w", "")]
    tables = {
        "documents": docs,
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string"),
        "labels": spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in texts if i % 4], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{to}/{name}.parquet")
    return to


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def fold(i: int, folds: int) -> int:
    return zlib.crc32(str(i).encode()) % folds


def test_repeated_passages(spark, folder, texts):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        w = split(texts[i])
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    expected = set()
    for i, text in texts.items():
        w = split(text)
        cut = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected.add((i, len(w), len(cut), sha(b" ".join(x for k, x in enumerate(w) if k not in cut))))
    assert {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_exact_copies(spark, folder, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    size = Counter(normal.values())
    keep = {t: min(i for i in normal if normal[i] == t) for t in size}
    expected = {(i, keep[t], size[t], keep[t] == i, sha(t.encode())) for i, t in normal.items()}
    assert {tuple(r) for r in queries.exact_copies(spark, folder).collect()} == expected


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = set(), 0
    for i in sorted(texts):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in queries.token_files(spark, folder).collect()} == expected


def test_mixed_sources(spark, folder, docs, texts):
    source, total, taken, longest = {r.doc_id: r.source for r in docs.collect()}, Counter(), Counter(), Counter()
    for i, text in texts.items():
        total[source[i]] += len(split(text))
        longest[source[i]] = max(longest[source[i]], len(split(text)))
    rows = queries.mixed_sources(spark, folder).collect()
    assert {(r.doc_id, r.size, r.source_size) for r in rows} == {(i, len(split(t)), total[source[i]]) for i, t in texts.items()}
    for r in rows:
        assert r.taken == len(r.shards) * r.size <= 2 * r.size and all(0 <= s < 8 for s in r.shards)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[source[r.doc_id]] - r.target) <= 0.5 + longest[source[r.doc_id]] / 2 for r in rows)
    assert len({s for r in rows for s in r.shards}) > 4


def test_models_hold_their_folds_out(spark, folder, texts):
    languages = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in languages.items()} == {i: fold(i, 4) == 2 for i in texts}
    assert {i for i, r in languages.items() if r.lang_pred == "und"} == {8, 9, 10, 17}
    toxic = {r.doc_id: r for r in queries.toxic_texts(spark, folder).collect()}
    assert {i: r.held_out for i, r in toxic.items()} == {i: fold(i, 5) == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in toxic.values())


def test_shards_and_pages(spark, folder, texts):
    rows = queries.balanced_shards(spark, folder).collect()
    sizes = {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == sizes
    assert all(r.law == "bytes" and 0 <= r.shard < 8 and r.grown_shard is None for r in rows)
    pages = {tuple(r) for r in queries.page_texts(spark, folder).collect()}
    assert pages == {(1, "u", "One & two\nthree", 15), (2, None, "", 0), (3, "w", "", 0)}


def test_the_pipeline_keeps_clean_documents_in_the_order_of_the_mix(spark, folder, docs, texts):
    stages, kept = dict(corpus_pipeline.STAGES), {}
    rows = docs
    for name in ("language", "similar", "benchmark", "mix"):
        rows = saved(stages[name](spark, rows, folder), f"test-{name}")
        assert rows.columns == docs.columns
        kept[name] = {r.doc_id for r in rows.collect()}
    # Without letters no language is known, and the benchmark has text 2.
    assert kept["language"] == texts.keys() - {8, 9, 10, 17}
    assert kept["language"] - kept["similar"] == {3, 5, 6, 7, 12, 15}
    assert kept["similar"] - kept["benchmark"] == {1, 2}
    assert kept["mix"] <= kept["benchmark"]
    found = stages["tokens"](spark, rows, folder).orderBy("start").collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows.collect())
    assert [r.doc_id for r in found] != sorted(r.doc_id for r in found)


def test_the_pipeline_takes_an_empty_table(spark, folder, no_docs):
    rows = no_docs
    for name, stage in corpus_pipeline.STAGES:
        rows = saved(stage(spark, rows, folder), f"test-empty-{name}")
    assert rows.count() == 0
