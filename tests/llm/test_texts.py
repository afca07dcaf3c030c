"""Passages, copies and similar texts against brute force on a small corpus."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heapwatch.llm import copies, similar
from heapwatch.llm.components import components
from heapwatch.llm.copies import find_copies
from heapwatch.llm.similar import link_similar
from heapwatch.llm.substrings import cut_repeats


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


@pytest.mark.parametrize("window", [50, 7])
def test_passages_of_earlier_texts_are_cut(docs, texts, window):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        w = split(texts[i])
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    rows = {r.id: r for r in cut_repeats(docs.union(docs.limit(3)), window=window).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        w = split(text)
        cut = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                cut.update(range(k, k + window))
        row = rows[i]
        assert (row.n_words, row.n_removed) == (len(w), len(cut)), i
        kept = b" ".join(x for k, x in enumerate(w) if k not in cut)
        assert hashlib.sha256(kept).digest() == (row.words_sha256 if row.kept is None else hashlib.sha256(row.kept.encode()).digest())
        if row.spans is not None:
            assert {k for s in row.spans for k in range(s.start, s.end)} == cut


@pytest.mark.parametrize("memory_bytes", [1 << 20, 2_000])
def test_copies_keep_the_first_even_if_tables_spill(docs, texts, memory_bytes, monkeypatch):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i in sorted(texts):
        groups.setdefault(normal[i], []).append(i)
    rows = find_copies(docs, memory_bytes=memory_bytes).collect()
    assert sorted(r.id for r in rows) == sorted(texts)
    for r in rows:
        group = groups[normal[r.id]]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), group[0] == r.id)
        assert bytes(r.sha256) == hashlib.sha256(normal[r.id].encode()).digest()


def test_table_compares_whole_texts_when_hashes_are_equal():
    table = copies.TextTable()
    entries = [table.put(5, f"text {i % 100}".encode(), [i], 1) for i in range(300)]
    assert len(table.texts) == 100 and entries[:100] == entries[100:200] == list(range(100))
    assert table.ids[3] == [3, 103, 203]


def test_similar_texts_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = split((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                    component[i] = component[j] = min(component[i], component[j])
    rows = {r.id: (r.size, r.component) for r in link_similar(docs).collect()}
    assert rows == {i: (len(sets[i]), component[i]) for i in texts}
    assert component[5] == component[7] == 4 and component[12] == 11


def test_a_large_group_of_edited_copies_is_one_component(spark):
    # Made up: each copy of one text has a few words of its own.
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(base[:k] + [f"own{i}"] + base[k + 1 :])) for i in range(60) for k in [3 * i]]
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).agg(F.min("component"), F.max("component")).first()
    assert tuple(found) == (0, 0)


def test_rare_links_between_letters_on_one_template_are_found(spark, monkeypatch):
    # Made up: every letter fills each gap of the template with one of two words. Three
    # letters repeat most choices of another one; all others are about 0.6 alike. All but a
    # few of their regions are large, and are compared in several blocks.
    monkeypatch.setattr(similar, "BLOCK", 60)
    rng = np.random.default_rng(3)
    choices = rng.integers(0, 2, (600, 150))
    for i in (300, 410, 520):
        choices[i] = np.where(rng.random(150) < 0.85, choices[i - 250], 1 - choices[i])
    letters = [(i, " ".join(f"choice{c} a{gap} b{gap} c{gap}" for gap, c in enumerate(chosen))) for i, chosen in enumerate(choices.tolist())]
    # Each gap filled otherwise changes the two pairs of words around it, the first gap one.
    pairs, changed = 4 * 150 - 1, np.array([1] + [2] * 149)
    differ = (choices * changed) @ (1 - choices).T + ((1 - choices) * changed) @ choices.T
    links = np.argwhere(np.tril(100 * (pairs - differ) >= 75 * (pairs + differ), -1)).tolist()
    assert links == [[300, 50], [410, 160], [520, 270]]
    found = link_similar(spark.createDataFrame(letters, "doc_id long, text string"), length=2)
    assert [[r.id, r.component] for r in found.filter("id != component").orderBy("id").collect()] == links


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 500) for i in range(1, 40)] + [(7, 7), (9, 8), (8, 9)]
    rows = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert rows == {i: 100 for i in range(101, 161)} | {500 + i: 500 for i in range(1, 40)} | {9: 8}


def test_no_rows(no_docs):
    assert cut_repeats(no_docs).count() == find_copies(no_docs).count() == link_similar(no_docs).count() == 0
