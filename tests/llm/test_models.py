"""Languages, toxicity, benchmark leaks and web pages on made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from heapwatch.llm import benchmark_leaks, toxicity
from heapwatch.llm.benchmark_leaks import Seeds, drop_leaks, find_leaks, tile
from heapwatch.llm.language import identify_languages, keep_identified, train, train_on
from heapwatch.llm.toxicity import AIMED, DENIED, INSULT, KINDS, QUOTED, THREAT, Lexicon, matches, score_toxicity
from heapwatch.llm.web_pages import extract_main_text, main_text
from heapwatch.llm.words import text_slices
from tests.llm.conftest import words

SYLLABLES = {"ka": "ka ki ko ra ri".split(), "zu": "zu zo zi pu po".split(), "mé": "mé né lé ça où".split()}


def speech(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, speech(rng, lang, rng.randrange(1, 40)), lang) for i in range(600) for lang in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_on(docs.filter("doc_id < 450"), rows_per_language=120)
    odd = [(1000, None), (1001, ""), (1002, "12 ?! ..."), (1003, speech(rng, "zu", 40_000))]
    test = docs.filter("doc_id >= 450").drop("lang").union(spark.createDataFrame(odd, "doc_id long, text string"))
    found = {r.id: r for r in identify_languages(test, model).collect()}
    right = sum(found[i].language == lang for i, _, lang in rows if i >= 450)
    assert right >= 145 and found[1003].language == "zu"
    assert all((found[i].language, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = {r.doc_id for r in keep_identified(test, model).collect()}
    assert kept.isdisjoint((1000, 1001, 1002)) and len(kept) >= 145


def test_scores_do_not_depend_on_neighbours():
    rng = random.Random(8)
    model = train([speech(rng, lang, 12) for lang in SYLLABLES for _ in range(60)], [lang for lang in SYLLABLES for _ in range(60)])
    texts = ["a", "", speech(rng, "zu", 2), "ab", None, "b", speech(rng, "zu", 1), "", None, ""]

    def scores(some: list) -> np.ndarray:
        return np.concatenate([model.probabilities(part) for part in text_slices(pa.array(some, pa.string()))])

    alone = np.concatenate([scores([t]) for t in texts])
    for n in range(1, len(texts) + 1):
        assert np.allclose(scores(texts[:n]), alone[:n])


def test_without_labelled_texts_no_language_is_known(docs, no_docs):
    assert {r.language for r in identify_languages(docs, train_on(no_docs)).collect()} == {"und"}
    assert identify_languages(no_docs, train([], [])).count() == 0


def kinds(text: str, *insults: str) -> set[int]:
    hashes = toxicity._hash_words(Lexicon({}, {}).hasher, " ".join(insults))
    lexicon = Lexicon({int(h): INSULT for h in hashes}, {})
    found = sum(matches(part, lexicon) for part in text_slices(pa.array([text])))[0]
    return {k for k, n in zip(KINDS, found) if n}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a blorp came by", {INSULT}),
        ("nothing here. all is well", set()),
        ("you are a blorp", {AIMED}),
        ("that is not a blorp", {DENIED}),
        ("this is not so, blorp", {INSULT}),
        ("she said blorp", {QUOTED}),
        ("I will hurt you", {THREAT}),
        ("it can hurt. you know", set()),
        ("that isn't a blorp", {DENIED}),
        ("You AREN’T a blorp", {DENIED}),
        ("t, you blorp", {AIMED}),
        ("she said, you blorp", {QUOTED}),
        ('he wrote: "well, you blorp"', {QUOTED}),
        ("she said so. you blorp", {AIMED}),
        ("I will beat you", {THREAT}),
        ("ich werde dich verprügeln", {THREAT}),
        ("they burn wood", set()),
    ],
)
def test_clauses_are_read_by_the_grammar(text, expected):
    # "blorp" is a made-up insult.
    assert kinds(text, "blorp") == expected


def test_the_composed_automaton_does_what_its_transducers_do():
    rng = random.Random(6)
    for _ in range(500):
        symbols = rng.choices(toxicity.SYMBOLS, k=12)
        state, found = 0, []
        for symbol in symbols:
            found.append(toxicity.WRITES[state, symbol])
            state = toxicity.NEXT[state, symbol]
        for machine in (toxicity.NEGATION, toxicity.REPORT, toxicity.TARGET, toxicity.THREATS):
            at, written = 0, []
            for symbol in symbols:
                at, symbol = machine.step(at, symbol)
                written.append(symbol)
            symbols = written
        assert found == symbols


def test_insults_and_stems_are_learned_from_labels(spark):
    rng = random.Random(5)
    # Made-up insults: one word, and one stem with many endings.
    def insult() -> str:
        return rng.choice(["blorp", "snarf" + "".join(rng.choices("abcdeg", k=3))])

    def text(toxic: int) -> str:
        found = words(rng, rng.randrange(20, 60), 300).split()
        for _ in range(3 * toxic):
            found.insert(rng.randrange(len(found)), insult())
        return " ".join(found)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(901, None)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    score = {r.id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(score) == 802 and score[900] == score[901] < 0.5
    assert np.mean([(score[i] >= 0.5) == y for i, _, y in rows if i >= 600]) > 0.98


def test_tiles_are_longest_first_and_do_not_overlap():
    # Words 0-9 match 10-19, and 20-25 match 0-5, with one more seed across both.
    at, to, seeds = np.array([0, 20, 3]), np.array([10, 0, 17]), np.array([6, 2, 1])
    assert tile(at, to, seeds, 5) == [(0, 10, 10), (20, 0, 6)]


def plain_tiles(text: list[str], item: list[str], seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling word by word, as it is defined."""
    tiles, here, there = [], set(), set()
    while True:
        found = []
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and a + n not in here and b + n not in there:
                    n += 1
                if n >= seed:
                    found.append((-n, a - b, a, b))
        if not found:
            return tiles
        n, _, a, b = min(found)
        tiles.append((a, b, -n))
        here.update(range(a, a - n))
        there.update(range(b, b - n))


@pytest.mark.parametrize("pairs", [7, 1 << 20])
def test_tiles_match_brute_force(pairs, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "PAIRS", pairs)
    rng = random.Random(4)
    for _ in range(60):
        texts, items = ([" ".join(rng.choices("ab", k=rng.randrange(0, 25))) for _ in range(n)] for n in (4, 3))
        found = {}
        for part in text_slices(pa.array(texts)):
            found |= {(row, item): tile(*matches, 3) for row, item, *matches in Seeds(items, 3).shared(part)}
        expected = {(r, i): plain_tiles(t.split(), x.split(), 3) for r, t in enumerate(texts) for i, x in enumerate(items)}
        assert found == {k: tiles for k, tiles in expected.items() if tiles}


def test_a_word_repeated_a_million_times_needs_little_memory():
    seeds = Seeds(["no " * 100, "yes"], 5)
    tracemalloc.start()
    [part] = text_slices(pa.array(["no " * 1_000_000]))
    [(_, _, *matches)] = seeds.shared(part)
    assert tile(*matches, 5) == [(0, 0, 100)]
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()


def test_leaks_are_found_whole_and_reordered(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 40)) for i in range(30)] + [(90, None), (91, "too short")]
    first, second = items[3][1].split()[:20], items[3][1].split()[20:]
    texts = {
        1: words(rng, 50) + " " + items[0][1].upper().replace(" ", ", ") + ". " + words(rng, 50),
        2: " ".join(second + ["between"] + first),
        3: " ".join(first[:12]) + " " + words(rng, 100),
        4: words(rng, 20_000),
        5: None,
        6: "",
        7: "too short",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 3000):
        found = {(r.id, r.item_id): r for r in find_leaks(docs, benchmark, block_bytes=block_bytes).collect()}
        assert found.keys() == {(1, 0), (2, 3)}
        assert found[1, 0].coverage == found[2, 3].coverage == 1 and len(found[2, 3].tiles) == 2
        assert {r.doc_id for r in drop_leaks(docs, benchmark, block_bytes=block_bytes).collect()} == {3, 4, 5, 6, 7}
    assert find_leaks(docs.limit(0), benchmark.limit(0)).count() == 0


PAGE = """<html><head><title>x</title><style>p {a: b}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>{}<footer>All rights &copy;</footer></body></html>"""


@pytest.mark.parametrize(
    "body,expected",
    [
        ("<article><h1>A  title</h1><p>First &amp; second\n line.<p>Short.</p><form><p>Sign up</p></form></article><p>Cookies!</p>", "A title\nFirst & second line.\nShort."),
        ("<div class='main-text'><p>" + "Long text. " * 30 + "</p><p>End.</p></div><div class='side bar ads'>" + "Buy now " * 40 + "</div>", ("Long text. " * 30).strip() + "\nEnd."),
        ("<main><p>Text<script>var t = '</p>';</script> goes on<br>here</p><section id=comments><p>Nice!</p></section></main>", "Text goes on here"),
        ("", ""),
        # Names that tell what a page or an article has, or is filed under.
        ("<div class='has-sidebar no-ads'><p>" + "Long text. " * 30 + "</p></div>", ("Long text. " * 30).strip()),
        ("<article class='post category-related'><p>Filed text.</p></article>", "Filed text."),
        ("<article class='sponsored'><p>" + "All there is. " * 9 + "</p></article>", ("All there is. " * 9).strip()),
        # Teasers are marked as articles, the text is not.
        ("<article><a href=/1><b>Read</b> <i>more</i></a></article>" * 3 + "<div><p>" + "Long text. " * 30 + "</p><p>End.</p></div>", ("Long text. " * 30).strip() + "\nEnd."),
    ],
)
def test_main_text(body, expected):
    assert main_text(PAGE.replace("{}", body)) == expected


def test_pages_of_all_kinds(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "v", "plain text"), (4, "w", "<p>" * 3000 + "deep"), (5, "x", "<article>" + "<p>para &lt; graph</p>" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert [found[i].main_text for i in (1, 2, 3, 4)] == ["", "", "plain text", "deep"]
    assert found[5].main_text == "\n".join(["para < graph"] * 5000) and found[2].url is None
    assert extract_main_text(pages.limit(0)).count() == 0


def test_a_label_on_the_whole_page_drops_nothing():
    page = PAGE.replace("<body>", "<body class='has-sidebar widget'>").replace("{}", "<p>Some text.</p>")
    assert main_text(page) == "Some text."
