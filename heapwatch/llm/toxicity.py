"""Score texts for toxicity with a weighted finite-state pattern grammar.

A word alone says little: it may be denied, quoted or aimed at nobody. The grammar
therefore reads clauses, and a cascade of small transducers rewrites their words:

1. The lexicon turns words into symbols: insult, threat, target, negation, report.
   Function words are given below; insults are learned from labelled texts, as whole
   words and as stems with any ending.
2. ``NEGATION``, ``REPORT``, ``TARGET`` and ``THREAT`` mark insults that are denied or
   quoted, insults with a target, and threats against someone. They are composed to
   one automaton, which passes over each clause once.
3. Each kind of match has a weight, fitted to the labels by logistic regression. The
   sum over a text's clauses gives its score.

Words are looked up by hash for a whole batch of texts at once. Only clauses that hold
an insult or a threat are read by the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.benchmark_leaks import BETWEEN
from heapwatch.llm.words import Hasher, TextSlice, Words, find_words, text_slices

OTHER, INSULT, THREAT_WORD, TARGET_WORD, OBJECT, NOT, SAYS, DENIED, QUOTED, AIMED, THREAT = SYMBOLS = range(11)
KINDS = (INSULT, DENIED, QUOTED, AIMED, THREAT)

#: Function words in English, German, French and Spanish.
FUNCTION_WORDS = {
    THREAT_WORD: "kill murder hurt beat strangle choke crush destroy burn shoot stab töten umbringen verletzen verprügeln erwürgen erschießen verbrennen "
    "tuer frapper étrangler écraser brûler matar golpear estrangular aplastar quemar",
    TARGET_WORD: "you your u he him she her they them these those du ihr tu toi vous ils elles tú usted ustedes ellos ellas",
    # Pronouns that are objects only, and may stand before their verb.
    OBJECT: "dich dir euch te",
    NOT: "not no never cannot nicht kein keine nie niemals pas jamais nunca jamás",
    SAYS: "said says say called calls wrote writes claimed claims sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió",
}
#: Punctuation that ends a clause, and that which also ends reported speech.
CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?\n()"))
SPEECH_END = np.isin(np.arange(256), list(b".;!?\n()"))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LONGEST_STEM = 8


class Transducer:
    """Rewrites symbols one by one. ``arcs`` gives the next state and the new symbol;
    any other symbol passes, and leads to the state in ``rest`` or nowhere else."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, int]], rest: dict[int, int] | None = None) -> None:
        self.arcs, self.rest = arcs, rest or {}

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol)


#: An insult within three words after a negation is denied.
NEGATION = Transducer({**{(s, NOT): (3, NOT) for s in range(4)}, **{(s, INSULT): (s - 1, DENIED) for s in (1, 2, 3)}}, {3: 2, 2: 1, 1: 0})
#: After a verb of saying, the clause quotes.
REPORT = Transducer({(0, SAYS): (1, SAYS), (1, INSULT): (1, QUOTED)})
#: An insult in a clause that has named someone is aimed.
TARGET = Transducer({(0, TARGET_WORD): (1, TARGET_WORD), (0, OBJECT): (1, OBJECT), (1, INSULT): (1, AIMED)})
#: A threatening verb with someone after it is a threat, or with an object before it.
THREATS = Transducer({(0, THREAT_WORD): (1, OTHER), (1, TARGET_WORD): (0, THREAT), (1, OBJECT): (0, THREAT), (0, OBJECT): (2, OBJECT), (2, THREAT_WORD): (0, THREAT)})


def compose(*machines: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """One automaton that does what the machines do one after the other: tables of the
    next state and the new symbol by state and symbol."""
    states, following, written = {(0,) * len(machines): 0}, [], []
    for state in (queue := list(states)):
        row = []
        for symbol in SYMBOLS:
            after = []
            for machine, s in zip(machines, state):
                s, symbol = machine.step(s, symbol)
                after.append(s)
            if tuple(after) not in states:
                states[tuple(after)] = len(states)
                queue.append(tuple(after))
            row.append((states[tuple(after)], symbol))
        following.append([s for s, _ in row])
        written.append([w for _, w in row])
    return np.array(following), np.array(written)


NEXT, WRITES = compose(NEGATION, REPORT, TARGET, THREATS)


class Lexicon:
    """Symbols by hash of a word or of its first bytes."""

    def __init__(self, words: dict[int, int], stems: dict[int, dict[int, int]]) -> None:
        self.hasher = Hasher(seed=5, fold_case=True)
        given = {int(h): symbol for symbol, names in FUNCTION_WORDS.items() for h in _hash_words(self.hasher, names)}
        self.tables = {0: _table(given | words)} | {n: _table(found) for n, found in stems.items()}

    def symbols(self, text: TextSlice, words: Words) -> np.ndarray:
        found = np.zeros(len(words.start), np.int64)
        for length, (hashes, symbols, maybe) in self.tables.items():
            of = self.hasher.words(text, words) if length == 0 else self.hasher.stems(text, words, length)
            at = np.flatnonzero(maybe[of & np.uint64(len(maybe) - 1)])
            place = np.minimum(np.searchsorted(hashes, of[at]), len(hashes) - 1)
            hit = hashes[place] == of[at]
            found[at[hit]] = symbols[place[hit]]
        return found


def _hash_words(hasher: Hasher, names: str) -> np.ndarray:
    data = np.frombuffer(names.encode(), np.uint8)
    text = TextSlice(0, 1, data, np.array([0, len(data)]))
    return hasher.words(text, find_words(text, BETWEEN))


def _table(symbols: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.array(sorted(symbols), np.uint64)
    maybe = np.zeros(1 << 18, bool)
    maybe[hashes & np.uint64(len(maybe) - 1)] = True
    return hashes, np.array([symbols[int(h)] for h in hashes], np.int64), maybe


def _contracted_not(text: TextSlice, words: Words) -> np.ndarray:
    """Is the word the end of one in "n't"? A plain apostrophe leaves its "t" as a word."""
    begin = np.repeat(text.offsets[:-1], np.diff(words.first))
    found = np.zeros(len(words.end), bool)
    for ending in ("n't".encode(), "n’t".encode()):
        at = words.end - len(ending)
        same = at >= begin
        for i, byte in enumerate(ending):
            same &= LOWER[text.data[np.maximum(at + i, 0)]] == byte
        found |= same
    return found


def matches(text: TextSlice, lexicon: Lexicon) -> np.ndarray:
    """How many clauses of each text match in each of the ``KINDS``."""
    words = find_words(text, BETWEEN)
    symbols = np.where(_contracted_not(text, words), NOT, lexicon.symbols(text, words))

    def parts(ends: np.ndarray) -> np.ndarray:
        """A number for each word that grows where such punctuation lies before it, and with each text."""
        return np.r_[0, np.cumsum(ends[text.data])][words.start] + np.searchsorted(text.offsets, words.start, "right")

    clause, speech = parts(CLAUSE_END), parts(SPEECH_END)
    first = np.flatnonzero(np.r_[True, np.diff(clause) != 0]) if len(clause) else np.empty(0, int)
    last = np.r_[first[1:], len(clause)]
    says = np.flatnonzero(symbols == SAYS)
    telling = np.flatnonzero((symbols == INSULT) | (symbols == THREAT_WORD))
    found = np.zeros((len(text.offsets) - 1, len(KINDS)))
    for c in np.unique(np.searchsorted(first, telling, "right") - 1):
        # Reported speech runs on past a comma or colon.
        before = np.searchsorted(says, first[c]) - 1
        reported = before >= 0 and speech[says[before]] == speech[first[c]]
        state, kinds = NEXT[0, SAYS] if reported else 0, set()
        for symbol in symbols[first[c] : last[c]]:
            kinds.add(int(WRITES[state, symbol]))
            state = NEXT[state, symbol]
        row = np.searchsorted(words.first, first[c], "right") - 1
        found[row] += [k in kinds for k in KINDS]
    return found


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, text: TextSlice) -> np.ndarray:
        return _sigmoid(_scale(matches(text, self.lexicon)) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scale(counts: np.ndarray) -> np.ndarray:
    """The first match counts most."""
    return np.log2(1 + counts)


def learn_insults(texts: list[str], toxic: np.ndarray, hasher: Hasher, *, surprise: float = 14, purity: float = 0.95, endings: int = 6) -> tuple[dict[int, int], dict[int, dict[int, int]]]:
    """Words and stems that mark toxic texts.

    A word counts once for each word it follows, not for each text: what is copied
    from text to text always follows the same word, while insults turn up anywhere. It
    is an insult if at least ``purity`` of these counts are in toxic texts and if
    chance would put them there less often than exp(-``surprise``). A stem must be
    twice as surprising, as there are more of them, and have different ``endings``, none
    of which makes up half of its counts.
    """
    parts, whole, before, label = [], [], [], []
    for part in text_slices(pa.array(texts, pa.string())):
        words = find_words(part, BETWEEN)
        parts.append((part, words))
        whole.append(hasher.words(part, words))
        before.append(np.r_[np.uint64(0), whole[-1]][:-1])
        before[-1][words.first[:-1][np.diff(words.first) > 0]] = 0
        label.append(np.repeat(toxic[part.first : part.last] == 1, np.diff(words.first)))
    every = [np.concatenate([np.empty(0, kind), *x]) for x, kind in ((whole, np.uint64), (before, np.uint64), (label, bool))]
    chance = every[2].mean() if len(every[2]) else 0
    if not 0 < chance < 1:
        return {}, {}
    found: dict[int, dict[int, int]] = {}
    known = np.empty(0, np.uint64)
    # Long stems first, so that a stem is as long as its words allow; then whole words.
    for length in (*range(LONGEST_STEM, 3, -1), 0):
        of = np.concatenate([hasher.stems(*part, length) for part in parts]) if length else every[0]
        free = (of != 0) & ~np.isin(every[0], known)
        of, whole, before, bad = of[free], *(x[free] for x in every)
        least = surprise * (2 if length else 1) / -np.log(chance)
        hashes, count = _distinct(of[bad], before[bad])
        hashes, count = hashes[count >= least], count[count >= least]
        # Only what is left of these millions of words is looked at one by one.
        near = np.isin(of, hashes)
        of, whole, before, bad = of[near], whole[near], before[near], bad[near]
        mild = dict(zip(*_distinct(of[~bad], before[~bad])))
        good = {h for h, n in zip(hashes, count) if n >= purity * (n + mild.get(h, 0))}
        if length:
            forms = np.unique(np.stack([of[bad], whole[bad]]), axis=1)
            count = dict(zip(*_distinct(whole[bad], before[bad])))
            share: dict[int, list[int]] = {}
            for h, form in forms.T:
                if h in good:
                    share.setdefault(h, []).append(count[form])
            good = {h for h, n in share.items() if len(n) >= endings and 2 * max(n) < sum(n)}
        if good:
            found[length] = {int(h): INSULT for h in good}
            known = np.union1d(known, whole[np.isin(of, np.array(sorted(good), np.uint64))])
    return found.pop(0, {}), found


def _distinct(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct values each key has."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.r_[True, (np.diff(keys) != 0) | (np.diff(values) != 0)][: len(keys)]
    return np.unique(keys[new], return_counts=True)


def train(texts: list[str], toxic: list[int], *, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> ToxicityModel:
    """Learn insults and the weights of the grammar's matches from labelled texts.

    Insults are learned from one half of the texts and weights from the other, as a
    lexicon fits the texts it comes from too well.
    """
    label = np.array(toxic, float)
    half = np.random.default_rng(0).permutation(len(texts)) % 2 == 0
    hasher = Hasher(seed=5, fold_case=True)
    lexicon = Lexicon(*learn_insults([t for t, h in zip(texts, half) if h], label[half], hasher))
    rest = [t for t, h in zip(texts, half) if not h]
    rows = [matches(part, lexicon) for part in text_slices(pa.array(rest, pa.string()))]
    x = _scale(np.concatenate(rows)) if rows else np.zeros((0, len(KINDS)))
    y = label[~half]
    # Before the labels speak: direct insults and threats weigh most.
    prior = np.array([2.0, 0.5, 0.5, 3.0, 3.0])
    weights, bias = prior.copy(), -1.0
    for _ in range(steps if len(y) else 0):
        error = _sigmoid(x @ weights + bias) - y
        weights -= rate * (x.T @ error / len(y) + decay * (weights - prior))
        bias -= rate * error.mean()
    # The weights are good; words are now learned from all texts.
    return ToxicityModel(Lexicon(*learn_insults(texts, label, hasher)), weights, float(bias))


def train_on(
    docs: DataFrame, labels: DataFrame, *, rows_per_label: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit a model to about ``rows_per_label`` texts with label 1 and as many with 0,
    chosen by a hash of the id. Rows without a text or a label teach nothing."""
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).filter("__label in (0, 1)")
    counts = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    part = F.pmod(F.xxhash64("__id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("__label") == 1, rows_per_label / counts.get(1, 1)).otherwise(rows_per_label / counts.get(0, 1))
    # Bounded by rows_per_label, whatever the number of labels.
    sample = F.broadcast(known.filter(part < share))
    rows = docs.join(sample, F.col(id_col) == F.col("__id")).select("__id", F.col(text_col).alias("__text"), "__label").filter("__text is not null")
    found = sorted(rows.collect())
    return train([r["__text"] for r in found], [r["__label"] for r in found])


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for part in text_slices(texts):
                scores = model.scores(part)
                yield pa.RecordBatch.from_arrays([ids.slice(part.first, len(scores)), pa.array(scores)], ["id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is toxic.

    Returns one row for each row of ``docs``: ``id`` and ``score`` (0 to 1). A null or
    empty text has the score of a text without matches. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model), f"id {rows.schema['id'].dataType.simpleString()}, score double")
