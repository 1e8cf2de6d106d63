"""Scoring texts for abusive language, misspelled terms included.

The abusive terms form a trie. A Levenshtein automaton runs over the trie and
a word at the same time, so one pass over the word's letters finds any term
within its allowed number of edits. The states of both together are made
deterministic as they are first reached, and kept. Stems of abusive words that
the list lacks, in any language, are learned from labelled documents and join
the trie; they match with any ending, and with the edits that their length allows.

Each hit is then judged in its window of neighbouring words. Quotation marks
around it and words of reporting speak for quotation; words that address
someone speak for abuse. A logistic model, fitted on labelled documents, turns
the counts of both kinds into a score from 0 to 1.

Defined results for odd input: a null or empty text has no hits and gets the
score of such texts; repeated rows give equal results; an empty table gives an
empty result; without labelled rows the model keeps its prior weights. Other
columns are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivane.llm.batches import runs
from sentivane.session import remove_run_dir, spread, written

#: Insults in English, German, French and Spanish.
ABUSIVE_TERMS = (
    "asshole", "bastard", "bitch", "clown", "coward", "cretin", "degenerate", "disgusting", "dumbass",
    "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic", "moron", "parasite",
    "pathetic", "pig", "scum", "scumbag", "stupid", "trash", "ugly", "vermin", "worthless",
    "abschaum", "arschloch", "dummkopf", "ekelhaft", "trottel", "wertlos", "widerlich",
    "connard", "crétin", "dégoûtant", "imbécile", "minable", "pathétique", "salaud",
    "asqueroso", "basura", "escoria", "estúpido", "idiota", "imbécil", "patético", "payaso",
)

#: Innocent words within one or two edits of a term.
INNOCENT = frozenset((
    "batch", "brown", "closer", "cloud", "crash", "creatine", "crown", "custard", "ditch",
    "idiom", "loose", "lose", "loses", "lower", "maroon", "mustard", "poser", "prophetic",
    "studied", "sympathetic", "synthetic", "thrash", "witch",
))

#: Words near a hit that report what somebody else said.
REPORTING = frozenset((
    "called", "calling", "calls", "cited", "definition", "means", "meant", "phrase", "quote", "quoted", "said",
    "says", "slur", "term", "word", "words", "wrote", "nannte", "sagte", "schrieb", "wort", "appelé", "dit",
    "mot", "dijo", "llamó", "palabra"))

#: Words near a hit that address somebody.
ADDRESSING = frozenset((
    "you", "your", "you're", "youre", "yourself", "u", "ur", "bist", "dein", "deine", "du", "ihr", "es", "tu",
    "ton", "vous", "votre", "eres", "tus", "ustedes"))

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
QUOTES = re.compile(r"[\"“”„«»]")
WINDOW = 5

#: Marks a word that only a learned stem finds, as spelled or with edits.
LEARNED, LEARNED_MISSPELLED = -1, -2


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class TermAutomaton:
    """Finds the term of a lexicon that a word spells, allowing for a few edits."""

    def __init__(self, terms: tuple[str, ...], stems: tuple[str, ...] = ()):
        self.children: list[dict[str, int]] = []
        #: Terms of the list by the node they end at, and the edits allowed to stems by theirs.
        self.terms: dict[int, str] = {}
        self.stems: dict[int, int] = {}
        roots = {edits: self._node() for edits in range(3)}
        for term in terms:
            self.terms[self._insert(roots[allowed_edits(term)], term)] = term
        for stem in stems:
            edits = allowed_edits(stem)
            self.stems[self._insert(roots[edits], stem)] = edits
        start = self._skipping({root: edits for edits, root in roots.items()})
        self.states, self.number, self.moves, self.at_stem = [start], {self._key(start): 0}, [{}], [None]

    def _insert(self, node: int, word: str) -> int:
        for letter in word:
            if letter not in self.children[node]:
                self.children[node][letter] = self._node()
            node = self.children[node][letter]
        return node

    def _node(self) -> int:
        self.children.append({})
        return len(self.children) - 1

    @staticmethod
    def _key(state: dict[int, int]) -> frozenset:
        return frozenset(state.items())

    def _skipping(self, state: dict[int, int]) -> dict[int, int]:
        """Add what is reached by leaving out letters of a term, at one edit each."""
        todo = list(state.items())
        for node, left in todo:  # grows while letters can be left out
            if left:
                for child in self.children[node].values():
                    if state.get(child, -1) < left - 1:
                        state[child] = left - 1
                        todo.append((child, left - 1))
        return state

    def _step(self, number: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, left in self.states[number].items():
            for key, child in self.children[node].items():
                rest = left if key == letter else left - 1
                if rest >= 0:
                    after[child] = max(after.get(child, 0), rest)
            if left:
                after[node] = max(after.get(node, 0), left - 1)
        state = self._skipping(after)
        key = self._key(state)
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [left == self.stems[node] for node, left in state.items() if node in self.stems]
            self.at_stem.append((LEARNED if any(ends) else LEARNED_MISSPELLED) if ends else None)
        self.moves[number][letter] = self.number[key]
        return self.number[key]

    def edits_of(self, word: str) -> int | None:
        """Edits between ``word`` and the closest term, a mark if only a learned stem fits, else None."""
        at, learned = 0, None
        for letter in word:
            after = self.moves[at].get(letter)
            at = self._step(at, letter) if after is None else after
            if self.at_stem[at] and learned != LEARNED:
                learned = self.at_stem[at]
            if not self.states[at]:
                return learned
        ends = [allowed_edits(self.terms[n]) - left for n, left in self.states[at].items() if n in self.terms]
        return min(ends) if ends else learned


@lru_cache(maxsize=2)
def automaton(terms: tuple[str, ...], stems: tuple[str, ...]) -> TermAutomaton:
    return TermAutomaton(terms, stems)


#: What a text has, each 0 or 1: abusive hits as spelled, misspelled ones, quoted ones, ones that address
#: somebody, at least one, two or three different words with learned stems, and a misspelled one of these.
#: Quoted hits count as nothing else.
FEATURES = ("spelled", "misspelled", "quoted", "addressed", "learned", "learned_two", "learned_three",
            "learned_misspelled")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights (intercept first, then the features) and learned stems.

    The default weights are the ones that a fit starts from and stays near.
    """

    weights: tuple[float, ...] = (-4.0, 5.5, 5.5, 0.0, 1.0, 1.0, 3.0, 2.0, 1.0)
    stems: tuple[str, ...] = ()


def context_counts(text: str, hits: dict[str, int]) -> list[int]:
    """The features of one lower-cased text as counts, by what the windows of its hits say."""
    counts, learned = [0, 0, 0, 0], {LEARNED: set(), LEARNED_MISSPELLED: set()}
    marks = [m.start() for m in QUOTES.finditer(text)]
    found = list(WORD.finditer(text))
    before = 0
    for i, word in enumerate(found):
        if (edits := hits.get(word[0])) is None:
            continue
        while before < len(marks) and marks[before] < word.start():
            before += 1
        near = {w[0] for w in found[max(0, i - WINDOW):i + WINDOW + 1]}
        enclosed = (before % 2 == 1 and before < len(marks)
                    and "\n" not in text[marks[before - 1]:marks[before]])
        addressed = bool(near & ADDRESSING)
        if enclosed or (near & REPORTING and not addressed):
            counts[2] += 1
        else:
            counts[3] += addressed
            if edits in learned:
                learned[edits].add(word[0])
            else:
                counts[1 if edits else 0] += 1
    different = len(learned[LEARNED])
    return [*counts, different, max(0, different - 1), max(0, different - 2), len(learned[LEARNED_MISSPELLED])]


def words_of(texts: list[str | None]) -> tuple[list[str], list[set[str]]]:
    """The lower-cased texts and the different words of each."""
    lowered = [(t or "").lower() for t in texts]
    return lowered, [set(WORD.findall(t)) for t in lowered]


def feature_rows(texts: list[str | None], stems: tuple[str, ...] = (),
                 terms: tuple[str, ...] = ABUSIVE_TERMS) -> np.ndarray:
    """The features of each text, one row per text."""
    parts = [_feature_rows(part, stems, terms) for _, part in runs(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def _feature_rows(texts: list[str | None], stems: tuple[str, ...], terms: tuple[str, ...]) -> np.ndarray:
    lowered, words = words_of(texts)
    lexicon, hits = automaton(terms, stems), {}
    for word in set(chain.from_iterable(words)) - INNOCENT:
        if (edits := lexicon.edits_of(word)) is not None:
            hits[word] = edits
    rows = np.zeros((len(texts), len(FEATURES)))
    for i, own in enumerate(words):
        if not hits.keys().isdisjoint(own):
            rows[i] = context_counts(lowered[i], hits)
    return np.minimum(rows, 1)


def fit_weights(rows: np.ndarray, labels: np.ndarray, strength: float = 1.0,
                prior: tuple[float, ...] = ToxicityModel.weights) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held near the prior weights.

    Steps that lead uphill are shortened, so that the weights cannot run away.
    """
    x = np.column_stack([np.ones(len(rows)), rows])
    w = start = np.array(prior)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return (np.logaddexp(0, z) - labels * z).sum() + strength / 2 * ((w - start) ** 2).sum()

    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - labels) + strength * (w - start)
        bend = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() >= 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(w.tolist())


def held_out(doc_id: Column | str) -> Column:
    """A third of all ids, whose labels the model never sees."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text) % 3 == 1, F.lit(False))


def learned_stems(sample: DataFrame, shortest: int = 4, support: int = 5, ratio: float = 50.0,
                  most: int = 5_000) -> tuple[str, ...]:
    """Word beginnings that mark abusive documents in ``sample`` (``text``, ``toxic``).

    A stem must occur ``support`` times in abusive documents, and ``ratio``
    times as often there as in others. Of the stems that pass, the ``most``
    frequent are kept, also those that begin with another one: longer stems allow
    for more edits. Words that the list of terms finds are left out.
    """

    def other_words(texts: pa.Array) -> pa.Array:
        known = automaton(ABUSIVE_TERMS, ())
        return pa.array([[w for w in own if len(w) >= shortest and known.edits_of(w) is None]
                         for _, part in runs(texts.to_pylist()) for own in words_of(part)[1]],
                        pa.list_(pa.string()))

    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    words = (sample.select("toxic", F.explode(F.arrow_udf(other_words, "array<string>")("text")).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")))
    lengths = F.sequence(F.lit(shortest), F.length("word"))
    stems = (words.select(F.explode(F.transform(lengths, lambda n: F.substring("word", 1, n))).alias("stem"),
                          "bad", "all")
             .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")))
    odds = (F.col("bad") / max(sizes.get(True, 0), 1)) / (
        (F.col("all") - F.col("bad") + 0.5) / max(sizes.get(False, 0), 1))
    found = (stems.where((F.col("bad") >= support) & (odds >= ratio))
             .orderBy(F.desc("bad"), "stem").limit(most).collect())
    return tuple(sorted(r["stem"] for r in found))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents that are not held out.

    The documents are chosen by a hash of their id, so the choice does not
    depend on the order of rows. The driver gets only the learned stems and
    how often each combination of features occurs.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("doc_id"))
    chosen = (usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample, folder = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                             .select("text", "toxic"), "labelled-texts")
    sample = spread(sample)
    stems = learned_stems(sample)

    def features(column: pa.Array) -> pa.Array:
        return pa.array(feature_rows(column.to_pylist(), stems).tolist(), pa.list_(pa.float64()))

    known = (sample.select("toxic", F.arrow_udf(features, "array<double>")("text").alias("x"))
             .groupBy("toxic", "x").count().collect())
    remove_run_dir(docs.sparkSession, folder)
    if not known:
        return ToxicityModel()
    times = [r["count"] for r in known]
    return ToxicityModel(fit_weights(np.repeat(np.array([r["x"] for r in known]), times, axis=0),
                                     np.repeat(np.array([float(r["toxic"]) for r in known]), times)), stems)


def toxicity_score(text: Column | str, model: ToxicityModel = ToxicityModel()) -> Column:
    """How likely each text is abusive, from 0 to 1."""

    def score(texts: pa.Array) -> pa.Array:
        z = model.weights[0] + feature_rows(texts.to_pylist(), model.stems) @ np.array(model.weights[1:])
        return pa.array(1 / (1 + np.exp(-z)), pa.float64())

    return F.arrow_udf(score, "double")(text)
