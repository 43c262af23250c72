"""Toxicity scores by weak supervision.

Many small voters say "toxic" or nothing about a text: lexicon entries (words and word beginnings found in
labelled texts) and patterns of writing.  A generative label model estimates from their agreement how
often each votes on toxic and on clean texts, and which voters repeat each other; the annotators' labels
take part as one more voter.  Its posterior labels train the linear classifier that scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.text_batches import Memo, map_texts

#: Labelled texts of each class that training reads, picked by a hash of their ids.
TEXTS_PER_CLASS = 2_500
#: Lexicon entries that are tried, and that become voters.
MAX_CANDIDATES, MAX_ENTRIES = 1_500, 60
#: Lengths of the word beginnings that can be entries.
STEMS = (3, 4, 5, 6, 7, 8)
#: An entry that needs repetition matches from two words on, if they make up this share of the text.
REPEATED_SHARE = 1 / 400

_words = re.compile(r"[^\W\d_]+").findall
#: Ways of writing that may go with insults.
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\b(?:\W+\b[A-Z]{4,}\b){2}"),
    "exclaiming": re.compile(r"!{2,}"),
    "addressing": re.compile(r"\byou(?: are|'re)? (?:a|an|such)\b", re.IGNORECASE),
}


def entries_of(word: str) -> list[str]:
    """Lexicon entries that a word adds to: itself, and each beginning, marked by ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def is_repeated(times: int, n_words: int) -> bool:
    return times >= 2 and times >= n_words * REPEATED_SHARE


class Classifier(NamedTuple):
    """Linear classifier over voters, the number of lexicon hits and a constant."""

    entries: list[str]
    weights: np.ndarray


# -- learning ----------------------------------------------------------------------------------------


def choose_entries(hits: np.ndarray, toxic: np.ndarray, clean_weight: float) -> list[int]:
    """Columns of ``hits`` (texts x entries) that together cover the toxic texts, best first.

    ``clean_weight`` says how many texts a clean one stands for, against a toxic one.
    """
    chosen, open_rows = [], toxic.copy()
    cost = 2 * clean_weight * hits[~toxic].sum(axis=0)
    least = max(3, 0.004 * toxic.sum())
    while len(chosen) < min(MAX_ENTRIES, hits.shape[1]):
        gain = hits[open_rows].sum(axis=0) - cost
        gain[chosen] = -np.inf
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        open_rows &= ~hits[:, best]
    return chosen


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text (row) is toxic, from voters (columns) of unknown accuracy.

    Expectation maximisation over a model in which voters depend on the label.  Voters that still go
    together once the label is known repeat each other, and share one voice.
    """
    votes = votes.astype(float)
    chance, prior = start, float(np.clip(start.mean(), 0.01, 0.99))
    voice = np.ones(votes.shape[1])
    for _ in range(rounds):
        sides = np.stack([1 - chance, chance])
        rates = (sides @ votes + 0.5 * votes.mean(axis=0) + 0.01) / (sides.sum(axis=1, keepdims=True) + 0.52)
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        rest = votes - sides.T @ rates
        scale = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.abs((rest.T @ rest) / len(votes) / np.outer(scale, scale))
        voice = 1 / np.where(together > 0.5, together, 0).sum(axis=0).clip(1)
        says = votes * (np.log(rates[1]) - np.log(rates[0])) + (1 - votes) * (np.log1p(-rates[1]) - np.log1p(-rates[0]))
        chance = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + says @ voice, -30, 30)))
    return chance


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - target) + penalty * weights
        curve = (x * (guess * (1 - guess) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights


def _entry_lister():
    """Entries that match a text; a beginning that needs repetition is marked by ``**``."""

    def describe(texts: list[bytes]):
        for text in texts:
            words = _words(text.decode("utf-8", "replace").lower())
            times = Counter()
            for word, n in Counter(words).items():
                for entry in entries_of(word):
                    times[entry] += n
            repeated = [entry + "*" for entry, n in times.items() if entry[-1] == "*" and is_repeated(n, len(words))]
            yield ([*times, *repeated],)

    return describe


class Voters:
    """Votes of lexicon entries and patterns on a text."""

    def __init__(self, entries: list[str]):
        self.n_entries = len(entries)
        self.repeated = np.array([entry.endswith("**") for entry in entries], bool)
        places: dict[str, list[int]] = {}
        for at, entry in enumerate(entries):
            places.setdefault(entry.removesuffix("*") if entry.endswith("**") else entry, []).append(at)
        self.matches = Memo(lambda word: tuple(at for entry in entries_of(word) for at in places.get(entry, ())))

    def features(self, text: bytes) -> np.ndarray:
        """0 or 1 for each entry and then for each pattern."""
        decoded = text.decode("utf-8", "replace")
        words = _words(decoded.lower())
        times = np.bincount(list(chain.from_iterable(map(self.matches.__getitem__, words))), minlength=self.n_entries)
        self.matches.trim()
        enough = (times >= 2) & (times >= len(words) * REPEATED_SHARE)
        votes = np.where(self.repeated, enough, times > 0)
        return np.array([*votes, *(pattern.search(decoded) is not None for pattern in PATTERNS.values())], float)


def _feature_lister(entries: list[str]):
    voters = Voters(entries)
    return lambda texts: ((voters.features(text).tolist(),) for text in texts)


def train(documents: DataFrame, labels: DataFrame, may_learn: Column) -> Classifier:
    """Learn from the documents whose ``toxic`` label is 0 or 1 and where ``may_learn`` (over doc_id) holds.

    About ``TEXTS_PER_CLASS`` texts of each class are read, exact copies once; that bounds what reaches
    the driver.  Without labels of both classes every score is the share of toxic labels.
    """
    labels = labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = np.clip(float(next(iter(sizes), 0)), 0.01, 0.99)
        return Classifier([], np.array([*[0.0] * (len(PATTERNS) + 1), np.log(share / (1 - share))]))
    size = F.when(F.col("toxic") == 1, sizes[1]).otherwise(sizes[0])
    share_read = min(1, TEXTS_PER_CLASS / sizes[1]) / min(1, TEXTS_PER_CLASS / sizes[0])
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), size) < TEXTS_PER_CLASS).limit(3 * TEXTS_PER_CLASS)
    texts = (
        documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .groupBy(F.xxhash64("text").alias("doc_id")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    texts = texts.select(F.struct("doc_id", "toxic").alias("doc_id"), "text")
    listed = map_texts(texts, "entries array<string>", _entry_lister)
    toxic = F.col("doc_id.toxic")
    candidates = (
        listed.select("doc_id", F.explode("entries").alias("entry"))
        .groupBy("entry").agg(F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good"))
        .where(f"bad >= 5 and bad > {10 * share_read} * good")
        .orderBy(F.desc(F.expr(f"bad - {2 * share_read} * good")), "entry").limit(MAX_CANDIDATES)
    )
    names = [row["entry"] for row in candidates.collect()]
    rows = map_texts(texts, "features array<double>", partial(_feature_lister, names)).collect()
    features = np.array([row["features"] for row in rows])
    gold = np.array([row["doc_id"]["toxic"] for row in rows]) == 1
    chosen = choose_entries(features[:, : len(names)] > 0, gold, share_read)
    votes = features[:, [*chosen, *range(len(names), features.shape[1])]]
    soft = posterior_labels(np.column_stack([votes, gold]), np.where(gold, 0.95, 0.05))
    return Classifier([names[at] for at in chosen], fit_linear(with_hits(votes, len(chosen)), soft))


def with_hits(votes: np.ndarray, n_entries: int) -> np.ndarray:
    """Votes, and the logarithm of how many entries match."""
    return np.column_stack([votes, np.log1p(votes[:, :n_entries].sum(axis=1))])


# -- scoring -----------------------------------------------------------------------------------------


def _scorer(classifier: Classifier):
    voters = Voters(classifier.entries)

    def describe(texts: list[bytes]):
        for text in texts:
            features = with_hits(voters.features(text)[None], len(classifier.entries))[0]
            total = features @ classifier.weights[:-1] + classifier.weights[-1]
            yield (float(1 / (1 + np.exp(-np.clip(total, -30, 30)))),)

    return describe


def score_toxicity(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for likelier toxic) of every whole text, one row per input row.

    Nothing but the text decides; a null or empty text scores like any text without hits.
    """
    return map_texts(documents, "score double", partial(_scorer, classifier))
