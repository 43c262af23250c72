"""Language of a text, from words and, for unseen words, shorter and shorter parts of them.

Training counts the words and the character n-grams of labelled texts per language.  A known word scores
its log frequency in each language.  An unseen word falls back to its known n-grams of the longest length
that has any, from four characters down to one.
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

from snapledger.llm.text_batches import map_texts

UNKNOWN = "und"
#: Character n-grams to fall back to, longest first; word boundaries count as characters.
LENGTHS = (4, 3, 2, 1)
#: Training reads about so many labelled texts of each language.
TEXTS_PER_LANGUAGE = 250
#: Languages that the model can tell apart; of more, the most frequent are learned.
MAX_LANGUAGES = 500
#: Words and n-grams kept in the model, those most typical of some language first.
MODEL_SIZE = 60_000

_runs = re.compile(r"[^\W\d_]+").findall


def words_of(text: bytes) -> list[str]:
    """Lower-case words of a UTF-8 text; none if it has no letter."""
    words = _runs(text.decode("utf-8", "replace").lower())
    return words if any(sign.isalpha() for word in words for sign in word) else []


def grams(word: str, length: int) -> list[str]:
    """N-grams of a word between boundary marks; those of one character are without marks."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[at : at + length] for at in range(len(marked) - length + 1)]


def _feature_counter():
    def describe(texts: list[bytes]):
        for text in texts:
            words = Counter(words_of(text))
            found = Counter()
            for word, times in words.items():
                found["=" + word] += times  # a sign that no word has tells whole words from n-grams
                for length in LENGTHS:
                    for gram in grams(word, length):
                        found[gram] += times
            yield list(found), list(found.values())

    return describe


class LanguageModel(NamedTuple):
    """Log frequencies of words and n-grams (rows) in each language; small enough to send to every task."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray


class WordScores:
    """Scores of words, known or not, as rows of a table that grows up to a limit."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = {feature[1:]: row for feature, row in model.rows.items() if feature[0] == "="}
        self.limit = max(10_000, 2_000_000 // max(1, len(model.languages)))
        self.forget()

    def forget(self) -> None:
        """Drop the words that were scored by their parts."""
        self.rows, self.table = dict(self.known), [self.model.scores]
        self.size = len(self.model.scores)

    def parts(self, word: str) -> list[int]:
        """Known n-grams of the longest length that has any."""
        rows = self.model.rows
        for length in LENGTHS:
            if found := [rows[gram] for gram in grams(word, length) if gram in rows]:
                return found
        return []

    def totals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Sum of the scores of each text's words."""
        if self.size > self.limit + len(self.model.scores):
            self.forget()
        new = [word for word in set(chain.from_iterable(texts)).difference(self.rows)]
        parts = [self.parts(word) for word in new]
        counts = np.array([len(part) for part in parts], np.int64)
        owner = np.repeat(np.arange(len(new)), counts)
        flat = self.model.scores[np.fromiter(chain.from_iterable(parts), np.int64, len(owner))]
        sums = np.stack([np.bincount(owner, column, len(new)) for column in flat.T], axis=1)
        self.rows.update(zip(new, range(self.size, self.size + len(new)), strict=True))
        self.table = [np.concatenate([*self.table, sums / np.maximum(counts, 1)[:, None]])]
        self.size += len(new)
        return [self.table[0][np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0) for words in texts]


def train(documents: DataFrame, may_learn: Column) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of the documents where ``may_learn`` holds.

    About ``TEXTS_PER_LANGUAGE`` texts of each language are read, picked by a hash of their ids.  The
    model has at most ``MODEL_SIZE`` entries, which is all that reaches the driver.
    """
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_language = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    picked = labelled.join(F.broadcast(per_language), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.col("count")) < TEXTS_PER_LANGUAGE
    )
    found = map_texts(picked.select(F.col("lang").alias("doc_id"), "text"), "features array<string>, times array<int>", _feature_counter)
    counts = (
        found.select(F.col("doc_id").alias("lang"), F.explode(F.arrays_zip("features", "times")).alias("one"))
        .groupBy("lang", F.col("one.features").alias("feature"))
        .agg(F.sum("one.times").alias("n"))
        .where("n > 1")
        .withColumn("kind", F.when(F.col("feature").startswith("="), 0).otherwise(F.char_length("feature")))
    )
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    shares = (
        counts.join(F.broadcast(totals), ["lang", "kind"])
        .groupBy("kind", "feature")
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", F.col("n") / F.col("total")))).alias("shares"))
        .orderBy(F.desc(F.array_max(F.map_values("shares"))), "feature")
        .limit(MODEL_SIZE)
        .collect()
    )
    languages = sorted({language for row in shares for language in row["shares"]})
    floor = 1e-7
    scores = np.log([[row["shares"].get(language, 0.0) + floor for language in languages] for row in shares])
    return LanguageModel(languages, {row["feature"]: at for at, row in enumerate(shares)}, scores)


def _identifier(model: LanguageModel):
    scorer = WordScores(model) if model.languages else None

    def describe(texts: list[bytes]):
        words = [words_of(text) if scorer else [] for text in texts]
        for own, total in zip(words, scorer.totals(words) if any(words) else words, strict=True):
            if not own:
                yield UNKNOWN, 0.0
                continue
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            yield model.languages[best], float(odds[best] / odds.sum())

    return describe


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole text, one row per input row.

    Nothing but the text decides.  Null texts and texts without a letter are ``und`` with score 0, as
    are all texts if the model has learned no language; ties go to the language first in alphabet.
    """
    return map_texts(documents, "lang_pred string, score double", partial(_identifier, model))
