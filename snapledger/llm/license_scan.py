"""Licence notices and SPDX licence expressions in documents.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass over a text's words.
Behind a tag stands a licence expression (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``), which a
shunting-yard parser evaluates: OR offers the milder terms, AND imposes the stricter ones, and an exception
softens a strong copyleft.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from snapledger.llm.text_batches import map_texts
from snapledger.llm.words import plain_words

#: Notice phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further wordings of well-known notices, and their labels.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
}

_TAG = "spdx license identifier"
_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]*[A-Za-z0-9+]")  # a stop behind a name isn't part of it
_PLAIN_WORD = re.compile(r"[a-z]+")

#: How far terms go: 1 notice only, 2 weak copyleft, 3 strong copyleft, 4 no commercial use or unknown.
TERMS = {
    "mit": 1, "apache-2": 1, "bsd": 1, "isc": 1, "unlicense": 1, "cc0": 1, "cc-by": 1, "zlib": 1,
    "lgpl": 2, "mpl-2.0": 2, "epl": 2, "cc-by-sa": 2, "gpl": 3, "agpl": 3, "cc-by-nc": 4,
}
_UNKNOWN_TERMS = 4
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


class Verdict(NamedTuple):
    """Labels that an expression names, and the terms it comes down to."""

    labels: frozenset[str]
    terms: int


def label_of(identifier: str) -> str:
    """Short label of an SPDX identifier: its family, without version suffixes that don't matter here."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    for family in ("apache-2", "cc-by-nc", "cc-by-sa", "cc-by", "cc0", "agpl", "lgpl", "gpl", "bsd", "mpl-2.0", "epl"):
        if name.startswith(family):
            return family
    return name


def _combine(operator: str, left: Verdict, right: Verdict) -> Verdict:
    if operator == "WITH":  # the right side names an exception, not a licence
        return Verdict(left.labels, min(left.terms, 2) if left.terms == 3 else left.terms)
    pick = min if operator == "OR" else max
    return Verdict(left.labels | right.labels, pick(left.terms, right.terms))


def evaluate_expression(text: str) -> Verdict | None:
    """Evaluate the licence expression that ``text`` begins with; None if there is none.

    Operators are in upper or lower case.  Reading stops at the first word that can't continue the
    expression, such as a plain word in lower case that is no known label; open brackets and a dangling
    operator at the end are ignored.
    """
    values: list[Verdict] = []
    waiting: list[str] = []
    operand_next = True

    def apply() -> None:
        operator = waiting.pop()
        right = values.pop()
        values.append(_combine(operator, values.pop(), right))

    for token in _TOKEN.findall(text):
        operator = token.upper()
        if operand_next and operator not in _PRECEDENCE and token != ")":
            if token == "(":
                waiting.append(token)
                continue
            label = label_of(token)
            if label not in TERMS and _PLAIN_WORD.fullmatch(token):
                break
            values.append(Verdict(frozenset([label]), TERMS.get(label, _UNKNOWN_TERMS)))
            operand_next = False
        elif not operand_next and operator in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[operator]:
                apply()
            waiting.append(operator)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


class Scan(NamedTuple):
    """Findings in one text; word positions count from 0."""

    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: list[str]
    labels: list[str]
    terms: int | None
    score: float


@lru_cache(maxsize=1)
def phrase_automaton() -> ahocorasick.Automaton:
    """Finds every phrase between single spaces."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, **BASE_PHRASES, _TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes) -> Scan:
    """Scan one UTF-8 text."""
    words = plain_words(text)
    line = b" ".join([b"", *words, b""]).decode("latin-1")  # one sign per byte, which suffices for ASCII phrases
    base, labels, terms, tagged = [], set(), [], False
    word = counted = 0
    for end, (length, label, is_base) in phrase_automaton().iter(line):
        start = end - length + 1
        if not label:
            tagged = True
            continue
        labels.add(label)
        terms.append(TERMS.get(label, _UNKNOWN_TERMS))
        if is_base:  # places come by their ends; phrases of one text may overlap
            word += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
            counted = start
            base.append((word, label))
    if tagged:
        for found in _EXPRESSION.findall(text):
            if verdict := evaluate_expression(found.decode("utf-8", "replace")):
                labels |= verdict.labels
                terms.append(verdict.terms)
    places = [place for place, _ in base]
    return Scan(
        len(words), len(base), min(places, default=None), max(places, default=None),
        sorted({label for _, label in base}), sorted(labels), max(terms, default=None),
        1.0 if tagged and terms else 0.9 if base else 0.6 if labels else 0.0,
    )


def _scanner():
    return lambda texts: map(scan_text, texts)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence findings of every whole text, one row per input row.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the places of
    ``BASE_PHRASES``; ``labels`` with those of further phrases and SPDX expressions; ``terms``, the
    strictest that were found (see ``TERMS``); ``score``, how sure a notice is.  A null or empty text has
    no words and no findings.  Only ``doc_id`` is carried over from the input.
    """
    return map_texts(
        documents,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
        "labels array<string>, terms int, score double",
        _scanner,
    )
