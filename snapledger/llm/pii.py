"""Personal data in texts: strict rules, and boosted trees for what they miss.

Strict rules find well-formed e-mail addresses, IPv4 addresses, card numbers and phone numbers.  Their finds are
blanked out, and loose generators propose spans in what is left: written-out or bracketed signs, phone numbers
without a plus, card numbers with dots.  A proposal is blanked out for the kinds after it, so that spans
never overlap and a mistyped card number isn't taken for a phone number.

Boosted trees judge proposals by format and context.  They learn from the corpus itself, without labels: strict
finds, rewritten in looser forms at their places, are the known cases; the proposals stand for ordinary text.
The trees are fitted on one half of the texts.  On the other half, each kind gets the score from which at least
``KNOWN_SHARE`` of the cases are known ones.

Everything is a column expression that takes time in proportion to the text; the only data that reach the driver
are counts by combination of features, of which there are at most ``8 * 2 ** len(FEATURES)``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  Possessive parts and look-behinds keep them linear on long runs; they match like the
#: plain forms in the comments.
STRICT = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ of 14 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Loose patterns, by the kind they propose.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[a-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[a-z0-9-]{1,63}+){1,4}+",
    "ip": r"(?i)(?<![0-9])(?<![0-9]\.)[0-9]{1,3}(?:(?:[(\[](?:\.|dot)[)\]]|\x20dot\x20|\x20\.\x20)[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?<![0-9][\x20./-])[0-9](?:[\x20./-]?[0-9]){13,18}+(?![\x20./-]?[0-9])",
    "phone": r"(?<![0-9])(?<![0-9][\x20./-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,14}+(?![\x20./-]?[0-9])",
}

#: How people write what the strict rules then miss: SQL for the text of a strict find ``s``.
REWRITTEN = {
    "email": ("replace(s.text, '@', ' [at] ')", "replace(replace(s.text, '@', ' at '), '.', ' dot ')", "replace(s.text, '@', '(at)')"),
    "ip": ("replace(s.text, '.', '[.]')", "replace(s.text, '.', ' dot ')"),
    "card": (r"regexp_replace(regexp_replace(s.text, '[^0-9]', ''), '([0-9]{4})(?=[0-9])', '$1.')",),
    "phone": ("substring(s.text, 2)", "concat('00', substring(s.text, 2))"),
}

#: What the trees see of a span ``s``: its ``text`` and the 20 signs before it.
FEATURES = {
    "cue": r"s.before rlike '(?i)(tel|phone|call|fax|mobile|cell|mail|contact|write to|card|visa|account|server|host|address)[^a-z0-9]*$'",
    "apart": r"s.before rlike '(^|[\\s,;:(])$'",
    "brackets": r"s.text rlike '[(\\[]'",
    "spaces": r"contains(s.text, ' ')",
    "dots": r"s.text rlike '[0-9]\\.[0-9]'",
    "dashes": r"contains(s.text, '-')",
    "three_three_four": r"s.text rlike '[0-9]{3}\\)?[ .-][0-9]{3}[ .-][0-9]{4}$'",
    "leading_zeros": r"s.text like '00%'",
    "sixteen": r"char_length(regexp_replace(s.text, '[^0-9]', '')) = 16",
    "known_ending": r"s.text rlike '(?i)[^a-z](com|org|net|edu|gov|info|io|de|fr|es|uk)$'",
}

#: Share of known cases from which a score counts as personal data.
KNOWN_SHARE = 0.75
_TREES, _RATE = 40, 0.4

_SPANS = "array<struct<start:int,stop:int,text:string,before:string>>"
_BLOCK = 256


def _located() -> Column:
    """Spans, in code points, of the matches ``found`` between the pieces ``gaps``.

    Places add up within blocks of matches first and then over blocks: an array that grew by one match at a time
    would be copied each time.
    """
    start = "done.at + char_length(x.gap)"
    block = (
        f"aggregate(slice(pieces, {_BLOCK} * b + 1, {_BLOCK}), cast(struct(0 as at, array() as spans) as struct<at:int,spans:{_SPANS}>), "
        f"(done, x) -> struct({start} + char_length(x.text) as at, concat(done.spans, array(struct("
        f"{start} as start, {start} + char_length(x.text) as stop, x.text as text, right(x.gap, 20) as before))) as spans))"
    )
    moved = "transform(x.spans, s -> struct(s.start + done.at as start, s.stop + done.at as stop, s.text as text, s.before as before))"
    return F.expr(
        "transform(array(zip_with(found, slice(gaps, 1, size(found)), (text, gap) -> struct(text, gap))), pieces -> flatten(aggregate("
        f"transform(sequence(0, (size(pieces) - 1) div {_BLOCK}), b -> {block}), "
        f"cast(struct(0 as at, array() as parts) as struct<at:int,parts:array<{_SPANS}>>), "
        f"(done, x) -> struct(done.at + x.at as at, concat(done.parts, array({moved})) as parts), done -> done.parts)))[0]"
    )


def _matched(texts: DataFrame, source: str, pattern: str, wanted: Column) -> DataFrame:
    """Add ``found``, the leftmost non-overlapping matches in ``source`` where ``wanted`` holds, and ``gaps`` around them."""
    none = F.array().cast("array<string>")
    found = texts.withColumn("found", F.when(wanted, F.regexp_extract_all(source, F.lit(pattern), F.lit(0))).otherwise(none))
    return found.withColumn("gaps", F.when(F.size("found") > 0, F.split(source, pattern, -1)).otherwise(none))


def _blanked(condition: str) -> Column:
    """``rest`` with each match ``s`` that fulfils ``condition`` replaced by as many control signs."""
    pieces = "zip_with(gaps, found, (gap, text) -> struct(gap, coalesce(text, '') as text))"
    blank = f"transform({pieces}, s -> concat(s.gap, if(s.text != '' and {condition}, repeat(char(1), char_length(s.text)), s.text)))"
    return F.when(F.size("found") > 0, F.array_join(F.expr(blank), "")).otherwise(F.col("rest"))


def passes_luhn(digits: str) -> str:
    """SQL condition: the digits, every second one from the right doubled, add up to a multiple of ten."""
    digit = f"cast(substring({digits}, char_length({digits}) - k, 1) as int)"
    return (
        f"aggregate(sequence(0, char_length({digits}) - 1), 0, (total, k) -> total + "
        f"if(k % 2 = 0, {digit}, 2 * {digit} - if({digit} > 4, 9, 0))) % 10 = 0"
    )


_DIGITS = "regexp_replace(s.text, '[^0-9]', '')"
#: What a match of a strict pattern must also fulfil.
_VALID = {
    "email": "true",
    "ip": r"s.text rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    "card": passes_luhn(_DIGITS),
    "phone": f"char_length({_DIGITS}) between 10 and 15",
}
#: A sign without which a strict pattern can't match.
_SIGN = {"email": "@", "ip": ".", "phone": "+"}


# -- boosted trees -------------------------------------------------------------------------------------


class Tree(NamedTuple):
    """Two questions: ``first``, then one of ``then`` for yes and for no; values by the two answers."""

    first: str
    then: tuple[str, str]
    values: tuple[float, float, float, float]  # yes-yes, yes-no, no-yes, no-no


class SpanModel(NamedTuple):
    """Trees, the score to start from, and by kind the least score that is selected."""

    base: float
    trees: list[Tree]
    thresholds: dict[str, float]

    def selects(self, kind: str) -> str:
        """SQL condition on a proposal ``s`` of a kind that has the features as fields."""
        part = "if(s.{0}, if(s.{1}, {3!r}, {4!r}), if(s.{2}, {5!r}, {6!r}))"
        total = " + ".join([repr(self.base), *(part.format(t.first, *t.then, *t.values) for t in self.trees)])
        return f"cast({total} as double) >= {self.thresholds[kind]!r}"


def boost(rows: np.ndarray, known: np.ndarray, counts: np.ndarray, names: list[str]) -> tuple[float, list[Tree]]:
    """Fit trees to counted combinations of features by gradient boosting with logistic loss."""
    share = np.clip(known.sum() / max(counts.sum(), 1), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    score, trees = np.full(len(rows), base), []

    def step(mask: np.ndarray) -> tuple[float, float]:
        """Value of a leaf and the loss that it saves."""
        slope, curve = gradient[mask].sum(), curvature[mask].sum() + 1
        return slope / curve, slope * slope / curve

    def split(mask: np.ndarray) -> tuple[float, int]:
        return max((step(mask & rows[:, k])[1] + step(mask & ~rows[:, k])[1], -k) for k in range(rows.shape[1]))

    for _ in range(_TREES if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = known - counts * chance, counts * chance * (1 - chance)
        best = max((split(rows[:, k])[0] + split(~rows[:, k])[0], -k) for k in range(rows.shape[1]))
        first = rows[:, -best[1]]
        then = [-split(side)[1] for side in (first, ~first)]
        leaves = [side & answer for side, k in ((first, then[0]), (~first, then[1])) for answer in (rows[:, k], ~rows[:, k])]
        values = [round(_RATE * float(step(leaf)[0]), 6) for leaf in leaves]
        for leaf, value in zip(leaves, values, strict=True):
            score[leaf] += value
        trees.append(Tree(names[-best[1]], (names[then[0]], names[then[1]]), tuple(values)))

    return base, trees


def tree_scores(base: float, trees: list[Tree], rows: np.ndarray, names: list[str]) -> np.ndarray:
    """The score of each combination of features."""
    at = {name: rows[:, k] for k, name in enumerate(names)}
    parts = (np.where(at[t.first], np.where(at[t.then[0]], *t.values[:2]), np.where(at[t.then[1]], *t.values[2:])) for t in trees)
    return base + sum(parts, np.zeros(len(rows)))


def least_score(score: np.ndarray, known: np.ndarray, counts: np.ndarray) -> float:
    """The score from which cases are known ones in a share of ``KNOWN_SHARE``; out of reach if there is none."""
    levels, level = np.unique(-score.round(6), return_inverse=True)
    gain = np.cumsum(np.bincount(level, known - KNOWN_SHARE * counts, len(levels)))
    return float(-levels[gain.argmax()]) - 1e-5 if len(levels) and gain.max() > 0 else 1e9


def _described(spans: str, kind: str, known: bool) -> Column:
    """Spans of a kind with their features."""
    kinds = ", ".join(f"{other == kind} as is_{other}".lower() for other in KINDS)
    features = ", ".join(f"{condition} as {name}" for name, condition in FEATURES.items())
    return F.expr(f"transform({spans}, s -> struct(s.start, s.stop, {str(known).lower()} as known, {kinds}, {features}))")


def _examined(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty), and by kind the valid strict finds, ``strict_*``, and ``proposed_*`` spans."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("rest", F.col("text"))
    for kind, pattern in STRICT.items():
        wanted = F.contains("text", F.lit(_SIGN.get(kind, "")))
        texts = _matched(texts, "text", pattern, wanted).withColumn("located", _located())
        texts = texts.withColumn(f"strict_{kind}", F.expr(f"filter(located, s -> {_VALID[kind]})"))
    for kind, pattern in STRICT.items():
        texts = _matched(texts, "rest", pattern, F.size(f"strict_{kind}") > 0).withColumn("rest", _blanked(_VALID[kind]))
    for kind, pattern in LOOSE.items():
        texts = _matched(texts, "rest", pattern, F.lit(True)).withColumn("located", _located())
        texts = texts.withColumns({f"proposed_{kind}": _described("located", kind, False), "rest": _blanked("true")})
    return texts.drop("found", "gaps", "located", "rest")


def _settled(column: Column) -> Column:
    """The column itself, in a form through which Spark moves no filter: that would repeat every step for each use."""
    return F.when(F.monotonically_increasing_id() >= 0, column)


def _known_cases(kind: str) -> Column:
    """Strict finds of a kind in the forms of ``REWRITTEN``, as far as the loose pattern would propose them."""
    forms = ", ".join(f"struct(s.start, s.stop, {form} as text, s.before)" for form in REWRITTEN[kind])
    whole = F.filter(F.expr(f"flatten(transform(strict_{kind}, s -> array({forms})))"), lambda s: s["text"].rlike(f"^(?:{LOOSE[kind]})$"))
    return whole.alias(f"known_{kind}")


def train(documents: DataFrame) -> SpanModel:
    """Learn from all texts in which formats and contexts personal data stand."""
    names = [*(f"is_{kind}" for kind in KINDS), *FEATURES]
    examined = _examined(documents)
    cases = examined.select(
        (F.crc32("text") % 2 == 0).alias("fitted"), *(f"proposed_{kind}" for kind in KINDS), *(_known_cases(kind) for kind in KINDS))
    described = F.concat(*(f"proposed_{kind}" for kind in KINDS), *(_described(f"known_{kind}", kind, True) for kind in KINDS))
    listed = cases.select("fitted", _settled(described).alias("cases")).select("fitted", F.explode("cases").alias("s"))
    counted = listed.groupBy("fitted", *(F.col(f"s.{name}").alias(name) for name in names)).agg(
        F.count("*").alias("n"), F.count_if("s.known").alias("known")).orderBy("fitted", *names).collect()
    rows = np.array([[row[name] for name in names] for row in counted], bool).reshape(-1, len(names))
    known, counts, fitted = (np.array([row[name] for row in counted], kind) for name, kind in (("known", float), ("n", float), ("fitted", bool)))
    base, trees = boost(rows[fitted], known[fitted], counts[fitted], names)
    score = tree_scores(base, trees, rows, names)
    held_out = {kind: ~fitted & rows[:, k] for k, kind in enumerate(KINDS)}
    return SpanModel(base, trees, {kind: least_score(score[at], known[at], counts[at]) for kind, at in held_out.items()})


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every whole text, one row per input row, repeated rows included.

    Both are arrays of (start, rank, kind, stop) in code points, end exclusive, by start and then by the
    order of ``KINDS``.  ``base`` has the finds of the strict rules; ``spans`` adds the proposals that the
    model selects, which overlap no other span.  A null or empty text has none.
    """
    def tagged(spans: str, kind: str) -> Column:
        return F.expr(f"transform({spans}, s -> struct(s.start, {KINDS.index(kind)} as rank, '{kind}' as kind, s.stop))")

    base = F.concat(*(tagged(f"strict_{kind}", kind) for kind in KINDS))
    more = (tagged(f"filter(proposed_{kind}, s -> {model.selects(kind)})", kind) for kind in KINDS)
    found = _examined(documents).select("doc_id", F.sort_array(base).alias("base"), F.concat(*more).alias("more"))
    return found.select("doc_id", _settled(F.col("base")).alias("base"), _settled(F.sort_array(F.concat("base", "more"))).alias("spans"))


def as_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
