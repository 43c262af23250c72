"""The corpus operators against plain versions of the same rules, on small made-up texts with odd rows.

Names, addresses, numbers and notices below are invented for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapledger.llm import (
    byte_bpe,
    corpus_queries,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    near_dedup,
    pii,
    substring_dedup,
    token_counts,
    toxicity,
)
from tests.compare import data_dir

SCHEMA = "doc_id bigint, text string, n_words string, label string"  # two columns clash with results
_rng = random.Random(5)
VOCABULARY = ["".join(_rng.choice("abcdefgh") for _ in range(_rng.randint(2, 6))) for _ in range(400)]


def prose(n, seed):
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts():
    """Plain prose, exact and near copies, shared passages, and odd texts."""
    out = [" ".join(prose(120, seed)) for seed in range(30)]
    passage = " ".join(prose(70, 99))
    out += [f"{' '.join(prose(40, 200 + k))} {passage} {' '.join(prose(30 + k, 300 + k))}" for k in range(8)]
    for k in range(12):  # near copies: a few words changed
        words = prose(150, 77)
        for at in random.Random(k).sample(range(150), k):
            words[at] = f"new{k}x{at}"
        out.append(" ".join(words))
    out += [out[0], out[0].replace(" ", " \n\t"), out[3], None, None, "", "  ", "one", "one", "ONE", "é ü 漢字", "12 34", "😀 \x00 x"]
    return [*out, "ab " * 5000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, text, "x", None) for k, text in enumerate(texts)], SCHEMA).repartition(5)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_copies(spark, documents, texts):
    got, first, sizes = by_id(exact_dedup.find_copies(spark, documents)), {}, {}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    for k, text in enumerate(plain):
        first.setdefault(text, k)
        sizes[text] = sizes.get(text, 0) + 1
    for k, text in enumerate(plain):
        assert tuple(got[k])[1:] == (first[text], sizes[text], first[text] == k, hashlib.sha256(text.encode()).hexdigest())


def test_static_filter_finds_all_members():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000).astype(np.uint64)
    members, others = keys[:15_000], keys[15_000:]
    seed, table = exact_dedup.build_filter(members)
    assert exact_dedup.may_contain(members, len(members), seed, table).all()
    assert exact_dedup.may_contain(others, len(members), seed, table).mean() < 0.001
    for n in (1, 2, 5):
        seed, table = exact_dedup.build_filter(keys[:n])
        assert exact_dedup.may_contain(keys[:n], n, seed, table).all()


def test_near_copies(spark, documents, texts):
    got = by_id(near_dedup.group_near_copies(spark, documents, shingle_words=2))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(words))
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [tuple(got[k])[1:] for k in range(len(sets))] == [(len(s), root[k], root[k] == k) for k, s in enumerate(sets)]


def test_large_families_are_compared_in_parts(spark, documents, monkeypatch):
    whole = sorted(map(tuple, near_dedup.group_near_copies(spark, documents, shingle_words=2).collect()))
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 400)
    assert sorted(map(tuple, near_dedup.group_near_copies(spark, documents, shingle_words=2).collect())) == whole


def test_repeated_passages(spark, documents, texts):
    got, first = by_id(substring_dedup.remove_repeated_passages(spark, documents)), {}
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    for k, own in enumerate(words):
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), k)
    for k, own in enumerate(words):
        gone = {p for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < k for p in range(at, at + 50)}
        kept = " ".join(word for p, word in enumerate(own) if p not in gone)
        assert tuple(got[k])[1:] == (len(own), len(gone), kept.encode()), k


def test_benchmark_passages(spark, documents, texts):
    items = [("a", " ".join(prose(120, 2)[30:60])), ("b", "one"), ("b2", "one!"), ("c", "Ab, ab ab"), ("d", None), ("e", ""), (None, " ".join(prose(120, 5)[:20]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.find_benchmark_passages(spark, documents, benchmark))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(name)
    for k, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for n in {len(window) for window in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    names |= found
        assert tuple(got[k])[1:] == (len(words), len(hit), sorted(names - {None})), k


def test_bpe_equals_the_library_and_round_trips(spark, documents, texts):
    import tiktoken

    vocabulary = byte_bpe.read_vocabulary()
    codec = byte_bpe.codec_of(vocabulary)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    got = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(documents, vocabulary), vocabulary))
    for k, text in enumerate(texts):
        assert got[k]["token_ids"] == library.encode_ordinary(text or "")
        assert got[k]["decoded"] == (text or "").encode()


def test_bpe_edits_equal_a_new_encoding():
    codec = byte_bpe.codec_of(byte_bpe.read_vocabulary())
    piece = b"internationalization" * 30
    tokens = byte_bpe.PrefixTokens(codec, piece)
    for start, stop, new in [(10, 14, b"xyz"), (0, 0, b"un"), (300, 310, b""), (590, 600, b"ing")]:
        tokens.replace(start, stop, new)
        assert tokens.ids() == byte_bpe.PrefixTokens(codec, tokens.piece).ids()
    tokens.append(b"izing")
    assert tokens.last == byte_bpe.PrefixTokens(codec, tokens.piece).last


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = token_counts.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    got = by_id(token_counts.count_tokens(documents, tokenizer))
    for k, text in enumerate(texts):
        assert tuple(got[k])[1:] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False)))


def test_licences():
    scan = license_scan.scan_text(b"Used under the MIT License. CC BY-NC! Under the MIT license\nSPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0 here")
    assert (scan.n_base, scan.first_word, scan.last_word) == (3, 1, 8)
    assert (scan.base_labels, scan.labels) == (["cc-by-nc", "mit"], ["apache-2", "cc-by-nc", "gpl", "mit"])
    assert license_scan.scan_text(b"")[:4] == (0, 0, None, None)


@pytest.mark.parametrize(("text", "labels", "terms"), [
    ("MIT", {"mit"}, 1), ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 1), ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 3),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", {"gpl"}, 2), ("(MIT OR GPL-2.0) AND LGPL-2.1+", {"mit", "gpl", "lgpl"}, 2),
    ("MIT OR GPL-2.0 AND AGPL-3.0", {"mit", "gpl", "agpl"}, 1), ("((MIT", {"mit"}, 1), ("MIT OR", {"mit"}, 1),
    ("MIT.", {"mit"}, 1), ("MIT and see the LICENSE file", {"mit"}, 1), ("mit or mpl-2.0: see below", {"mit", "mpl-2.0"}, 1),
])
def test_licence_expressions(text, labels, terms):
    assert license_scan.evaluate_expression(text) == (frozenset(labels), terms)


def test_no_licence_expression():
    assert license_scan.evaluate_expression(") OR") is None


def test_personal_data(spark):
    rows = [(1, "Mail a.b@x.example.com or 1.2.3.4 or 999.1.1.1"), (2, "😀 +1 (456) 555-2186, card 4111 1111 1111 1111."), (3, None), (4, ""),
            (5, "a@b.c_d@e.f " + "9" * 40 + " +123"), (6, "x" * 50_000)]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    found = by_id(pii.find_personal_data(documents, pii.train(documents)).withColumn("base", pii.as_text("base")))
    assert [found[k]["base"] for k in range(1, 7)] == ["email:5:22,ip:26:33", "phone:2:19,card:26:45", "", "", "email:0:5,email:5:11", ""]


def test_loose_personal_data(spark):
    """Written-out addresses and numbers with slips are found once strict ones show how such data stand in texts."""
    rng = random.Random(7)

    def n(k):
        return "".join(rng.choices("123456789", k=k))

    strict = [f"write to {''.join(rng.choices('abcdef', k=5))}@mail.example.com or call +1 {n(3)} {n(3)} {n(4)} now, server 10.{n(2)}.3.4 is up" for _ in range(60)]
    plain = [f"we sat at home in room {n(2)} until {n(4)} and read part {n(3)} of it" for _ in range(200)]
    loose = {"write to abc [at] mail.example.com now": "email:9:34", "or call 1 456 555 2186 now": "phone:8:22",
             "server 10[.]20[.]3[.]4 is up": "ip:7:22", "we sat at home until 1999": ""}
    learned = spark.createDataFrame(list(enumerate(strict + plain)), "doc_id int, text string")
    asked = spark.createDataFrame(list(enumerate(loose)), "doc_id int, text string")
    found = by_id(pii.find_personal_data(asked, pii.train(learned)).select("doc_id", pii.as_text("base").alias("base"), pii.as_text("spans").alias("spans")))
    assert [found[k]["spans"] for k in range(len(loose))] == list(loose.values())
    assert not any(row["base"] for row in found.values())


def test_personal_data_equals_plain_rules(spark):
    """Strict finds against the plain patterns, on random texts of the signs that matter and on a long list."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = [int(sign) for sign in re.sub("[^0-9]", "", text)]
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(part) < 256 for part in text.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    def expected(text):
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern) in enumerate(plain.items())
                 for m in re.finditer(pattern, text) if valid(kind, m[0])]
        return ",".join(span[2] for span in sorted(spans))

    rng = random.Random(3)
    texts = ["".join(rng.choices("0123456789" * 3 + "+-. @a😀(", k=rng.randint(10, 120))) for _ in range(1500)]
    texts.append(" ".join(f"a{k}@b.example" for k in range(100_000)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(8)
    found = by_id(pii.find_personal_data(documents, pii.train(documents)).select("doc_id", pii.as_text("base").alias("base")))
    assert [found[k]["base"] for k in range(len(texts))] == [expected(text) for text in texts]


@pytest.mark.parametrize(("name", "column", "label", "least"), [("languages", "lang_pred", "lang", 0.98), ("toxic_documents", "predicted", "toxic", 0.95)])
def test_held_out_accuracy(spark, name, column, label, least):
    folder = data_dir("sf0.1")
    found = getattr(corpus_queries, name)(spark, folder).where("held_out")
    truth = corpus_queries.read(spark, folder, "documents" if label == "lang" else "labels").select("doc_id", label)
    right = found.join(truth.dropna(), "doc_id").agg(F.avg((F.col(column) == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_empty_tables(spark, documents):
    nothing = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = language_id.train(nothing.withColumn("lang", F.lit("en")), F.lit(True))
    classifier = toxicity.train(nothing, labels, F.lit(True))
    for result in (exact_dedup.find_copies(spark, nothing), near_dedup.group_near_copies(spark, nothing),
                   substring_dedup.remove_repeated_passages(spark, nothing), license_scan.scan_licenses(nothing),
                   decontamination.find_benchmark_passages(spark, nothing, spark.createDataFrame([], "item_id string, text string")),
                   pii.find_personal_data(nothing, pii.train(nothing))):
        assert result.count() == 0
    assert {row["lang_pred"] for row in language_id.identify_language(documents, model).collect()} == {"und"}
    assert all(0 <= row["score"] <= 1 for row in toxicity.score_toxicity(documents, classifier).collect())
