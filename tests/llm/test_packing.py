"""Sequence packing against the best possible packing, and tokens against the library; texts are made up."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapledger.llm import sequence_packing as packing
from snapledger.llm import token_counts


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying everything."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= lengths[at]}.values():
            place(at + 1, [room - lengths[at] * (i == k) for i, room in enumerate(rooms)])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_as_few_sequences_as_possible():
    rng, better = random.Random(4), 0
    for _ in range(150):
        capacity = rng.choice([10, 20, 50, 100])
        lengths = sorted((rng.randint(1 if rng.random() < 0.5 else capacity // 5, capacity // rng.randint(1, 2)) for _ in range(rng.randint(1, 10))), reverse=True)
        counts = Counter(lengths)
        fillings = packing.plan_sequences(counts, capacity)
        assert sum((Counter({k: n * c for k, c in Counter(filling).items()}) for filling, n in fillings), Counter()) == counts
        assert max(sum(filling) for filling, _ in fillings) <= capacity
        n = sum(n for _, n in fillings)
        assert packing.least_sequences(counts, capacity) <= n == fewest(lengths, capacity)
        better += n < sum(n for _, n in packing.best_fit(counts, capacity))
    assert better  # the search improves on best fit


def test_many_pieces_of_one_length():
    fillings = packing.plan_sequences(Counter({3: 10**9, 1: 5}), 7)
    assert sum(n for _, n in fillings) == 5 * 10**8


@pytest.fixture(scope="module")
def texts():
    words = ["the", "licence,", "don't", "naïve", "42", "漢字", "<|endoftext|>", "x" * 300, "Σας"]
    rng = random.Random(2)
    return [" ".join(rng.choices(words, k=n)) for n in (0, 1, 2, 5, 30, 30, 90, 400)] + [None, " \n\t", "one", "one"]


def test_pieces_hold_the_tokens_of_the_library(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = token_counts.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    rows = [(k, text, "clash", "clash") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, length string, piece string").repartition(3)
    pieces = packing.cut_documents(documents, tokenizer, 1, 64).withColumn("checksum", F.crc32("tokens"))
    packed = packing.pack(spark, pieces, 64).collect()
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((row for row in packed if row["doc_id"] == k), key=lambda row: row["piece"])
        assert [(row["start"], np.frombuffer(row["tokens"], np.uint32).tolist()) for row in own] == [(at, ids[at : at + 64]) for at in range(0, len(ids), 64)]
        assert all(row["checksum"] == zlib.crc32(row["tokens"]) and row["length"] == len(row["tokens"]) // 4 for row in own)
    sequences = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():  # without gaps or overlaps
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_repeated_and_missing_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a"), (7, None)], "doc_id string, text string")
    tokenizer = token_counts.read_tokenizer()
    packed = packing.pack(spark, packing.cut_documents(documents, tokenizer, 1)).collect()
    assert sorted((row["offset"], row["length"]) for row in packed) == [(0, 3), (3, 3), (6, 2), (8, 1)]
    assert packing.pack(spark, packing.cut_documents(documents.limit(0), tokenizer, 1)).count() == 0
