"""Clustering and importance resampling against plain versions of their rules; vectors and texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapledger.llm import centroid_clustering as clustering
from snapledger.llm import importance_resampling as resampling


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(3)
    for bits in (1, 2, 9, 28):
        low, high = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
        a, b = rng.integers(low, high, (20, 64), endpoint=True), rng.integers(low, high, (7, 64), endpoint=True)
        assert (clustering.from_planes(clustering.to_planes(a, bits)) == a).all()
        assert (clustering.dot_products(clustering.to_planes(a, bits), clustering.to_planes(b, bits)) == a @ b.T).all()


def plain_clusters(ids, vectors, k, rounds, seed):
    firsts = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in firsts]

    def closest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        found = [closest(v)[1] for v in vectors]
        for number in set(found):
            own = [v for v, f in zip(vectors, found) if f == number]
            centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return [closest(v) for v in vectors], centroids


@pytest.mark.parametrize("n", [3, 200])
def test_clusters(spark, n):
    rng = random.Random(n)
    vectors = [[round(rng.gauss(k % 5, 1), 3) for _ in range(64)] for k in range(n)]
    vectors += [vectors[0], vectors[1]]
    odd = [None, [0.1] * 63, [0.1] * 63 + [None], [0.1] * 63 + [math.inf], [math.nan] * 64, [1e30] * 64]
    rows = [(k, vector, "clash") for k, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<double>, distance string").repartition(4)
    whole = table.withColumn("components", clustering.whole_components(F.col("v")))
    got = {row["vec_id"]: row for row in clustering.cluster_vectors(spark, whole, 8, 3, 2).collect()}
    numbers = [[math.floor(256 * x) for x in vector] for vector in vectors]
    found, centroids = plain_clusters(range(len(vectors)), numbers, 8, 3, 2)
    assert len(got) == len(vectors)
    for k, (distance, cluster) in enumerate(found):
        own = sum(d for d, c in found if c == cluster)
        assert tuple(got[k]) == (k, cluster, distance, own, sum(d for d, _ in found), centroids[cluster])


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id int, components array<bigint>")
    assert clustering.cluster_vectors(spark, nothing).count() == 0


WORDS = [f"w{k}" for k in range(60)] + ["É", "漢字"]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("longest", [1, 3])
def test_draws(spark, longest):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS[k % 40 :], k=rng.randint(0, 60))) for k in range(120)]
    texts += [None, "", "...", texts[3], "a\x00b ÿ", "W1 " * 9000]
    target = [" ".join(rng.choices(WORDS[30:], k=40)) for _ in range(5)] + [None]
    documents = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id bigint, text string, rank int").repartition(4)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = {row["doc_id"]: tuple(row)[1:] for row in resampling.draw_like_target(spark, documents, wanted, 20, 7, longest, 50).collect()}

    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[at : at + n]).encode()) % 50 for n in range(1, longest + 1) for at in range(len(words) - n + 1)]

    here, there = (Counter(bucket for text in side for bucket in buckets(text)) for side in (texts, target))
    n_here, n_there = sum(here.values()) + 50, sum(there.values()) + 50
    gain = [math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there))) for b in range(50)]
    expected, order = {}, []
    for k, text in enumerate(texts):
        own = [gain[bucket] for bucket in buckets(text)]
        weight = sum(own) // len(own) if own else 0
        chance = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        if len(words_of(text)) >= 20:
            order.append((-expected[k][2], k))
    for rank, (_, k) in enumerate(sorted(order)[: len(order) * 20 // 100], 1):
        expected[k][3] = rank
    assert got == {k: tuple(row) for k, row in expected.items()}


def test_draws_from_odd_tables(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.draw_like_target(spark, nothing, nothing).count() == 0
    twins = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "a " * 30), (1, "b " * 30)], nothing.schema)
    rows = resampling.draw_like_target(spark, twins, nothing, 100).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3, 4]
