"""Identical texts, found by digests that static filters screen first.

A snapshot of kept documents never changes, so its digests can be put into binary fuse filters: one small
table of fingerprints per bucket of digests.  Digests of arriving documents are tested against the filter
of their bucket; only those that pass are compared with the exact digests stored there.  Copies among the
arriving documents themselves are grouped apart.

A digest is the SHA-256 of all bytes of the normalised text; two texts count as equal when all 32 bytes
and the lengths agree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.words import mixed
from snapledger.session import materialize

#: Digests in one filter; the number of buckets follows the data.
DIGESTS_PER_BUCKET = 200_000


def normalized_text(text: Column) -> Column:
    """Null as empty, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (32 bytes) and ``n_bytes`` of each normalised text."""
    text = documents.select("doc_id", normalized_text(F.col("text")).alias("text"))
    return text.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"))


# -- binary fuse filters ---------------------------------------------------------------------------


def _layout(n_keys: int) -> tuple[int, int]:
    """Slots of a segment (a power of two) and number of segments that a key can start in."""
    segment = 1 << max(2, min(18, int(math.log(max(n_keys, 2)) / math.log(3.33) + 2.25)))
    slots = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n_keys, 2))) + 8
    return segment, max(1, math.ceil(slots / segment) - 2)


def _slots(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments for each key, and its fingerprint."""
    h = mixed(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask, width = np.uint64(segment - 1), np.uint64(segment)
    slots = np.stack([first * width + (h & mask), (first + np.uint64(1)) * width + ((h >> np.uint64(18)) & mask), (first + np.uint64(2)) * width + ((h >> np.uint64(36)) & mask)])
    return slots.astype(np.int64), (mixed(h) & np.uint64(0xFFFF)).astype(np.uint16)


def build_filter(keys: np.ndarray) -> tuple[int, bytes]:
    """Seed and fingerprint table for distinct 64-bit keys.

    Keys that are alone in one of their slots are peeled off round by round; in reverse order each then
    sets that slot so that the XOR of its three slots is its fingerprint.
    """
    segment, starts = _layout(len(keys))
    n_slots = segment * (starts + 2)
    for seed in range(1000):
        slots, prints = _slots(keys, seed, segment, starts)
        left, rounds = np.arange(len(keys)), []
        while len(left):
            counts = np.bincount(slots[:, left].ravel(), minlength=n_slots)
            alone = counts[slots[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            peeled = left[free]
            rounds.append((peeled, slots[alone[:, free].argmax(axis=0), peeled]))
            left = left[~free]
        if not len(left):
            table = np.zeros(n_slots, np.uint16)
            for peeled, own in reversed(rounds):
                others = table[slots[:, peeled]]  # the own slot is still 0
                table[own] = prints[peeled] ^ others[0] ^ others[1] ^ others[2]
            return seed, table.tobytes()
    raise ValueError("no filter for these keys; are some repeated?")


def may_contain(keys: np.ndarray, n_keys: int, seed: int, table: bytes) -> np.ndarray:
    """Whether each key may be among the ``n_keys`` that the filter was built from; no member is missed."""
    slots, prints = _slots(keys, seed, *_layout(n_keys))
    found = np.frombuffer(table, np.uint16)[slots]
    return (found[0] ^ found[1] ^ found[2]) == prints


def _build_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    keys = np.unique(rows["key"].to_numpy().view(np.uint64))
    seed, table = build_filter(keys)
    return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "n_keys": [len(keys)], "seed": [seed], "fingerprints": [table]})


def _screen_bucket(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if len(filters) and len(rows):
        one = filters.iloc[0]
        rows = rows[may_contain(rows["key"].to_numpy().view(np.uint64), int(one["n_keys"]), int(one["seed"]), one["fingerprints"])]
    else:
        rows = rows.iloc[:0]
    return rows[["bucket", "digest", "n_bytes"]]


# -- documents ---------------------------------------------------------------------------------------


def _groups(digests: DataFrame, n_buckets: int) -> DataFrame:
    """One row per distinct text, with the smallest id and the number of its copies."""
    key = F.xxhash64("digest")
    return (
        digests.groupBy("digest", "n_bytes")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"key": key, "bucket": F.pmod(key, F.lit(n_buckets)).cast("int")})
    )


def match_snapshot(snapshot: DataFrame, arriving: DataFrame) -> DataFrame:
    """Groups of identical texts over a snapshot and newly arriving documents, both as ``text_digests``.

    Returns ``digest``, ``n_bytes``, ``keep_id`` (smallest id) and ``group_size``.  Buckets hold distinct
    digests only, so that their size is bounded however many copies a text has.
    """
    n_buckets = 1 + max(snapshot.count(), arriving.count()) // DIGESTS_PER_BUCKET
    stored, new = _groups(snapshot, n_buckets), _groups(arriving, n_buckets)
    filters = stored.select("bucket", "key").groupBy("bucket").applyInPandas(
        _build_bucket, "bucket int, n_keys bigint, seed int, fingerprints binary"
    )
    passed = (
        new.select("bucket", "key", "digest", "n_bytes").groupBy("bucket").cogroup(filters.groupBy("bucket"))
        .applyInPandas(_screen_bucket, "bucket int, digest binary, n_bytes int")
    )
    known = passed.join(stored.drop("key"), ["bucket", "digest", "n_bytes"])  # drops false positives
    return (
        known.select("digest", "n_bytes", "first_id", "copies")
        .unionByName(new.select("digest", "n_bytes", "first_id", "copies"))
        .unionByName(stored.select("digest", "n_bytes", "first_id", "copies").join(passed, ["digest", "n_bytes"], "left_anti"))
        .groupBy("digest", "n_bytes")
        .agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )


def find_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The half of the documents with the smaller ids is taken as the stored snapshot, the other half as
    the arriving batch.  Null texts count as empty, and all empty texts are copies of each other.  Every
    input row gives one row; of rows that repeat an id, all count.  Rows without an id count in
    ``group_size``, but are kept only if no copy has an id (``keep_id`` is null then).
    """
    digests = materialize(text_digests(documents), spark, "text-digests")
    middle = digests.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    split = F.coalesce(F.col("doc_id") <= F.lit(((middle["low"] or 0) + (middle["high"] or 0)) // 2), F.lit(False))
    groups = match_snapshot(digests.where(split), digests.where(~split))
    return digests.join(groups, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
