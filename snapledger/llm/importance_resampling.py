"""Draw the documents that look most like a target collection, by hashed word sequences.

Word sequences are counted in buckets, for all documents and for the target.  A bucket's gain says how much
more frequent it is in the target; a document's weight is the mean gain of its sequences.  Adding Gumbel noise
to the weights and taking the highest draws documents without replacement in proportion to their importance.

Texts are taken many at a time: they are joined with a byte that no text holds, one pass of a regular
expression finds all words and separators, and a search among the separators' places tells which document a
word belongs to, so that sequences across two documents can be left out before buckets are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.ordering import with_positions
from snapledger.llm.text_batches import Memo, groups_by_bytes, map_texts

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: No UTF-8 text holds this byte.
_BETWEEN = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff").findall


class SequenceBuckets:
    """Buckets of the sequences of 1 to ``longest`` words of a list of texts."""

    def __init__(self, longest: int = 1, buckets: int = BUCKETS):
        self.longest, self.buckets = longest, buckets
        self.checksums = Memo(crc32)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document and bucket of every sequence, and the number of words of each document."""
        texts = [text.replace(_BETWEEN, b"\xfe") for text in texts]  # only broken texts hold it
        words = _WORDS(_BETWEEN.join(texts).lower())
        self.checksums.trim()
        sums = np.fromiter(map(self.checksums.__getitem__, words), np.int64, len(words))
        borders = np.flatnonzero(sums == self.checksums[_BETWEEN])
        borders = np.array([at for at in borders.tolist() if words[at] == _BETWEEN], np.int64)
        owners = np.searchsorted(borders, np.arange(len(words)), side="right")
        is_word = np.ones(len(words), bool)
        is_word[borders] = False
        n_words = np.bincount(owners[is_word], minlength=len(texts))
        found = [(owners[is_word], sums[is_word])]
        for length in range(2, self.longest + 1):
            starts = np.arange(len(words) - length + 1)
            starts = starts[(owners[starts] == owners[starts + length - 1]) & is_word[starts]]
            joined = (crc32(b" ".join(words[at : at + length])) for at in starts.tolist())
            found.append((owners[starts], np.fromiter(joined, np.int64, len(starts))))
        documents, sums = map(np.concatenate, zip(*found, strict=True))
        return documents, sums % self.buckets, n_words


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many sequences of a table's ``text`` fall into each bucket; one row per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, counts = SequenceBuckets(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for start, stop in groups_by_bytes(rows):
                counts += np.bincount(sequences(rows[start:stop])[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    binary = texts.where("text is not null").select(F.col("text").cast("binary"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in binary.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket's share is larger in the target, rounded down.

    Every bucket counts once more than it occurs, so that none has a share of zero.
    """
    here, there = documents.astype(float), target.astype(float)
    ratio = (there + 1) * (here.sum() + len(here)) / ((here + 1) * (there.sum() + len(there)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without words)."""

    def worker():
        sequences = SequenceBuckets(longest, len(gains))

        def describe(texts: list[bytes]):
            owners, buckets, n_words = sequences(texts)
            n = np.bincount(owners, minlength=len(texts))
            sums = np.bincount(owners, gains[buckets], len(texts)).astype(np.int64)  # whole numbers, so exact
            return zip(n_words.tolist(), n.tolist(), (sums // np.maximum(n, 1)).tolist(), strict=True)

        return describe

    return map_texts(documents, "n_words bigint, n_features bigint, weight bigint", worker)


def draw_like_target(
    spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 0,
    longest: int = 1, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """For each document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` or more words are drawn; these have a ``rank``, from 1
    for the highest ``score``, and the smaller id goes first among equal scores.  ``score`` adds noise to the
    weight that depends on ``seed`` and the id alone, so a document's luck doesn't change with the others.
    Null texts have no words.  Every input row gives one row and takes part by itself, also where ids repeat;
    rows without an id share one noise.  Only ``doc_id`` and ``text`` are read of either table.
    """
    gains = bucket_gains(count_buckets(documents, longest, buckets), count_buckets(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh_documents(documents, gains, longest).withColumns(
        {"score": F.col("weight") + noise, "_short": F.col("n_words") < least_words}
    )
    placed = with_positions(spark, scored, F.col("_short"), F.col("score").desc(), F.col("doc_id"))
    n_drawn = placed.where("not _short").count() * percent // 100
    rank = F.when(F.col("position") < n_drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
