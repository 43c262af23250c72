"""Passages that documents repeat from earlier ones, found through difference-cover anchors.

Only word positions in a difference cover are hashed: 6 of every 31.  For any two alignments of a passage some
position within the first 31 words is in the cover on both sides, so two documents that share 50 words
share a hash of 20 words at such an anchor.  Windows of 50 words are then looked up only where they
extend a shared anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.text_batches import groups_by_bytes
from snapledger.llm.words import sequence_hashes, spaced_words, word_hashes
from snapledger.session import materialize

WINDOW_WORDS = 50
#: Every remainder modulo the period is the difference of two cover positions.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(window: int):
    """Rows (anchor, doc_id, text_key, at) of each text's cover positions."""

    def run(batches):
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, stop in groups_by_bytes(texts):
                hashes, rows, places = [], [], []
                for row in range(start, stop):
                    words = spaced_words(texts[row])
                    if len(words) < window:
                        continue
                    found = sequence_hashes(word_hashes(words), window - PERIOD + 1)
                    at = np.flatnonzero(np.resize(_IN_COVER, len(found)))
                    hashes.append(found[at])
                    places.append(at.astype(np.int32))
                    rows.append(np.full(len(at), row))
                if rows:
                    row = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(hashes).view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(np.concatenate(places))],
                        names=["anchor", "doc_id", "text_key", "at"],
                    )

    return run


def _windows(window: int):
    """Rows (high, low, doc_id, text_key, at) of the windows that extend the anchors of a text."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = word_hashes(spaced_words(batch.column(2)[row].as_py()))
                anchors = np.array(batch.column(3)[row].as_py(), np.int64)
                anchors = anchors[anchors < len(hashes)]  # they may be of another text with the same id
                high = sequence_hashes(hashes, window)
                low = sequence_hashes(hashes ^ (hashes >> np.uint64(31)), window)
                near = np.zeros(len(hashes) + 1, np.int64)  # an anchor serves the windows that start up to PERIOD - 1 before it
                np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
                np.add.at(near, anchors + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[: len(high)])
                same = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high[at].view(np.int64)), pa.array(low[at].view(np.int64)), batch.column(0).take(same), batch.column(1).take(same), pa.array(at.astype(np.int32))],
                    names=["high", "low", "doc_id", "text_key", "at"],
                )

    return run


def _cutter(window: int):
    """Kept words of each text, without those covered by windows that start at ``starts``."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                columns = [[], [], []]
                for text, starts, whole in zip(*(part.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                    words = spaced_words(text or b"")
                    edges = np.zeros(len(words) + 1, np.int64)
                    if starts and len(words) >= window:
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, np.array(starts) + window, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    if whole and len(words) >= window:
                        gone[:] = True
                    kept = [words[at] for at in np.flatnonzero(~gone)] if gone.any() else words
                    for column, value in zip(columns, (len(words), len(words) - len(kept), b" ".join(kept)), strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True))],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the kept words joined by spaces (UTF-8).

    A word goes if it lies in a window of ``window_words`` words that also starts in a document with a
    smaller id.  Windows are judged on the input.  Null texts have no words.  Rows without an id neither
    lose words nor cause losses.  ``window_words`` must be over ``PERIOD``.
    """
    if window_words <= PERIOD:
        raise ValueError(f"windows need more than {PERIOD} words")
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    present = documents.where("doc_id is not null and text is not null")

    # whole copies of an earlier text go at once; only the first of them takes part below
    digests = present.select("doc_id", "text_key", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = digests.join(first, "digest").where("doc_id > first_id").select("doc_id", "text_key").distinct()
    copies = materialize(copies, spark, "whole-copies")

    anchors = present.mapInArrow(_anchors(window_words), f"anchor bigint, doc_id {id_type}, text_key bigint, at int")
    shared = (
        anchors.groupBy("anchor").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b").select("anchor")
    )
    anchored = (
        anchors.select("anchor", "doc_id", "at").join(shared, "anchor")
        .groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
    )
    anchored = materialize(anchored, spark, "shared-anchors")  # written, so that the shuffles so far can go
    windows = (
        present.join(copies, ["doc_id", "text_key"], "left_anti").join(anchored, "doc_id").select("doc_id", "text_key", "text", "anchors")
        .mapInArrow(_windows(window_words), f"high bigint, low bigint, doc_id {id_type}, text_key bigint, at int")
    )
    earliest = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    repeated = (
        windows.join(earliest, ["high", "low"]).where("doc_id > first_id")
        .groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("starts")).withColumn("whole", F.lit(False))
    )
    losses = repeated.unionByName(copies.select("doc_id", "text_key", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("whole")))
    losses = materialize(losses, spark, "repeated-windows")
    return (
        documents.join(losses, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts", "whole")
        .mapInArrow(_cutter(window_words), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept binary")
    )
