"""Benchmark passages inside documents, by a prefix-filtered set join.

Each window of benchmark words (13, or the whole item if it is shorter) is a list of word shingles, and it
occurs in a document only where all of them stand in a row.  So it is enough to look up one shingle of each
window, the rarest one over the corpus; its place in the window gives the only possible start, which
must lie within the run of shingles that the document shares with the benchmark.  The shingles there are then
compared one by one.

One pass over the texts keeps only runs of shared shingles that are long enough for a window; a bitmap of
fixed size tells shared ones.  Everything after that works on these runs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapledger.llm.text_batches import map_texts
from snapledger.llm.words import plain_words, sequence_hashes, word_hashes
from snapledger.session import materialize

WINDOW_WORDS = 13
#: Words of a shingle; items with fewer words have shingles of their length.
SHINGLE_WORDS = 3
#: Slots of the bitmap, which is sent to every task (2 MB).
_SLOT_BITS = 24


def _window_lister(window_words: int):
    def describe(texts: list[bytes]):
        for text in texts:
            hashes = word_hashes(plain_words(text))
            size = min(window_words, len(hashes))
            width = min(SHINGLE_WORDS, size)
            shingles = sequence_hashes(hashes, width).view(np.int64).tolist() if size else []
            n = size - width + 1
            yield width, [shingles[at : at + n] for at in range(len(shingles) - n + 1)] if size else []

    return describe


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _run_finder(families: dict[int, int], packed: bytes):
    """Runs of shared shingles in each text; ``families`` has the least run by shingle width."""
    shared = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)

    def describe(texts: list[bytes]):
        for text in texts:
            hashes, runs = word_hashes(plain_words(text)), []
            for width, least in families.items():
                shingles = sequence_hashes(hashes, width)
                edges = np.flatnonzero(np.diff(shared[_slot(shingles)], prepend=False, append=False))
                for start, stop in edges.reshape(-1, 2):
                    if stop - start >= least:
                        runs.append((width, int(start), shingles[start:stop].view(np.int64).tolist()))
            yield len(hashes), runs

    return describe


def _bitmap(windows: DataFrame) -> bytes:
    """Which slots the benchmark's shingles fall into, gathered as 64-bit words of the bitmap."""
    slot = F.shiftrightunsigned("shingle", 64 - _SLOT_BITS)
    words = (
        windows.select(F.explode("shingles").alias("shingle")).select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 3).alias("byte")).agg(F.bit_or(F.expr("shiftright(128, cast(slot & 7 as int))")).alias("bits"))
    )
    packed = np.zeros(1 << (_SLOT_BITS - 3), np.uint8)
    for row in words.toLocalIterator():
        packed[row["byte"]] = row["bits"]
    return packed.tobytes()


def find_benchmark_passages(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """For each document row: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of a window of ``benchmark`` (``item_id``, ``text``),
    and ``item_ids`` lists the items, as strings in order, whose windows occur.  Words are runs of
    letters, digits and non-ASCII signs, in lower case for A to Z.  Null and empty texts have no words;
    an item without words has no window, and one without an id hits but isn't listed.  Each row is judged
    by itself, also where rows repeat an id.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("doc_id"), "text")
    listed = map_texts(items, "width int, windows array<array<bigint>>", partial(_window_lister, window_words))
    occurring = materialize(
        listed.select(F.col("doc_id").alias("item_id"), "width", F.explode("windows").alias("shingles"))
        .distinct().withColumn("window_id", F.xxhash64("width", "shingles")),
        spark, "benchmark-windows",
    )
    windows = occurring.dropDuplicates(["window_id"]).drop("item_id")
    families = {row["width"]: row["least"] for row in windows.groupBy("width").agg(F.min(F.size("shingles")).alias("least")).collect()}

    scanned = materialize(
        map_texts(documents, "n_words bigint, runs array<struct<width:int,start:int,shingles:array<bigint>>>",
                  partial(_run_finder, families, _bitmap(windows)))
        .withColumn("row", F.monotonically_increasing_id()),
        spark, "shared-runs",
    )
    runs = scanned.select("row", F.explode("runs").alias("run"))

    # the rarest shingle of each window stands for it; a window with a shingle that no run has can't occur
    frequency = runs.select(F.explode("run.shingles").alias("shingle")).groupBy("shingle").count()
    index = (
        windows.select("window_id", "width", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
        .join(frequency, "shingle")
        .groupBy("window_id")
        .agg(F.min_by(F.struct("shingle", "offset", "width", "shingles"), F.struct("count", "shingle", "offset")).alias("key"), F.count_distinct("offset").alias("n"))
        .where(F.col("n") == F.size("key.shingles"))
        .select("window_id", "key.*")
    )
    around = F.expr(
        f"transform(run.shingles, (shingle, at) -> struct(shingle, at, greatest(at - {window_words}, 0) as low, "
        f"slice(run.shingles, greatest(at - {window_words}, 0) + 1, {2 * window_words}) as near))"
    )
    places = runs.select("row", F.col("run.width").alias("width"), F.col("run.start").alias("run_start"), F.explode(around).alias("p"))
    places = places.select("row", "width", "run_start", "p.*")
    hits = places.join(index.withColumnRenamed("shingles", "wanted"), ["width", "shingle"]).where(
        "at >= offset and slice(near, at - offset - low + 1, size(wanted)) = wanted"
    ).select(
        "row", "window_id",
        (F.col("run_start") + F.col("at") - F.col("offset")).alias("start"),
        (F.size("wanted") + F.col("width") - 1).alias("length"),
    )
    hits = materialize(hits, spark, "benchmark-hits")

    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("length")
    covered = (
        hits.select("row", "start", "length").distinct()
        .withColumn("new", F.greatest(F.lit(0), stop - F.greatest("start", F.coalesce(F.max(stop).over(before), F.lit(0)))))
        .groupBy("row").agg(F.sum("new").alias("n_hit"))
    )
    found = (
        hits.select("row", "window_id").distinct().join(occurring.select("window_id", "item_id"), "window_id")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return scanned.select("row", "doc_id", "n_words").join(covered, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
