"""Near copies by an LSH forest of MinHash signatures.

Every distinct set of word shingles gets one signature.  The forest sorts all signatures in several
orders; in each, neighbours that share a prefix lie together.  A prefix of ``DEPTH`` values opens a region,
in which signatures are compared; large regions are cut further along their sort order, which means deeper
prefixes.  Similar signatures form families, and within each the full shingle sets decide which texts are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.components import connected_components
from snapledger.llm.text_batches import map_texts
from snapledger.llm.words import mixed, sequence_hashes, spaced_words, word_hashes
from snapledger.session import materialize

SHINGLE_WORDS = 5
#: Linked texts share at least this many hundredths of their shingles.
SIMILARITY = 80
#: Orders of the forest, and values that open a region.  Two texts with 0.8 of their shingles in common
#: miss each other in all orders with a probability of 3 in a million.
ORDERS, DEPTH = 24, 4
_VALUES = ORDERS * DEPTH
#: Signatures compared with each other at once.
BLOCK = 1024
#: Share of equal signature values from which texts are in one family, about four deviations below 0.8.
_ALIKE = round(0.64 * _VALUES)
#: Shingles of a family that one task handles together; of larger families, pairs of parts are.
PART_SHINGLES = 2_000_000

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 31, _VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _VALUES, dtype=np.uint32)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a text with fewer words is one shingle."""
    hashes = word_hashes(spaced_words(text.lower()))
    return np.unique(sequence_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles under each of ``ORDERS * DEPTH`` permutations of 32-bit numbers."""
    numbers = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(numbers), 256):
        values = numbers[at : at + 256, None] * _FACTORS
        values += _SHIFTS
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest


def _signer(width: int):
    def describe(texts: list[bytes]):
        for text in texts:
            shingles = shingle_set(text, width)
            if not len(shingles):
                yield 0, None, None, None
                continue
            values = signature(shingles)
            regions = np.zeros(ORDERS, np.uint64)
            for column in values.reshape(ORDERS, DEPTH).T.astype(np.uint64):
                regions = mixed(regions + column)
            regions = mixed(regions + np.arange(ORDERS, dtype=np.uint64))
            yield (
                len(shingles), hashlib.md5(shingles.tobytes(), usedforsecurity=False).digest(),
                regions.view(np.int64).tolist(), (values >> np.uint32(24)).astype(np.uint8).tobytes(),
            )

    return describe


class Families:
    """Union-find over the nodes that one task has joined."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while (above := self.parent.get(node, node)) != node:
            path.append(node)
            node = above
        for below in path:
            self.parent[below] = node
        return node

    def stars(self) -> list[tuple[int, int]]:
        """Smallest node of each component with each of the others."""
        return [(root, node) for node in self.parent if (root := self.root(node)) != node]

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _compare_block(nodes: np.ndarray, values: np.ndarray, families: Families) -> None:
    """Join the nodes of a region whose signatures are alike."""
    for at in range(1, len(nodes)):
        alike = np.flatnonzero((values[:at] == values[at]).sum(axis=1, dtype=np.int16) >= _ALIKE)
        for other in nodes[alike].tolist():
            families.join(other, int(nodes[at]))


def _walk_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between neighbours, from rows (region, node, values) in sort order.

    A region longer than ``BLOCK`` is taken block by block, each with the last half of the one before.
    """
    families = Families()
    kept_regions, kept_nodes, kept_values = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, _VALUES), np.uint8)
    for batch in chain(batches, [None]):
        if batch is not None:
            regions = np.concatenate([kept_regions, batch.column(0).to_numpy()])
            nodes = np.concatenate([kept_nodes, batch.column(1).to_numpy()])
            values = np.concatenate([kept_values, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, _VALUES)])
        else:
            regions, nodes, values = kept_regions, kept_nodes, kept_values
        starts = np.flatnonzero(np.diff(regions, prepend=regions[:1] - 1)) if len(regions) else np.empty(0, np.int64)
        stops = np.append(starts[1:], len(regions))
        keep_from = len(regions)
        for start, stop in zip(starts[stops - starts > 1].tolist(), stops[stops - starts > 1].tolist(), strict=True):
            for low in range(start, max(start + 1, stop - BLOCK // 2), BLOCK // 2):
                _compare_block(nodes[low : min(stop, low + BLOCK)], values[low : min(stop, low + BLOCK)], families)
        if batch is not None and len(starts):  # the last region may go on
            keep_from = max(int(starts[-1]), len(regions) - BLOCK // 2)
        kept_regions, kept_nodes, kept_values = regions[keep_from:], nodes[keep_from:], values[keep_from:]
    stars = families.stars()
    yield pa.RecordBatch.from_arrays([pa.array([star[k] for star in stars], pa.int64()) for k in (0, 1)], names=["a", "b"])


def link_sets(nodes: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Each node that links connect to smaller ones, behind the smallest of them, judged by full sets.

    A few sets are first compared with all others, which usually joins most of a family.  Pairs within the
    largest component need no further look, so only the sets outside it are then compared with all.
    """
    sizes = np.array([len(one) for one in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    families = Families()

    def compare(at: int) -> None:
        low, high = np.searchsorted(shingles, sets[at]), np.searchsorted(shingles, sets[at], side="right")
        lengths = high - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[places], minlength=len(sets))
        linked = 100 * common >= similarity * (sizes + sizes[at] - common)
        for other in np.flatnonzero(linked).tolist():
            families.join(at, other)

    done = set()
    for at in range(0, len(sets), max(1, len(sets) // 8)):
        compare(at)
        done.add(at)
    roots = [families.root(at) for at in range(len(sets))]
    largest = max(set(roots), key=roots.count) if len(sets) < 50 else int(np.bincount(roots).argmax())
    for at, root in enumerate(roots):
        if root != largest and at not in done:
            compare(at)
    return [(nodes[root], nodes[at]) for root, at in families.stars()]


def _link_part(width: int, similarity: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node")  # so that the smallest place is the smallest node
    stars = link_sets(rows["node"].tolist(), [shingle_set(text, width) for text in rows["text"]], similarity)
    return pd.DataFrame(stars, columns=["a", "b"], dtype="int64").assign(whole=len(rows["pair"].iloc[0]) == 0)


def group_near_copies(
    spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when ``100 * common >= similarity * all`` of their distinct shingles, runs of
    ``shingle_words`` words in lower case for A to Z; a shorter text is one shingle.  ``component_id`` is
    the smallest id that links lead to, and the document of that id is ``kept``.  Texts without words are
    linked with nothing, and rows without an id neither; these have no component and are kept.  Rows that
    repeat an id are one document.
    """
    signed = materialize(
        map_texts(documents, "n_shingles bigint, set_key binary, regions array<bigint>, signature binary", partial(_signer, shingle_words)),
        spark, "signatures",
    )
    with_id = signed.where("doc_id is not null")
    # equal sets take part once, under their smallest id
    distinct_sets = materialize(
        with_id.where("n_shingles > 0").groupBy("set_key").agg(
            F.min(F.struct("doc_id", "n_shingles", "regions", "signature")).alias("one")
        ).select("set_key", F.col("one.doc_id").cast("bigint").alias("node"), "one.n_shingles", "one.regions", "one.signature"),
        spark, "distinct-sets",
    )

    forest = distinct_sets.select("node", "signature", F.posexplode("regions").alias("tree", "region"))
    turned = F.expr(f"substring(signature, (tree + 1) * {DEPTH} + 1, 4)")  # the values behind the prefix
    forest = forest.select("region", "node", "signature", turned.alias("branch"))
    sorted_forest = forest.repartitionByRange("region", "branch").sortWithinPartitions("region", "branch", "node")
    alike = sorted_forest.select("region", "node", "signature").mapInArrow(_walk_regions, "a bigint, b bigint")
    families = connected_components(spark, alike)

    members = families.join(distinct_sets.select("node", "n_shingles"), "node")
    parts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    members = members.join(parts, "root").select(
        "node", "root", F.explode(F.expr("sequence(0, greatest(parts - 2, 0))")).alias("step"), own.alias("own"), "parts"
    )
    other = F.col("step") + F.when(F.col("step") >= F.col("own"), 1).otherwise(0)
    pair = F.when(F.col("parts") == 1, F.array().cast("array<int>")).otherwise(F.array_sort(F.array("own", other)))
    texts = members.select("node", "root", pair.alias("pair")).join(
        documents.select(F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("binary").alias("text")), "node"
    )
    links = texts.groupBy("root", "pair").applyInPandas(partial(_link_part, shingle_words, similarity), "a bigint, b bigint, whole boolean")
    links = materialize(links, spark, "links")
    # a family that was one part is settled; what the parts of others found is put together
    linked = links.where("whole").select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        connected_components(spark, links.where("not whole"))
    )

    ids = documents.schema["doc_id"].dataType
    roots = distinct_sets.select("set_key", "node").join(linked, "node", "left").select("set_key", F.coalesce("root", "node").cast(ids).alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
