"""k-means over whole-number vectors, with dot products from bit planes.

Vectors of 64 whole numbers are stored plane by plane: bit b of all 64 components makes one 64-bit word.  The
dot product of two vectors is then a weighted sum of the number of ones in the AND of each pair of planes, and
all distances and sums are exact, whatever the order in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import materialize

COMPONENTS = 64
#: Components must be smaller than this, so that every squared distance fits 63 bits.
LARGEST = 1 << 27
#: Vectors compared with all centroids at once.
_BLOCK = 4096


def whole_components(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers of ``1 / steps``, rounded down; NULL unless there are 64 finite ones.

    A component of ``LARGEST`` steps or more has no exact distance and gives NULL, too.
    """
    scaled = F.transform(vector, lambda x: F.floor(F.when(F.abs(x.cast("double")) < LARGEST / steps, x.cast("double") * steps)))
    return F.when((F.size(vector) == COMPONENTS) & F.forall(scaled, lambda x: x.isNotNull()), scaled)


def to_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes (n, bits) of whole numbers (n, 64) in two's complement."""
    planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    return np.concatenate(planes, axis=1)


def plane_weights(bits: int) -> np.ndarray:
    """What a one in each plane counts; the last one holds the sign."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    n, bits = planes.shape
    ones = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(n, bits, 8), axis=2)
    return np.einsum("nbc,b->nc", ones, plane_weights(bits))


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of each vector with each of some others, all as bit planes."""
    total = np.zeros((len(planes), len(others)), np.int64)
    own, weights = plane_weights(planes.shape[1]), plane_weights(others.shape[1])
    for a in range(planes.shape[1]):
        for b in range(others.shape[1]):
            total += np.bitwise_count(planes[:, a, None] & others[None, :, b]) * (own[a] * weights[b])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance."""
    bits = planes.shape[1]
    others, lengths = to_planes(centroids, bits), (centroids * centroids).sum(axis=1)
    squares = (from_planes(planes) ** 2).sum(axis=1)
    distances = squares[:, None] - 2 * dot_products(planes, others) + lengths
    closest = distances.argmin(axis=1)
    return closest, distances[np.arange(len(planes)), closest]


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes of bounded numbers of vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(start, _BLOCK)
            yield part.column(0), np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint64).reshape(-1, bits)


def _write_planes(spark: SparkSession, vectors: DataFrame, bits: int) -> DataFrame:
    """``vec_id`` and ``planes`` of each vector, stored so that every round reads them anew."""
    schema = vectors.select("vec_id", F.lit(b"").alias("planes")).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
                planes = pa.array([row.tobytes() for row in to_planes(values, bits)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), planes], names=["vec_id", "planes"])

    return materialize(vectors.select("vec_id", "components").mapInArrow(pack, schema), spark, "planes")


def _move(packed: DataFrame, bits: int, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; one without vectors stays."""
    k = len(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for _, planes in _blocks(batches, bits):
            closest, _ = nearest(planes, centroids)
            counts += np.bincount(closest, minlength=k)
            np.add.at(sums, closest, from_planes(planes))
        used = np.flatnonzero(counts)
        columns = [used, counts[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    names = ["cluster", "n", *(f"c{i}" for i in range(COMPONENTS))]
    sums = packed.mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(*(F.sum(name) for name in names[1:])).collect():  # a row per centroid
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 0) -> DataFrame:
    """For each vector: ``vec_id``, ``cluster``, squared ``distance`` and what describes its cluster.

    ``components`` holds 64 whole numbers (see ``whole_components``); rows where it is null are left out.  The
    first centroids are the vectors whose ids have the smallest SHA-256 behind ``seed``; with fewer vectors than
    ``clusters`` each is one.  ``cluster_inertia`` and ``inertia`` add up the distances in the cluster and in
    all, ``centroid`` is the final centroid.  Repeated rows and ids count one by one, other columns are ignored.
    """
    vectors = vectors.where("components is not null")
    widest = vectors.agg(F.max(F.greatest(F.array_max("components"), -F.array_min("components") - 1))).first()[0]
    bits = max(int(widest or 0), 0).bit_length() + 1
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    firsts = vectors.select(draw.alias("draw"), "vec_id", "components").orderBy(F.asc_nulls_last("draw"), "vec_id").limit(clusters)
    centroids = np.array([row["components"] for row in firsts.collect()], np.int64).reshape(-1, COMPONENTS)
    packed = _write_planes(spark, vectors, bits)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(packed, bits, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, planes in _blocks(batches, bits):
            closest, distances = nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(closest, pa.int32()), pa.array(distances)], names=["vec_id", "cluster", "distance"])

    schema = packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).schema
    assigned = materialize(packed.mapInArrow(assign, schema), spark, "assigned")
    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    described = spark.createDataFrame(
        [(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
