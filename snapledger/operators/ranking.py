"""Order statistics per group that never gather a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.session import materialize


def lower_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact lower median per group: the value of rank (n + 1) div 2 in ascending order.

    Rows are first collapsed into a histogram of (group, value) -> count with a partial aggregation, so a
    hot group ships one row per distinct value and task, not one row per input row.  Ranks are computed
    over range partitions of it, so no task holds more than a partition's share of a group.  NULL values
    are ignored; a group with no value gets no row.
    """
    return median_by_ranges(histogram(df, keys, value), keys, value, out)


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def _pick(ranked: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    k = F.floor((F.col("_n") + 1) / 2)
    return ranked.where((F.col("_before") < k) & (F.col("_cum") >= k)).select(*keys, F.col(value).alias(out))


def median_by_ranges(hist: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Lower median from a histogram whose groups may span many tasks.

    The histogram is range-partitioned on (group, value) and written with
    each row's partition number, so a wide group is spread over consecutive
    partitions.  Per (partition, group) counts give each partition's offset
    within its group (a window over at most the number of partitions), and
    a running count inside each (partition, group) slice gives the rank.
    """
    spark = hist.sparkSession
    ordered = materialize(
        hist.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()),
        spark, "median-ranges",
    )
    per_part = ordered.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_pc"))
    w_parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *keys, "_part",
        F.coalesce(F.sum("_pc").over(w_parts), F.lit(0)).alias("_offset"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    w_in = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = ordered.withColumn("_cum_in", F.sum("_cnt").over(w_in))
    ranked = inside.join(offsets, [*keys, "_part"]).select(
        *keys, value, "_n",
        (F.col("_offset") + F.col("_cum_in")).alias("_cum"),
        (F.col("_offset") + F.col("_cum_in") - F.col("_cnt")).alias("_before"),
    )
    return _pick(ranked, keys, value, out)


def smallest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str],
                prefix: str = "") -> DataFrame:
    """Per group, the ``fields`` of the row that is smallest in ``order`` (a top-1).

    Runs as a partial aggregation (``min_by`` on a struct key).
    """
    best = F.min_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{f}").alias(f"{prefix}{f}") for f in fields]
    )
