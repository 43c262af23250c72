"""Places of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import materialize

#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place within it below.
_PLACE_BITS = 33


def with_positions(spark: SparkSession, rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add each row's place, from 0, in ascending ``order``; rows that tie in all of it take any of their places.

    Rows are written first, because finding the ranges takes a look at them of its own.  They are then dealt to
    tasks by ranges of the order and written again.  A range's first place is the number of
    rows in the ranges before it, so only one count per range reaches the driver.
    """
    rows = materialize(rows, spark, "unordered")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = materialize(ranges.withColumn("_place", F.monotonically_increasing_id()), spark, "positions")
    part = F.shiftright("_place", _PLACE_BITS)
    counts = sorted(map(tuple, ranges.groupBy(part).count().collect()))
    firsts = zip((part for part, _ in counts), accumulate((n for _, n in counts), initial=0), strict=False)
    firsts = spark.createDataFrame(list(firsts), "_part bigint, _first bigint")
    inside = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    placed = ranges.withColumn("_part", part).join(F.broadcast(firsts), "_part")  # one row per range
    return placed.select(*(f"`{column}`" for column in rows.columns), (F.col("_first") + inside).alias(name))
