"""Choosing one row per key.

All of these run as partial (map-side) aggregations: each task first keeps
its own best row per key, so a key that holds a third of the rows still ships
only one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value.

    ``columns`` are the columns returned besides the keys (default: all).
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}") for c in keep])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value."""
    keep = [c for c in (columns or df.columns) if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}") for c in keep])
