"""Data-quality tests that return their failing rows or counts.

Each test is one aggregation or join, so it checks any number of days in a
single job.  An empty result (or a zero count) passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in each column, counted in one pass: (column_name, null_rows)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def orphans(child: DataFrame, parent: DataFrame, column: str,
            parent_column: str | None = None, count_name: str = "orphan_rows") -> DataFrame:
    """Distinct non-NULL child values with no parent row, with their child row counts.

    The child side is aggregated first (one row per value) before the
    anti join, so only distinct values cross the shuffle.
    """
    pcol = parent_column or column
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    keys = parent.select(F.col(pcol).alias(column)).where(F.col(column).isNotNull())
    return per_value.join(keys, column, "left_anti")


def unexpected_values(df: DataFrame, column: str, allowed: Sequence[str],
                      count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values outside ``allowed`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
