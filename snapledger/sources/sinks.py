"""Writers of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, key: str | None = None) -> None:
    """Replace the table at ``path`` in full (optionally clustered by ``key``)."""
    out = df.repartition(key) if key else df
    out.write.mode("overwrite").parquet(path)


def write_daily_fact(daily: DataFrame, path: str, replace_days_only: bool = False) -> None:
    """Write the daily fact partitioned by date, rows clustered by provider then model.

    Range partitioning on (day, provider, model) gives each task a sorted,
    contiguous slice, so a large day or a dominant provider is split over
    many tasks and files, and Parquet statistics skip by provider and model.
    With ``replace_days_only`` only the days present in ``daily`` are replaced.
    """
    writer = (
        daily.repartitionByRange("snapshot_date", "provider", "model_id")
        .sortWithinPartitions("snapshot_date", "provider", "model_id")
        .write.mode("overwrite")
    )
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("snapshot_date").parquet(path)


def read_daily_fact(spark: SparkSession, path: str) -> DataFrame:
    from snapledger.plans.marts import DAILY_COLUMNS

    return spark.read.parquet(path).select(*DAILY_COLUMNS)
