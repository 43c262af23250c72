"""The raw table: one row per model per loaded day, partitioned by day.

Loads replace whole day partitions with Spark's dynamic partition overwrite,
so reloading a day is idempotent and never touches other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from snapledger.plans.staging import RAW_COLUMNS, RAW_SCHEMA


def create_raw_table(spark: SparkSession, path: str) -> None:
    """Create an empty day-partitioned raw table at ``path`` unless one exists."""
    try:
        spark.read.schema(RAW_SCHEMA).parquet(path).schema  # an empty table has no file to infer it from
        return
    except AnalysisException:
        pass
    spark.createDataFrame([], RAW_SCHEMA).write.partitionBy("snapshot_date").parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table at ``path`` with its five columns in their usual order."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def replace_days(rows: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``rows``; other days stay.

    Rows are range-partitioned by (day, model) so each task writes a sorted
    slice of one or a few days, whatever the size of a day.
    """
    (
        rows.select(*RAW_COLUMNS)
        .repartitionByRange("snapshot_date", "model_id")
        .sortWithinPartitions("snapshot_date", "model_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def empty_day(spark: SparkSession, path: str, day) -> None:
    """Leave the partition of ``day`` without rows."""
    rows = read_raw(spark, path).drop("snapshot_date").limit(0)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/snapshot_date={day}")


def seed_raw_table(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """Write an existing raw table's rows as a day-partitioned table at ``path``."""
    create_raw_table(spark, path)
    replace_days(source, path)
    return read_raw(spark, path)
