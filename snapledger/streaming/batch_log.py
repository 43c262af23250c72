"""Per-batch outputs that are safe to replay, and reading back the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch's output under ``root/batch_id=N``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def newest_batch_per_day(spark: SparkSession, index_root: str) -> DataFrame:
    """(snapshot_date, batch_id) of the newest batch that delivered each day.

    The index holds one row per (batch, day).
    """
    index = read_batches(spark, index_root, "snapshot_date date")
    return index.groupBy("snapshot_date").agg(F.max("batch_id").alias("batch_id"))


def last_committed(spark: SparkSession, log_root: str, before: int | None = None):
    """The newest batch id recorded in a commit log (optionally below ``before``), or None."""
    log = read_batches(spark, log_root, "committed boolean")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log.agg(F.max("batch_id")).first()[0]


def commit(spark: SparkSession, log_root: str, batch_id: int) -> None:
    """Record that batch ``batch_id`` finished writing its state."""
    write_batch(spark.createDataFrame([(True,)], "committed boolean"), log_root, batch_id)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch_id`` (empty if none yet)."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the rows of the newest batch that wrote it."""
    w = Window.partitionBy(*keys)
    return (batches.withColumn("_newest", F.max("batch_id").over(w))
            .where(F.col("batch_id") == F.col("_newest")).drop("_newest"))
