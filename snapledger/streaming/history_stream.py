"""Streaming history: advance the price history as snapshot days arrive.

A day is delivered in any number of files, in any order, which may fall into
several batches.  Every row says which delivery of its day it belongs to and
how many rows that delivery has, so a day is applied once all of its rows are
there, never in part.  A later delivery of a day replaces the earlier one.

Records are parsed once, when their day is applied.  A batch reads typed rows of
the days that it touches and of later ones; what came before is taken from the
versions then in force.

The history is stored in ``BUCKETS`` hash buckets of models.  A batch writes new
copies of those buckets only in which a version differs, and a log points to the
newest copy of each.  The change feed restates all change rows of the models
whose versions differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.calendar import loaded_calendar
from snapledger.operators.scd2 import rebuild_history
from snapledger.plans import history as hist
from snapledger.plans.marts import CHANGE_COLUMNS, price_change_fact
from snapledger.plans.staging import RAW_COLUMNS, RAW_SCHEMA, TRACKED_COLUMNS
from snapledger.streaming.batch_log import (
    commit,
    last_committed,
    newest_batch_per_day,
    read_batches,
    write_batch,
)

HISTORY_SCHEMA = (
    "model_id string, provider string, model_name string, snapshot_date date, "
    "context_length bigint, max_completion_tokens bigint, "
    "input_price_per_1m_tokens decimal(18,6), output_price_per_1m_tokens decimal(18,6), "
    "is_variable_pricing boolean, is_free boolean, valid_from date, valid_to date"
)
CHANGE_SCHEMA = (
    "price_change_id string, model_id string, provider string, model_name string, changed_on date, "
    "version_number bigint, old_input_price decimal(18,6), new_input_price decimal(18,6), "
    "input_price_change_pct decimal(27,2), old_output_price decimal(18,6), "
    "new_output_price decimal(18,6), output_price_change_pct decimal(27,2), "
    "old_context_length bigint, new_context_length bigint, change_type string, "
    "is_current_version boolean"
)
_CARRIED = ("provider", "model_name", "snapshot_date", "is_free")

#: Hash buckets of models in which the history is stored.  Fixed for the life of a stored history.
BUCKETS = 64

ARRIVAL_SCHEMA = f"{RAW_SCHEMA}, delivery bigint, delivery_rows bigint"
_DAY_COLUMNS = hist.HISTORY_COLUMNS[:10]
_DAY_SCHEMA = HISTORY_SCHEMA.partition(", valid_from")[0]


def read_day_stream(spark: SparkSession, source: str, files_per_batch: int = 8) -> DataFrame:
    """Raw rows as a stream, each with its day's ``delivery`` (later ones are greater) and that delivery's row count."""
    return (spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def complete_deliveries(arrivals: DataFrame) -> DataFrame:
    """Per day, the newest delivery that has arrived whole, and the batch that completed it.

    ``arrivals`` holds snapshot_date, delivery, delivery_rows and the number of rows that came with each batch.
    """
    whole = arrivals.groupBy("snapshot_date", "delivery").agg(
        F.sum("arrived").alias("arrived"), F.max("delivery_rows").alias("expected"), F.max("batch_id").alias("batch_id"),
    ).where("arrived = expected")
    return whole.groupBy("snapshot_date").agg(
        F.max("delivery").alias("delivery"), F.max_by("batch_id", "delivery").alias("batch_id"))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("model_id"), F.lit(BUCKETS)).cast("int")


def bucket_copies(spark: SparkSession, root: str, before: int | None = None) -> dict[int, list[int]]:
    """Where the newest committed copy of each bucket is: the buckets by batch (optionally of batches below ``before``)."""
    last = last_committed(spark, f"{root}/commits", before=before)
    if last is None:
        return {}
    log = read_batches(spark, f"{root}/rewritten", "bucket int").where(F.col("batch_id") <= last)
    newest = log.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).groupBy("batch_id")
    return {row.batch_id: sorted(row.buckets) for row in newest.agg(F.collect_list("bucket").alias("buckets")).collect()}


def _read_history(spark: SparkSession, root: str, copies: dict[int, list[int]]) -> DataFrame:
    """The history in the given copies, with its ``bucket``; reads no other files."""
    schema = f"{HISTORY_SCHEMA}, bucket int"
    if not copies:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", f"{root}/history").parquet(
        *(f"{root}/history/batch_id={batch_id}" for batch_id in copies))
    newest = [(F.col("batch_id") == batch_id) & F.col("bucket").isin(buckets) for batch_id, buckets in copies.items()]
    return stored.where(reduce(Column.__or__, newest)).drop("batch_id")


def version_differences(previous: DataFrame, day_rows: DataFrame, days: DataFrame, earliest_day) -> DataFrame:
    """Versions to drop from (``added`` false) and to add to a history after days from ``earliest_day`` on changed.

    ``day_rows`` has one typed row per model and day, ``days`` every applied ``snapshot_date``.  Versions that had
    closed by the loaded date before ``earliest_day`` stay.  Those in force on that date go on from there, so that
    only rows of later days are read.
    """
    columns = hist.HISTORY_COLUMNS
    cal = loaded_calendar(days)
    before = cal.where(F.col("loaded_date") < F.lit(earliest_day)).agg(F.max("loaded_date")).first()[0]
    rows, open_ = day_rows.withColumn("_day", F.col("snapshot_date")), previous
    if before is not None:
        open_ = previous.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(before)))
        in_force = open_.where(F.col("valid_from") <= F.lit(before)).withColumn("_day", F.lit(before))
        rows = rows.where(F.col("snapshot_date") > F.lit(before)).unionByName(in_force.select(*rows.columns))
    rebuilt = rebuild_history(rows, "model_id", TRACKED_COLUMNS, _CARRIED, "_day", cal).withColumn(
        "valid_from", F.col("snapshot_date"))  # a version that was in force keeps its first date
    both = open_.select(*columns, F.lit(-1).alias("_side")).unionByName(rebuilt.select(*columns, F.lit(1).alias("_side")))
    sides = both.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side != 0")
    return sides.select(*columns, (F.col("_side") > 0).alias("added"))


def _write_differing_buckets(spark: SparkSession, root: str, batch_id: int, copies: dict[int, list[int]],
                             differences: DataFrame) -> None:
    """Write new copies of the buckets that ``differences`` touch, and log them."""
    touched = [row[0] for row in differences.select("bucket").distinct().collect()]
    stored = _read_history(spark, root, copies).where(F.col("bucket").isin(touched))
    dropped = differences.where("not added").select(F.col("model_id").alias("_id"), F.col("valid_from").alias("_from"))
    kept = stored.join(dropped, F.col("model_id").eqNullSafe(F.col("_id")) & (F.col("valid_from") == F.col("_from")), "left_anti")
    history = kept.unionByName(differences.where("added").select(*kept.columns))
    write_batch(history.hint("rebalance", "bucket"), f"{root}/history", batch_id, partition_by="bucket")
    write_batch(spark.createDataFrame([(bucket,) for bucket in touched], "bucket int"), f"{root}/rewritten", batch_id)


def incremental_history(spark: SparkSession, source: str, checkpoint: str, state_root: str,
                        files_per_batch: int = 8, with_changes: bool = False):
    """Start the streaming history (and optionally its change feed); returns the StreamingQuery."""
    arrived, deliveries = f"{state_root}/arrived", f"{state_root}/deliveries"
    typed, applied, log = f"{state_root}/day_rows", f"{state_root}/applied", f"{state_root}/commits"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, arrived, batch_id, partition_by="snapshot_date")
        stored = read_batches(spark, arrived, ARRIVAL_SCHEMA)
        write_batch(stored.where(F.col("batch_id") == batch_id).groupBy("snapshot_date", "delivery", "delivery_rows")
                    .agg(F.count(F.lit(1)).alias("arrived")), deliveries, batch_id)
        known = read_batches(spark, deliveries, "snapshot_date date, delivery bigint, delivery_rows bigint, arrived bigint")
        ready = complete_deliveries(known).where(F.col("batch_id") == batch_id).drop("batch_id")
        new_days = [row[0] for row in ready.select("snapshot_date").collect()]
        if not new_days:
            return
        raw = stored.where(F.col("snapshot_date").isin(new_days)).join(ready, ["snapshot_date", "delivery"], "left_semi")
        write_batch(hist.resolve_day_rows(spark, raw.select(*RAW_COLUMNS)).select(*_DAY_COLUMNS), typed, batch_id,
                    partition_by="snapshot_date")
        write_batch(spark.createDataFrame([(day,) for day in new_days], "snapshot_date date"), applied, batch_id)
        newest = newest_batch_per_day(spark, applied)
        day_rows = read_batches(spark, typed, _DAY_SCHEMA).join(newest, ["snapshot_date", "batch_id"], "left_semi").drop("batch_id")
        copies = bucket_copies(spark, state_root, before=batch_id)
        found = version_differences(_read_history(spark, state_root, copies), day_rows, newest, min(new_days))
        write_batch(found.withColumn("bucket", _bucket()), f"{state_root}/differences", batch_id)
        differences = read_batches(spark, f"{state_root}/differences", f"{HISTORY_SCHEMA}, added boolean, bucket int").where(
            F.col("batch_id") == batch_id)
        _write_differing_buckets(spark, state_root, batch_id, copies, differences)
        if with_changes:
            models = differences.select("model_id", "bucket").distinct()
            write_batch(models.select("model_id", F.lit(True).alias("_restated")), f"{state_root}/restated", batch_id)
            touched = {batch_id: [row[0] for row in models.select("bucket").distinct().collect()]}
            restated = _read_history(spark, state_root, touched).join(models, ["model_id", "bucket"], "left_semi")
            write_batch(price_change_fact(restated).select(*CHANGE_COLUMNS), f"{state_root}/changes", batch_id)
        commit(spark, log, batch_id)

    return (read_day_stream(spark, source, files_per_batch).writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def history_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest history committed by the stream."""
    return _read_history(spark, state_root, bucket_copies(spark, state_root)).drop("bucket")


def change_feed_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Change rows after restatements: per model, the rows of its newest restating batch."""
    done = last_committed(spark, f"{state_root}/commits")
    restated = read_batches(spark, f"{state_root}/restated", "model_id string, _restated boolean")
    if done is not None:
        restated = restated.where(F.col("batch_id") <= done)
    newest = restated.groupBy("model_id").agg(F.max("batch_id").alias("batch_id"))
    changes = read_batches(spark, f"{state_root}/changes", CHANGE_SCHEMA)
    return changes.join(newest, ["model_id", "batch_id"], "left_semi").select(*CHANGE_COLUMNS)
