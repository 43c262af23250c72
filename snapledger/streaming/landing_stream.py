"""Streaming over landed files: loading complete days and monitoring their quality.

Landed files arrive in a folder in arrival order, possibly late and out of
day order.  Every batch first stores its files (keyed by batch id), then
recomputes the days it touched from *all* stored files of those days, so a
late file reloads or re-checks its whole day.  The load stores files as parsed
records, so that no file is parsed again when its day is reloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.dedup import best_row_per_key
from snapledger.plans.loading import LOAD_REPORT_SCHEMA, load_parsed_days
from snapledger.sources.landing import (
    check_envelope,
    check_duplicate_keys,
    check_min_volume,
    check_required_fields,
    landed_records,
)
from snapledger.plans.staging import RAW_SCHEMA
from snapledger.sources.raw_table import create_raw_table, empty_day, read_raw, replace_days
from snapledger.streaming.batch_log import commit, last_committed, latest_per_key, read_batches, write_batch

FILE_SCHEMA = "file_path string, snapshot_date date, landed_at timestamp, body string"
RECORD_SCHEMA = (
    "snapshot_date date, source_file string, landed_at timestamp, envelope_problem string, "
    "record_index bigint, model_id string, raw_json string"
)
QUALITY_SCHEMA = (
    "snapshot_date date, file_count bigint, bad_envelopes bigint, record_count bigint, "
    "missing_required bigint, duplicate_count bigint, passed boolean"
)


def read_file_stream(spark: SparkSession, source: str, files_per_batch: int = 4) -> DataFrame:
    """Landed files as a stream; the source holds Parquet files of (file_path, snapshot_date, landed_at, body)."""
    return (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _stored_files_of_days(spark: SparkSession, store: str, days: list) -> DataFrame:
    """All stored files of ``days``; the store is partitioned by day, so only those days are read.

    Of a path that was landed more than once, as a corrected file or by a retried batch, the newest arrival counts.
    """
    stored = read_batches(spark, store, FILE_SCHEMA).where(F.col("snapshot_date").isin(days))
    arrival = F.struct("landed_at", "batch_id")
    return best_row_per_key(stored, ["file_path"], arrival, ["snapshot_date", "landed_at", "body"])


def _stored_records_of_days(spark: SparkSession, store: str, days: list) -> DataFrame:
    """The parsed records of all stored files of ``days``, of each path those of its newest arrival."""
    stored = read_batches(spark, store, RECORD_SCHEMA).where(F.col("snapshot_date").isin(days))
    newest = best_row_per_key(stored, ["source_file"], F.struct("landed_at", "batch_id"), ["batch_id"]).select(
        F.col("source_file").alias("_path"), F.col("batch_id").alias("_batch"))
    is_newest = F.col("source_file").eqNullSafe(F.col("_path")) & (F.col("batch_id") == F.col("_batch"))
    return stored.join(newest, is_newest, "left_semi")


def _touched_days(batch: DataFrame) -> list:
    return [r[0] for r in batch.select("snapshot_date").distinct().collect()]


def incremental_ingest(spark: SparkSession, source: str, checkpoint: str, state_root: str,
                       raw_path: str, run_time, files_per_batch: int = 4):
    """Start the streaming load; returns the StreamingQuery.

    Each batch reloads every day it touched with all files of that day,
    replacing the raw partition; per-day reports are kept per batch.  A day
    that a later file spoils gets back the rows it had before the stream, so
    the raw table does not depend on how files fall into batches.
    """
    store, reports = f"{state_root}/records", f"{state_root}/reports"
    originals, kept = f"{state_root}/originals", f"{state_root}/originals_log"

    def keep_originals(days: list, batch_id: int) -> None:
        seen = _touched_days(read_batches(spark, reports, LOAD_REPORT_SCHEMA).where(F.col("batch_id") < batch_id))
        new = [day for day in days if day not in seen]
        if not new:
            return
        newest = last_committed(spark, kept)
        if newest is not None and newest >= batch_id:
            return  # a retried batch may have changed the raw table already
        write_batch(read_raw(spark, raw_path).where(F.col("snapshot_date").isin(new)), originals, batch_id)
        commit(spark, kept, batch_id)

    def restore(days: list) -> None:
        rows = read_batches(spark, originals, RAW_SCHEMA).where(F.col("snapshot_date").isin(days))
        filled = _touched_days(rows)
        if filled:
            replace_days(rows, raw_path)
        present = _touched_days(read_raw(spark, raw_path).where(F.col("snapshot_date").isin(days)))
        for day in set(present) - set(filled):
            empty_day(spark, raw_path, day)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files = best_row_per_key(batch, ["file_path"], F.struct("landed_at"))
        write_batch(landed_records(files).drop("_record"), store, batch_id, partition_by="snapshot_date")
        days = _touched_days(batch)
        if not days:
            return
        keep_originals(days, batch_id)
        report = load_parsed_days(spark, _stored_records_of_days(spark, store, days), days, run_time, raw_path)
        spoilt = [r["snapshot_date"] for r in report.collect() if r["status"] != "loaded"]
        if spoilt:
            restore(spoilt)
        write_batch(report, reports, batch_id)

    create_raw_table(spark, raw_path)
    return (read_file_stream(spark, source, files_per_batch).writeStream
            .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_report(spark: SparkSession, state_root: str) -> DataFrame:
    """Final per-day load report: each day's newest verdict."""
    batches = read_batches(spark, f"{state_root}/reports", LOAD_REPORT_SCHEMA)
    return latest_per_key(batches, ["snapshot_date"]).drop("batch_id")


def day_quality(files: DataFrame) -> DataFrame:
    """Envelope, volume, required-field and repeated-id checks of each day of ``files``."""
    per_files = files.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("file_count"))
    env = check_envelope(files).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("bad_envelopes"))
    vol = check_min_volume(files).select("snapshot_date", "record_count")
    req = check_required_fields(files).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("missing_required"))
    dup = check_duplicate_keys(files).select("snapshot_date", "duplicate_count")
    j = (per_files.join(env, "snapshot_date", "left").join(vol, "snapshot_date", "left")
         .join(req, "snapshot_date", "left").join(dup, "snapshot_date", "left"))
    z = F.lit(0).cast("bigint")
    out = j.select(
        "snapshot_date", "file_count",
        F.coalesce("bad_envelopes", z).alias("bad_envelopes"),
        F.coalesce("record_count", z).alias("record_count"),
        F.coalesce("missing_required", z).alias("missing_required"),
        F.coalesce("duplicate_count", z).alias("duplicate_count"),
    )
    passed = ((F.col("bad_envelopes") == 0) & (F.col("record_count") >= 50)
              & (F.col("missing_required") == 0) & (F.col("duplicate_count") == 0))
    return out.withColumn("passed", passed)


def landing_quality_stream(spark: SparkSession, source: str, checkpoint: str, state_root: str,
                           files_per_batch: int = 4):
    """Start the quality monitor; returns the StreamingQuery."""
    store, rows = f"{state_root}/files", f"{state_root}/quality"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id, partition_by="snapshot_date")
        days = _touched_days(batch)
        if days:
            write_batch(day_quality(_stored_files_of_days(spark, store, days)), rows, batch_id)

    return (read_file_stream(spark, source, files_per_batch).writeStream
            .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def quality_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Final per-day quality rows: each day's newest evaluation."""
    batches = read_batches(spark, f"{state_root}/quality", QUALITY_SCHEMA)
    return latest_per_key(batches, ["snapshot_date"]).drop("batch_id")
