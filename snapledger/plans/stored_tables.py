"""Stored history and marts that move forward day by day.

A full build reads every raw day.  Here the tables are built once and then advanced: a new day's records are the
only ones parsed, and everything older comes from the stored tables.

* Daily prices and provider summaries of a day never change once written.
* A version that has closed never changes, nor does its row of price changes.  Open versions, one per listed
  model, are compared with the new day and written again.
* The dimension, one row per model ever seen, is written again.  A model's latest row holds the values of its
  last version, which is all that a new version's price change needs to know of the past.

Each table is a folder with one part per day, and a part holds its *settled* rows apart from its *current* ones.
A table consists of the settled rows of all parts and the current rows of the newest.  The newest day is the last
one in a log that is written after all parts, so a run that fails half-way changes nothing for readers, and the
next run writes its parts anew.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snapledger.operators.scd2 import apply_snapshot
from snapledger.plans import history as hist
from snapledger.plans import marts
from snapledger.plans.loading import load_days
from snapledger.plans.staging import TRACKED_COLUMNS
from snapledger.session import materialize
from snapledger.sources.claims import claim
from snapledger.sources.raw_table import read_raw

STORED_TABLES = {
    "history": hist.HISTORY_COLUMNS,
    "price_changes": marts.CHANGE_COLUMNS,
    "dimension": marts.DIMENSION_COLUMNS,
    "daily_prices": marts.DAILY_COLUMNS,
    "provider_summary": marts.SUMMARY_COLUMNS,
}
_DAYS = "_days"


def stored_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Days by which the tables below ``root`` have moved forward, from that of the full build on."""
    try:
        log = spark.read.schema("snapshot_date date").parquet(f"{root}/{_DAYS}")
    except AnalysisException:
        return []
    return sorted(row[0] for row in log.distinct().collect())


def read_stored(spark: SparkSession, root: str, table: str, day: dt.date | None = None) -> DataFrame:
    """One of ``STORED_TABLES`` as it stood after ``day`` (default: the newest)."""
    day = day or stored_days(spark, root)[-1]
    parts = spark.read.parquet(f"{root}/{table}")
    visible = (F.col("part_day") == F.lit(day)) | ((F.col("part_day") < F.lit(day)) & (F.col("settled") == 1))
    return parts.where(visible).select(*STORED_TABLES[table])


def _write_part(rows: DataFrame, root: str, table: str, day: dt.date, settled: Column) -> None:
    """Replace a day's part; its rows stay for good where ``settled`` holds, else until the next part."""
    rows.withColumn("settled", settled.cast("int")).write.mode("overwrite").partitionBy("settled").parquet(
        f"{root}/{table}/part_day={day}")


def _write_parts(spark: SparkSession, root: str, day: dt.date, tables: dict[str, tuple[DataFrame, Column]]) -> None:
    with ThreadPoolExecutor(len(tables)) as pool:  # each is a small job of its own
        for done in [pool.submit(_write_part, rows, root, table, day, settled) for table, (rows, settled) in tables.items()]:
            done.result()
    if day not in stored_days(spark, root):
        spark.createDataFrame([(day,)], "snapshot_date date").write.mode("append").parquet(f"{root}/{_DAYS}")


def build_stored_tables(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Build every table from all raw days; ``root`` must be new."""
    staged = hist.stage_once(spark, raw)
    rows = hist.resolve_day_rows(spark, raw, staged)
    versions = hist.write_history(spark, hist.model_price_history(rows))
    daily = marts.daily_price_fact(staged)
    newest = staged.agg(F.max("snapshot_date")).first()[0]
    _write_parts(spark, root, newest, {
        "history": (versions, F.col("valid_to").isNotNull()),
        "price_changes": (marts.price_change_fact(versions), ~F.col("is_current_version")),
        "dimension": (marts.model_dimension(rows, versions), F.lit(False)),
        "daily_prices": (daily.sort("snapshot_date", "provider", "model_id"), F.lit(True)),
        "provider_summary": (marts.provider_daily_summary(daily), F.lit(True)),
    })


def _advanced_changes(before: DataFrame, opened: DataFrame, closed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Price changes of versions that were open, and of those that opened on the new day."""
    gone = closed.select(F.col("model_id").alias("_gone"), F.lit(True).alias("_closed"))
    still = before.where("is_current_version").join(gone, F.col("model_id").eqNullSafe(F.col("_gone")), "left").withColumn(
        "is_current_version", F.col("_closed").isNull())
    past = dimension.select(
        F.col("model_id").alias("_past_id"), F.col("input_price_per_1m_tokens").alias("old_input_price"),
        F.col("output_price_per_1m_tokens").alias("old_output_price"), F.col("context_length").alias("old_context_length"),
        F.col("is_variable_pricing").alias("_old_var"), (F.col("price_version_count") + 1).alias("version_number"))
    fresh = opened.join(past, F.col("model_id").eqNullSafe(F.col("_past_id"))).withColumnsRenamed({
        "snapshot_date": "changed_on", "input_price_per_1m_tokens": "new_input_price",
        "output_price_per_1m_tokens": "new_output_price", "context_length": "new_context_length", "is_variable_pricing": "_new_var"})
    return still.select(*marts.CHANGE_COLUMNS).unionByName(marts.change_rows(fresh))


def _advanced_dimension(before: DataFrame, day_rows: DataFrame, opened: DataFrame, day: Column) -> DataFrame:
    """Every model seen so far, with the new day's attributes where it is listed."""
    attributes = marts.DIMENSION_COLUMNS[1:14]
    new = day_rows.select(F.col("model_id").alias("_id"), F.struct(*attributes).alias("_new"))
    versions = opened.select(F.col("model_id").alias("_opened_id"), F.lit(1).alias("_opened"))
    joined = (
        before.withColumn("_known", F.lit(True))
        .join(new, F.col("model_id").eqNullSafe(F.col("_id")), "full_outer")
        .join(versions, F.coalesce("model_id", "_id").eqNullSafe(F.col("_opened_id")), "left")
    )
    listed = F.col("_new").isNotNull()
    return joined.select(
        F.coalesce("model_id", "_id").alias("model_id"),
        *(F.when(listed, F.col("_new")[name]).otherwise(F.col(name)).alias(name) for name in attributes),
        F.coalesce("first_seen_date", day).alias("first_seen_date"),
        F.when(listed, day).otherwise(F.col("last_seen_date")).alias("last_seen_date"),
        listed.alias("is_active"),
        (F.coalesce("price_version_count", F.lit(0)) + F.coalesce("_opened", F.lit(0))).cast("bigint").alias("price_version_count"),
    )


def advance_stored_tables(spark: SparkSession, raw: DataFrame, day: dt.date, root: str) -> None:
    """Move every table forward by ``day`` of ``raw``, which must be the newest stored day or a later one.

    For the newest day, which may have been loaded again, the tables go back to the day before it first.
    """
    earlier = [stored for stored in stored_days(spark, root) if stored < day]
    if not earlier or stored_days(spark, root)[-1] > day:
        raise ValueError(f"{day} is older than the stored tables; build them anew")
    last, d = earlier[-1], F.lit(day)
    day_raw = raw.where(F.col("snapshot_date") == d)
    staged = hist.stage_once(spark, day_raw)
    rows = hist.resolve_day_rows(spark, day_raw, staged)
    open_versions = read_stored(spark, root, "history", last).where("valid_to is null")
    versions = materialize(
        apply_snapshot(open_versions, rows.select(*hist.HISTORY_COLUMNS[:10]), day, "model_id", TRACKED_COLUMNS), spark, "versions")
    opened, closed = versions.where(F.col("valid_from") == d), versions.where("valid_to is not null")
    dimension = read_stored(spark, root, "dimension", last)
    daily = marts.daily_price_fact(staged)
    changes = _advanced_changes(read_stored(spark, root, "price_changes", last), opened, closed, dimension)
    _write_parts(spark, root, day, {
        "history": (versions, F.col("valid_to").isNotNull()),
        "price_changes": (changes, ~F.col("is_current_version")),
        "dimension": (_advanced_dimension(dimension, rows, opened, d), F.lit(False)),
        "daily_prices": (daily.sort("provider", "model_id"), F.lit(True)),
        "provider_summary": (marts.provider_daily_summary(daily), F.lit(True)),
    })


def advance_catalog(spark: SparkSession, files: DataFrame, run_time, raw_path: str, root: str) -> DataFrame:
    """Load every landed day that is newer than the stored tables, then move them forward day by day.

    Days that can't be loaded change nothing.  A day that an earlier run loaded but didn't finish is taken up
    again.  Only one run at a time can hold the raw table.  Returns the load report, one row per landed day.
    """
    with claim(spark, raw_path):
        return _advance(spark, files, run_time, raw_path, root)


def _advance(spark: SparkSession, files: DataFrame, run_time, raw_path: str, root: str) -> DataFrame:
    newest = F.lit(stored_days(spark, root)[-1])
    days = [row[0] for row in files.where(F.col("snapshot_date") > newest).select("snapshot_date").distinct().collect()]
    report = load_days(spark, files, days, run_time, raw_path)
    raw = read_raw(spark, raw_path)
    loaded = raw.where(F.col("snapshot_date") > newest).select("snapshot_date").distinct().orderBy("snapshot_date")
    for (day,) in loaded.collect():
        advance_stored_tables(spark, raw, day, root)
    return report
