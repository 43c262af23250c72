"""Every catalogue job bound to a folder of Parquet tables, runnable by name.

Each function takes ``(spark, folder)`` where ``folder`` holds
``model_snapshots.parquet`` (the raw table), ``catalog_files.parquet`` (the
landing) and ``price_lookups.parquet``.  Parameters that a scheduler would
pass (a day, a run time, a date range) default to values derived from the
tables themselves, such as the newest loaded day, so every job runs over the
whole input.  Jobs that write (loads, marts, histories) write into fresh
folders under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.json_structure import field_types
from snapledger.plans import checks, history, jobs, live_views, loading, marts, reports, stored_tables
from snapledger.plans.staging import normalize_prices as _normalize_prices
from snapledger.plans.staging import stage_models as _stage_models
from snapledger.session import new_work_dir, read_table
from snapledger.sources import landing
from snapledger.sources.landing_lines import read_lines
from snapledger.sources.raw_table import seed_raw_table
from snapledger.sources.sinks import read_daily_fact, write_daily_fact, write_table


# ---------------------------------------------------------------- inputs
def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_snapshots")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_files")


def _day_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.resolve_day_rows(spark, raw_table(spark, folder))


def _rows_of_days(spark: SparkSession, folder: str, *days: dt.date) -> DataFrame:
    """Resolved rows of a few days; only their partitions are read."""
    return history.resolve_day_rows(spark, raw_table(spark, folder).where(F.col("snapshot_date").isin(*days)))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """The models listed now, which are those of the newest loaded day."""
    return _rows_of_days(spark, folder, newest_loaded_day(spark, folder)).withColumn("is_active", F.lit(True))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.model_price_history(_day_rows(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_price_fact(_stage_models(raw_table(spark, folder)))


def _dimension(spark: SparkSession, folder: str, staged: DataFrame | None = None) -> DataFrame:
    rows = history.resolve_day_rows(spark, raw_table(spark, folder), staged)
    return marts.model_dimension(rows, history.model_price_history(rows))


def _staged_written(spark: SparkSession, folder: str) -> DataFrame:
    """Staging written once, for jobs whose plan reads it more than once."""
    return history.stage_once(spark, raw_table(spark, folder))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return marts.price_change_fact(_history(spark, folder))


def newest_loaded_day(spark: SparkSession, folder: str) -> dt.date:
    return raw_table(spark, folder).agg(F.max("snapshot_date")).first()[0]


def _loaded_days(spark: SparkSession, folder: str) -> list[dt.date]:
    rows = raw_table(spark, folder).select("snapshot_date").distinct().orderBy("snapshot_date").collect()
    return [r[0] for r in rows]


def default_check_time(spark: SparkSession, folder: str) -> dt.datetime:
    """Start of the day after the newest loaded day, UTC: when a daily run would check."""
    day = newest_loaded_day(spark, folder) + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _newest_landed_day(spark: SparkSession, folder: str) -> tuple[dt.date, dt.datetime]:
    r = (landing_files(spark, folder).groupBy("snapshot_date").agg(F.max("landed_at").alias("t"))
         .orderBy(F.col("snapshot_date").desc()).first())
    return r[0], r[1]


def _working_raw_table(spark: SparkSession, folder: str) -> str:
    """Copy the raw table into a fresh day-partitioned table that loads may replace."""
    path = new_work_dir(spark, "raw")
    seed_raw_table(spark, raw_table(spark, folder), path)
    return path


# ---------------------------------------------------------------- staging
def stage_models(spark: SparkSession, folder: str) -> DataFrame:
    return _stage_models(raw_table(spark, folder))


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize_prices(raw_table(spark, folder))


def latest_models(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_models(_rows_of_days(spark, folder, newest_loaded_day(spark, folder)))


def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_row_per_key(_day_rows(spark, folder))


def first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return marts.first_last_seen(raw_table(spark, folder))


def record_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that records have carried, with its JSON types and when they occurred."""
    return field_types(spark, raw_table(spark, folder), "raw_json", "snapshot_date")


# ---------------------------------------------------------------- history
def model_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.write_history(spark, _history(spark, folder))


def apply_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the history of all days before the newest by the newest loaded day."""
    raw = raw_table(spark, folder)
    day = newest_loaded_day(spark, folder)
    earlier = raw.where(F.col("snapshot_date") < F.lit(day))
    start = history.write_history(spark, history.model_price_history(history.resolve_day_rows(spark, earlier)))
    return history.write_history(spark, history.apply_daily_snapshot(spark, start, raw, day))


def history_daily_fold(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_daily_fold(spark, raw_table(spark, folder))


def version_count(spark: SparkSession, folder: str) -> DataFrame:
    return history.version_count(_history(spark, folder))


def version_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return history.version_deltas(_history(spark, folder))


def model_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return history.model_version_timeline(_history(spark, folder), raw_table(spark, folder))


# ---------------------------------------------------------------- marts
def model_dimension(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "dimension")
    write_table(_dimension(spark, folder), path)
    return spark.read.parquet(path)


def daily_price_fact(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "daily_prices")
    write_daily_fact(_daily(spark, folder), path)
    return read_daily_fact(spark, path)


def price_change_fact(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "price_changes")
    write_table(_changes(spark, folder), path)
    return spark.read.parquet(path)


def provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.provider_counts(_daily(spark, folder))


def cheapest_paid_model(spark: SparkSession, folder: str) -> DataFrame:
    return marts.cheapest_paid_model(_daily(spark, folder))


def provider_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "provider_summary")
    daily = marts.daily_price_fact(_staged_written(spark, folder))
    write_table(marts.provider_daily_summary(daily), path)
    return spark.read.parquet(path)


def provider_daily_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return marts.provider_daily_summary_approx(_daily(spark, folder))


def star_join_daily(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged_written(spark, folder)
    return marts.star_join_daily(marts.daily_price_fact(staged), _dimension(spark, folder, staged))


def star_join_changes(spark: SparkSession, folder: str) -> DataFrame:
    rows = _day_rows(spark, folder)
    h = history.model_price_history(rows)
    return marts.star_join_changes(marts.price_change_fact(h), marts.model_dimension(rows, h))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_dimension(raw_table(spark, folder))


def provider_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_dimension(_stage_models(raw_table(spark, folder)))


def catalog_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_day_counts(_daily(spark, folder), raw_table(spark, folder))


def missing_load_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_load_days(raw_table(spark, folder))


# ---------------------------------------------------------------- reports
def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_kpis(_current(spark, folder))


def pricing_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pricing_mix(_current(spark, folder))


def provider_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_share(_current(spark, folder))


def context_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.context_tiers(_current(spark, folder))


# Default browse: paid or free models with at least a 32K context whose id or
# name contains "a".
CATALOG_FILTER_DEFAULTS = {
    "pricing_classes": ("paid", "free"),
    "tiers": ("32K+", "200K+", "1M+"),
    "search": "A",
}


def catalog_filter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_filter(_current(spark, folder), **CATALOG_FILTER_DEFAULTS)


def latest_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_price_moves(_changes(spark, folder), 20)


def cheaper_this_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cheaper_this_week(_changes(spark, folder), newest_loaded_day(spark, folder), 7)


def biggest_moves(spark: SparkSession, folder: str) -> DataFrame:
    return reports.biggest_moves(_changes(spark, folder), 10)


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """The last 14 calendar days up to the newest loaded day, every provider and model."""
    last = newest_loaded_day(spark, folder)
    return reports.price_series(_daily(spark, folder), last - dt.timedelta(days=13), last)


def moves_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.moves_above_threshold(_changes(spark, folder), 50)


def price_change_alerts_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alerts_by_provider(_changes(spark, folder))


def market_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_price_index(_day_rows(spark, folder))


def cheaper_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cheaper_alternatives(_current(spark, folder))


def change_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.change_type_counts(_changes(spark, folder))


def price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_as_of(read_table(spark, folder, "price_lookups"), _history(spark, folder))


def catalog_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as it stood on the middle calendar day of the loaded span."""
    days = _loaded_days(spark, folder)
    middle = days[0] + dt.timedelta(days=(days[-1] - days[0]).days // 2)
    return reports.catalog_as_of_date(_history(spark, folder), middle)


def snapshot_day_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the two newest loaded days."""
    days = _loaded_days(spark, folder)
    return reports.snapshot_day_diff(_rows_of_days(spark, folder, *days[-2:]), days[-2], days[-1])


def delisted_models(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delisted_models(raw_table(spark, folder))


def relisted_models(spark: SparkSession, folder: str) -> DataFrame:
    return reports.relisted_models(raw_table(spark, folder))


def new_model_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Launches over the whole loaded span."""
    days = _loaded_days(spark, folder)
    return reports.new_model_launches(_day_rows(spark, folder), days[0], days[-1])


def model_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_lifecycle_summary(raw_table(spark, folder), _history(spark, folder))


# ---------------------------------------------------------------- checks
def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(stage_models(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(stage_models(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged_written(spark, folder)
    return checks.check_relationships(marts.daily_price_fact(staged), _dimension(spark, folder, staged))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_values(_changes(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_non_negative(stage_models(spark, folder))


def reconcile_raw_with_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed day against the raw table's rows of that day."""
    files, raw = landing_files(spark, folder), raw_table(spark, folder)
    landed = landing.envelope_records(files).withColumn("loaded_at", F.col("landed_at"))
    return checks.reconcile_raw_with_landing(landed, raw.join(files.select("snapshot_date").distinct(), "snapshot_date", "left_semi"))


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_freshness(raw_table(spark, folder), default_check_time(spark, folder))


def check_sudden_drop(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_sudden_drop(raw_table(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = jobs.build_marts(spark, raw_table(spark, folder), new_work_dir(spark, "quality"))
    return checks.quality_report(tables)


# ---------------------------------------------------------------- landing
def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the newest run of landed days without a gap."""
    files = landing_files(spark, folder)
    days = {r[0] for r in files.select("snapshot_date").distinct().collect()}
    first = last = max(days)
    while first - dt.timedelta(days=1) in days:
        first -= dt.timedelta(days=1)
    return landing.landing_scan(files, first, last)


def envelope_explode(spark: SparkSession, folder: str) -> DataFrame:
    return landing.envelope_records(landing_files(spark, folder)).drop("_record", "landed_at")


def check_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return landing.check_envelope(landing_files(spark, folder))


def check_min_volume(spark: SparkSession, folder: str) -> DataFrame:
    return landing.check_min_volume(landing_files(spark, folder))


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return landing.check_required_fields(landing_files(spark, folder))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return landing.check_duplicate_keys(landing_files(spark, folder))


def land_catalog_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land the newest landed day, with its last arrival as the run time."""
    day, run_time = _newest_landed_day(spark, folder)
    return loading.land_catalog_day(spark, landing_files(spark, folder), day, run_time,
                                    new_work_dir(spark, "landing"))


def landing_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land every landed day (run time = the last arrival) and read the lines back."""
    files = landing_files(spark, folder)
    run_time = files.agg(F.max("landed_at")).first()[0]
    days = [r[0] for r in files.select("snapshot_date").distinct().collect()]
    root = new_work_dir(spark, "landing")
    loading.land_days(spark, files, days, run_time, root)
    return read_lines(spark, root)


def load_raw_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest landed day into a working copy of the raw table."""
    day, run_time = _newest_landed_day(spark, folder)
    return loading.load_raw_day(spark, landing_files(spark, folder), day, run_time,
                                _working_raw_table(spark, folder))


def backfill_raw_range(spark: SparkSession, folder: str) -> DataFrame:
    """Reload every calendar day from the first to the last landed day."""
    files = landing_files(spark, folder)
    b = files.agg(F.min("snapshot_date"), F.max("snapshot_date"), F.max("landed_at")).first()
    return loading.backfill_raw_range(spark, files, b[0], b[1], b[2], _working_raw_table(spark, folder))


def reload_corrected_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the newest raw day that also has landed files, then rebuild the history."""
    files = landing_files(spark, folder)
    landed = {r[0]: r[1] for r in files.groupBy("snapshot_date").agg(F.max("landed_at")).collect()}
    day = max(d for d in _loaded_days(spark, folder) if d in landed)
    return jobs.reload_corrected_day(spark, files, day, landed[day], _working_raw_table(spark, folder))


def incremental_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily fact for the two newest loaded days."""
    raw = raw_table(spark, folder)
    changed = _loaded_days(spark, folder)[-2:]
    path = new_work_dir(spark, "daily_prices")
    kept = raw.where(~F.col("snapshot_date").isin(changed))
    write_daily_fact(marts.daily_price_fact(_stage_models(kept)), path)
    return jobs.incremental_daily_fact(spark, raw, changed, path)


# ---------------------------------------------------------------- jobs
def refresh_catalog_marts(spark: SparkSession, folder: str) -> DataFrame:
    counts, _ = jobs.refresh_catalog_marts(spark, raw_table(spark, folder),
                                           default_check_time(spark, folder))
    return counts


def gated_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.gated_catalog_publish(spark, raw_table(spark, folder), default_check_time(spark, folder),
                                      new_work_dir(spark, "publish"))


def daily_catalog_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job for the newest landed day, run at its last arrival."""
    day, run_time = _newest_landed_day(spark, folder)
    return jobs.daily_catalog_run(
        spark, landing_files(spark, folder), day, run_time, _working_raw_table(spark, folder),
        new_work_dir(spark, "landing"), new_work_dir(spark, "marts"))


def catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.catch_up_runs(spark, landing_files(spark, folder), _working_raw_table(spark, folder),
                              new_work_dir(spark, "landing"), new_work_dir(spark, "marts"))


def advance_catalog_day(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored tables over the raw table, then move them forward by every newer landed day.

    Returns the stored dimension after the last day; the run time is the last arrival.
    """
    files, root = landing_files(spark, folder), new_work_dir(spark, "stored")
    stored_tables.build_stored_tables(spark, raw_table(spark, folder), root)
    run_time = files.agg(F.max("landed_at")).first()[0]
    stored_tables.advance_catalog(spark, files, run_time, _working_raw_table(spark, folder), root)
    return stored_tables.read_stored(spark, root, "dimension")


def live_catalog_views(spark: SparkSession, folder: str) -> DataFrame:
    """Define the live views, load the newest landed day, and read the latest catalogue from its view."""
    path = _working_raw_table(spark, folder)
    name = "live_latest_" + path.rsplit("/", 1)[-1]
    live_views.define_live_views(spark, path, staging=name.replace("latest", "staging"), latest=name)
    day, run_time = _newest_landed_day(spark, folder)
    loading.load_raw_day(spark, landing_files(spark, folder), day, run_time, path)
    return spark.table(name)
