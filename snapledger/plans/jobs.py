"""The daily job: extract, load, freshness check, build with tests, publish.

``refresh_catalog_marts`` builds staging, latest, history and the four marts
from the whole raw table, writing each as a table, then runs the quality
suite on what it wrote.  ``gated_catalog_publish`` builds into a fresh run
folder and switches readers to it only when no error-level test fails.
``daily_catalog_run`` chains the tasks for one day and stops at the first
failure; ``catch_up_runs`` replays it for every landed day in date order.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snapledger.plans import history as hist
from snapledger.plans import marts
from snapledger.plans.checks import check_freshness, quality_report
from snapledger.plans.loading import land_days, load_days
from snapledger.plans.staging import stage_models
from snapledger.session import new_work_dir
from snapledger.sources.claims import claim
from snapledger.sources.raw_table import read_raw
from snapledger.sources.sinks import read_daily_fact, write_daily_fact, write_table

BUILT_TABLES = ("staging", "latest", "history", "dimension", "daily_prices", "price_changes",
                "provider_summary")
TASKS = ("extract", "load", "freshness", "build")
RUN_REPORT_SCHEMA = "task string, task_order int, status string"

_PUBLICATIONS = "_publications"


class StaleRawTable(RuntimeError):
    """The raw table's newest load is older than the error threshold."""


def build_marts(spark: SparkSession, raw: DataFrame, out_root: str,
                staged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build and write every table under ``out_root``; return the written tables.

    Staging is written once and every later table reads the written copy,
    so the JSON is parsed once per run; the record text never crosses a
    shuffle.  Tables that do not depend on each other are written by
    concurrent Spark jobs (staging, latest, the history chain and the daily
    fact chain), which keeps the cluster busy when each job is small.
    ``staged`` is ``stage_once(spark, raw)`` when the caller already has it.
    """
    paths = {t: f"{out_root}/{t}" for t in BUILT_TABLES}
    staged = staged if staged is not None else hist.stage_once(spark, raw)
    day_rows = hist.resolve_day_rows(spark, raw, staged)

    def staging() -> None:
        write_table(staged.drop("_record_hash", "_record_len"), paths["staging"])

    def latest() -> None:
        write_table(marts.latest_models(day_rows), paths["latest"])

    def history_chain() -> None:
        write_table(hist.model_price_history(day_rows), paths["history"], key="model_id")
        history = spark.read.parquet(paths["history"])
        write_table(marts.model_dimension(day_rows, history), paths["dimension"])
        write_table(marts.price_change_fact(history), paths["price_changes"])

    def daily_chain() -> None:
        write_daily_fact(marts.daily_price_fact(staged), paths["daily_prices"])
        daily = read_daily_fact(spark, paths["daily_prices"])
        write_table(marts.provider_daily_summary(daily), paths["provider_summary"])

    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(f) for f in (staging, latest, history_chain, daily_chain)]:
            done.result()
    tables = {t: spark.read.parquet(p) for t, p in paths.items()}
    tables["daily_prices"] = read_daily_fact(spark, paths["daily_prices"])
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per built table with its row count."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in BUILT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def refresh_catalog_marts(spark: SparkSession, raw: DataFrame, run_time, out_root: str | None = None,
                          staged: Callable[[], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Check freshness, build every table, run the quality suite.

    Returns (row counts per built table, quality report).  Raises
    ``StaleRawTable`` before building when the raw table is stale.
    ``staged`` gives the staged rows of ``raw`` when the caller keeps them.
    """
    fresh = check_freshness(raw, run_time).first()
    if fresh["status"] == "error":
        raise StaleRawTable(f"raw table is stale: newest load {fresh['max_loaded_at']}")
    root = out_root or new_work_dir(spark, "marts")
    tables = build_marts(spark, raw, root, staged() if staged else None)
    report = quality_report(tables)
    report.write.mode("overwrite").parquet(f"{root}/_quality_report")
    return table_counts(tables), spark.read.parquet(f"{root}/_quality_report")


def published_root(spark: SparkSession, publish_root: str) -> str | None:
    """The run folder readers currently see, or None before the first publication.

    Publications are an append-only log of (run_root, published_at); the
    newest entry wins, so a reader never sees a half-written switch.
    """
    try:
        log = spark.read.schema("run_root string, published_at timestamp").parquet(
            f"{publish_root}/{_PUBLICATIONS}")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("published_at").desc(), F.col("run_root").desc()).first()
    return row[0] if row else None


def read_published(spark: SparkSession, publish_root: str, table: str) -> DataFrame:
    """Read one table of the current publication."""
    root = published_root(spark, publish_root)
    if root is None:
        raise FileNotFoundError("nothing has been published yet")
    return spark.read.parquet(f"{root}/{table}")


def gated_catalog_publish(spark: SparkSession, raw: DataFrame, run_time,
                          publish_root: str) -> DataFrame:
    """Build into a fresh run folder; publish it only if no error-level test fails.

    Publishing appends the run folder to the publication log and repoints
    the session's ``catalog_<table>`` views; a failed run leaves both alone.
    """
    run_root = f"{publish_root}/runs/{new_work_dir(spark, 'run').rsplit('/', 1)[-1]}"
    _, report = refresh_catalog_marts(spark, raw, run_time, run_root)
    fails = report.where(F.col("status") == "fail").groupBy("severity").count().collect()
    by_sev = {r["severity"]: int(r["count"]) for r in fails}
    n_err, n_warn = by_sev.get("error", 0), by_sev.get("warn", 0)
    published = n_err == 0
    if published:
        entry = spark.range(1).select(F.lit(run_root).alias("run_root"),
                                      F.current_timestamp().alias("published_at"))
        entry.write.mode("append").parquet(f"{publish_root}/{_PUBLICATIONS}")
        for t in BUILT_TABLES:
            spark.read.parquet(f"{run_root}/{t}").createOrReplaceTempView(f"catalog_{t}")
    return spark.createDataFrame(
        [(published, n_err, n_warn)],
        "published boolean, failed_error_checks bigint, failed_warn_checks bigint")


def _run_day(spark: SparkSession, files: DataFrame, day, run_time, raw_path: str,
             landing_root: str, marts_root: str, kept: hist.StagedDays | None = None) -> list[tuple]:
    statuses: list[str] = []

    def ok_extract() -> bool:
        r = land_days(spark, files, [day], run_time, landing_root).first()
        return r["status"] == "landed"

    def ok_load() -> bool:
        r = load_days(spark, files, [day], run_time, raw_path).first()
        if kept and r["status"] == "loaded":
            kept.changed.add(day)
        return r["status"] == "loaded"

    def ok_fresh() -> bool:
        r = check_freshness(read_raw(spark, raw_path), run_time).first()
        return r["status"] != "error"

    def ok_build() -> bool:
        raw = read_raw(spark, raw_path)
        staged = (lambda: kept.rows(raw)) if kept else None
        _, report = refresh_catalog_marts(spark, raw, run_time, marts_root, staged)
        bad = report.where((F.col("status") == "fail") & (F.col("severity") == "error")).count()
        return bad == 0

    for step in (ok_extract, ok_load, ok_fresh, ok_build):
        if statuses and statuses[-1] != "success":
            statuses.append("skipped")
            continue
        try:
            statuses.append("success" if step() else "failed")
        except StaleRawTable:
            statuses.append("failed")
    return [(t, i + 1, s) for i, (t, s) in enumerate(zip(TASKS, statuses))]


def daily_catalog_run(spark: SparkSession, files: DataFrame, day, run_time, raw_path: str,
                      landing_root: str, marts_root: str) -> DataFrame:
    """Run extract, load, freshness and build for one day, stopping at the first failure.

    Only one run at a time: while another one holds the raw table, in this application or elsewhere, this
    fails (``AlreadyClaimed``) instead of interleaving writes.
    """
    with claim(spark, raw_path):
        rows = _run_day(spark, files, day, run_time, raw_path, landing_root, marts_root)
    return spark.createDataFrame(rows, RUN_REPORT_SCHEMA)


def catch_up_runs(spark: SparkSession, files: DataFrame, raw_path: str, landing_root: str,
                  marts_root: str) -> DataFrame:
    """Run the daily job for every landed day in date order, run time = the day's last arrival.

    The list of days is bounded by the calendar; each day's job is itself
    distributed.  A failed day does not stop later days.  Staged rows are kept
    between the runs, so each run parses only the records of the day it loaded.
    """
    days = files.groupBy("snapshot_date").agg(F.max("landed_at").alias("run_time")).orderBy(
        "snapshot_date").collect()
    out = []
    with claim(spark, raw_path):
        kept = hist.StagedDays(spark)
        for d in days:
            for task, order, status in _run_day(spark, files, d["snapshot_date"], d["run_time"],
                                                raw_path, landing_root, marts_root, kept):
                out.append((d["snapshot_date"], task, order, status))
    return spark.createDataFrame(out, "snapshot_date date, task string, task_order int, status string")


def reload_corrected_day(spark: SparkSession, files: DataFrame, day, run_time, raw_path: str) -> DataFrame:
    """Reload one raw day from the landing, then rebuild the history into a new folder."""
    load_days(spark, files, [day], run_time, raw_path)
    rows = hist.resolve_day_rows(spark, read_raw(spark, raw_path))
    return hist.write_history(spark, hist.model_price_history(rows))


def incremental_daily_fact(spark: SparkSession, raw: DataFrame, changed_days, fact_path: str) -> DataFrame:
    """Rewrite only the daily-fact partitions of ``changed_days`` from the current raw table."""
    days = [F.lit(d).cast("date") for d in changed_days]
    changed = raw.where(F.col("snapshot_date").isin(days))
    write_daily_fact(marts.daily_price_fact(stage_models(changed)), fact_path, replace_days_only=True)
    return read_daily_fact(spark, fact_path)
