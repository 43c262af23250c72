"""Tables that move forward by a day, and views that follow the raw table, against full builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapledger.plans import history, jobs, marts, stored_tables
from snapledger.plans.live_views import define_live_views
from snapledger.plans.staging import stage_models
from snapledger.session import new_work_dir
from snapledger.sources.claims import AlreadyClaimed, claim
from snapledger.sources.raw_table import read_raw, replace_days, seed_raw_table
from tests.rows import D, catalogue_days, envelope, files_rows, record

R = dt.datetime(2026, 9, 20, 9)


def rows_of(df):
    return sorted(map(str, df.collect()))


def full_build(spark, raw):
    rows = history.resolve_day_rows(spark, raw)
    versions = history.model_price_history(rows)
    daily = marts.daily_price_fact(stage_models(raw))
    return {"history": versions, "price_changes": marts.price_change_fact(versions), "dimension": marts.model_dimension(rows, versions),
            "daily_prices": daily, "provider_summary": marts.provider_daily_summary(daily)}


def assert_like_full_build(spark, raw_path, root):
    for name, df in full_build(spark, read_raw(spark, raw_path)).items():
        assert rows_of(stored_tables.read_stored(spark, root, name)) == rows_of(df.select(*stored_tables.STORED_TABLES[name])), name


def test_tables_move_forward_like_full_builds(spark):
    days = catalogue_days(spark)
    raw_path, root = new_work_dir(spark, "test-raw"), new_work_dir(spark, "test-stored")
    seed_raw_table(spark, days.where(F.col("snapshot_date") <= D[2]), raw_path)
    stored_tables.build_stored_tables(spark, read_raw(spark, raw_path), root)
    for day in (D[3], D[5], D[7], D[8]):  # changes, a delisting, a launch, a return, a repeated row
        replace_days(days.where(F.col("snapshot_date") == F.lit(day)), raw_path)
        stored_tables.advance_stored_tables(spark, read_raw(spark, raw_path), day, root)
        assert_like_full_build(spark, raw_path, root)
    changed = days.where(F.col("snapshot_date") == F.lit(D[8])).where("model_id <> 'c/m'")
    replace_days(changed, raw_path)  # the newest day is corrected and taken again
    for _ in range(2):
        stored_tables.advance_stored_tables(spark, read_raw(spark, raw_path), D[8], root)
        assert_like_full_build(spark, raw_path, root)


def test_only_good_newer_days_move_the_tables(spark):
    raw_path, root = new_work_dir(spark, "test-raw"), new_work_dir(spark, "test-stored")
    seed_raw_table(spark, catalogue_days(spark).where(F.col("snapshot_date") <= D[2]), raw_path)
    stored_tables.build_stored_tables(spark, read_raw(spark, raw_path), root)
    files = files_rows(spark, [
        ("old", D[1], envelope([record("z/old")])), ("twice", D[3], envelope([record("a/m"), record("a/m")])), ("cut", D[4], '{"data": ['),
        ("good", D[5], envelope([record("a/m"), record("n/m", prompt="0.5"), {"name": "without an id"}])),
    ])
    report = stored_tables.advance_catalog(spark, files, R, raw_path, root)
    assert {r["snapshot_date"]: r["status"] for r in report.collect()} == {D[3]: "rejected", D[4]: "invalid", D[5]: "loaded"}
    assert stored_tables.stored_days(spark, root) == [D[2], D[5]]
    assert_like_full_build(spark, raw_path, root)


def test_one_run_at_a_time(spark):
    raw_path = new_work_dir(spark, "test-raw")
    seed_raw_table(spark, catalogue_days(spark), raw_path)
    files = files_rows(spark, [("good", D[9], envelope([record("a/m")]))])
    with claim(spark.newSession(), raw_path):
        for run in (lambda: jobs.catch_up_runs(spark, files, raw_path, raw_path + "-l", raw_path + "-m"),
                    lambda: stored_tables.advance_catalog(spark, files, R, raw_path, raw_path + "-s")):
            with pytest.raises(AlreadyClaimed, match="another run holds"):
                run()
    with claim(spark, raw_path):  # given back
        pass
